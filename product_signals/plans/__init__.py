"""The batch jobs. Each takes a session and a data folder, and returns a DataFrame.

A job that stores tables takes ``output_dir`` too; without it, it writes to a new folder in the shared space.
"""

from product_signals.plans.archiving import archive_histories
from product_signals.plans.demand import (
    calendar_fill_fixed_range,
    category_demand_rollup,
    category_season_index,
    monthly_volume,
    rolling_demand_trend,
    rolling_trend_momentum,
    seasonality_score,
    trend_momentum,
    trend_slope,
)
from product_signals.plans.economics import (
    approx_cpc_percentiles,
    cost_validity_intervals,
    cpc_deltas,
    daily_unit_economics,
    demand_weighted_cpc,
    keyword_ad_safety,
    marketplace_price_spread,
    stockout_spells,
    unit_economics,
)
from product_signals.plans.keywords import (
    approx_keyword_reach,
    approx_top_keywords,
    demand_by_keyword_intent,
    keyword_niches,
    similar_products,
)
from product_signals.plans.listings import (
    competition_share,
    latest_product_state,
    listing_readiness,
    review_velocity,
)
from product_signals.plans.loading import (
    load_raw_tables,
    merge_price_updates,
    upsert_product_catalog,
    validate_feed,
)
from product_signals.plans.modelling import (
    demand_forecast,
    demand_outlook,
    product_segments,
    profit_linear_baseline,
    profit_probability_holdout,
    profit_quantiles_holdout,
    walk_forward_profit_scores,
)
from product_signals.plans.monitoring import (
    compare_runs,
    feed_lateness,
    reason_importance,
    run_scorecard,
    validate_model_runs,
)
from product_signals.plans.preparation import (
    clip_scores,
    compact_search_history,
    cpc_bands,
    landed_cost,
    profit_label,
    trailing_window_extract,
)
from product_signals.plans.quality import (
    history_freshness,
    history_gaps,
    history_spans,
    review_count_drops,
    source_coverage,
    validate_histories,
)
from product_signals.plans.scoring import (
    prediction_reasons,
    product_decisions,
    score_products,
)
from product_signals.plans.screening import (
    gate_funnel,
    gate_targets,
    gate_transitions,
    launch_shortlist,
    stress_scenarios,
    stress_worst_case,
    threshold_gate,
)
from product_signals.plans.social import (
    buzz_lead_lag,
    calendar_fill_own_span,
    daily_signal_sums,
    running_counter,
    social_burstiness,
    social_half_life,
    social_momentum,
)

__all__ = [
    "approx_cpc_percentiles",
    "approx_keyword_reach",
    "approx_top_keywords",
    "archive_histories",
    "buzz_lead_lag",
    "calendar_fill_fixed_range",
    "calendar_fill_own_span",
    "category_demand_rollup",
    "category_season_index",
    "clip_scores",
    "compact_search_history",
    "compare_runs",
    "competition_share",
    "cost_validity_intervals",
    "cpc_bands",
    "cpc_deltas",
    "daily_signal_sums",
    "daily_unit_economics",
    "demand_by_keyword_intent",
    "demand_forecast",
    "demand_outlook",
    "demand_weighted_cpc",
    "feed_lateness",
    "gate_funnel",
    "gate_targets",
    "gate_transitions",
    "history_freshness",
    "history_gaps",
    "history_spans",
    "keyword_ad_safety",
    "keyword_niches",
    "landed_cost",
    "latest_product_state",
    "launch_shortlist",
    "listing_readiness",
    "load_raw_tables",
    "marketplace_price_spread",
    "merge_price_updates",
    "monthly_volume",
    "prediction_reasons",
    "product_decisions",
    "product_segments",
    "profit_label",
    "profit_linear_baseline",
    "profit_probability_holdout",
    "profit_quantiles_holdout",
    "reason_importance",
    "review_count_drops",
    "review_velocity",
    "rolling_demand_trend",
    "rolling_trend_momentum",
    "run_scorecard",
    "running_counter",
    "score_products",
    "seasonality_score",
    "similar_products",
    "social_burstiness",
    "social_half_life",
    "social_momentum",
    "source_coverage",
    "stockout_spells",
    "stress_scenarios",
    "stress_worst_case",
    "threshold_gate",
    "trailing_window_extract",
    "trend_momentum",
    "trend_slope",
    "unit_economics",
    "upsert_product_catalog",
    "validate_feed",
    "validate_histories",
    "validate_model_runs",
    "walk_forward_profit_scores",
]
