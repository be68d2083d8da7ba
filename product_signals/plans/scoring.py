"""Model runs: train on closed profit periods, then produce a score, explanation and decision per tracked product.

A run overwrites ``snapshot/predictions.parquet``, appends to ``history/predictions.parquet`` and is registered in
``model_runs.parquet`` under an ID built from a prefix and the cutoff. The jobs here select different columns of the
same run. The first job to use an output folder executes the run, and later jobs read its stored predictions. Use a
different prefix to start a new run.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from product_signals.concurrency import map_concurrently
from product_signals.features.economics import MIN_AFFORDABLE_RATIO, ECONOMICS_INPUTS
from product_signals.features.family import Tables
from product_signals.features.outcomes import PROFIT_DAYS, outcomes
from product_signals.features.screening import (
    build_standard_scenarios,
    compute_scenario_economics,
    add_gate_flags,
    summarize_worst_cases,
)
from product_signals.functions.expressions import (
    literal,
    to_aliased_columns,
    is_at_least,
)
from product_signals.models.decisions import with_decision
from product_signals.models.profit import (
    ProfitClassifier,
    ProfitQuantileModel,
    build_training_examples,
    model_feature_families,
    with_model_inputs,
)
from product_signals.operators.timeseries import DateLike
from product_signals.plans.inputs import load_tables_with_cutoff
from product_signals.settings import DEFAULTS, Settings
from product_signals.sources.files import Folder
from product_signals.sources.runs import ModelRun
from product_signals.sources.schemas import PREDICTIONS, PROFITS, column_names
from product_signals.sources.sinks import history_path, publish, snapshot_path
from product_signals.sources.staging import recover_pending_appends
from product_signals.sources.workspace import materialize, resolve_output_folder

RUN_PREFIX = "synth"
MODEL_VERSION = "linear-1"

_PREDICTION_KEY = ("run_id", "product_id", "date")
_EVIDENCE_COLUMNS = (
    "unit_margin_pre_ads",
    "mos_cpc_ratio",
    "gate_pass",
    "readiness_pass",
    "worst_mos_ratio",
    "survives_stress",
)

log = logging.getLogger(__name__)


def score_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: DateLike | None = None,
    settings: Settings = DEFAULTS,
    prefix: str = RUN_PREFIX,
) -> DataFrame:
    """Return each tracked product's probability of profit over the next 30 days, with its p50 and p90 net profit."""
    predictions_df = run_model(spark, data_dir, output_dir, cutoff, settings, prefix)
    return predictions_df.selectExpr(
        *_PREDICTION_KEY, "p_profit", "net_profit_p50", "net_profit_p90"
    )


def prediction_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: DateLike | None = None,
    settings: Settings = DEFAULTS,
    prefix: str = RUN_PREFIX,
) -> DataFrame:
    """Return the top five features behind each product's profit probability, as JSON with values and contributions."""
    predictions_df = run_model(spark, data_dir, output_dir, cutoff, settings, prefix)
    return predictions_df.selectExpr(*_PREDICTION_KEY, "p_profit", "shap_top5_json")


def product_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: DateLike | None = None,
    settings: Settings = DEFAULTS,
    prefix: str = RUN_PREFIX,
) -> DataFrame:
    """Return each tracked product's Go, Monitor or Discard decision, with the reason and supporting evidence."""
    predictions_df = run_model(spark, data_dir, output_dir, cutoff, settings, prefix)
    return predictions_df.selectExpr(
        *_PREDICTION_KEY,
        "decision",
        "decision_reason",
        "p_profit",
        "net_profit_p50",
        *_EVIDENCE_COLUMNS,
    )


def run_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: DateLike | None = None,
    settings: Settings = DEFAULTS,
    prefix: str = RUN_PREFIX,
) -> DataFrame:
    """Execute a model run unless it is already registered, and return its stored predictions and evidence columns."""
    tables, cutoff_date = load_tables_with_cutoff(
        spark, data_dir, [*model_feature_families(settings).tables, PROFITS], cutoff
    )
    folder = resolve_output_folder(spark, data_dir, output_dir, PREDICTIONS)
    run = ModelRun(prefix, cutoff_date, MODEL_VERSION)
    recover_pending_appends(spark, history_path(folder, PREDICTIONS))
    history_df = _read_stored_predictions(spark, history_path(folder, PREDICTIONS), run)
    if run.is_registered(spark, folder):
        stored_df = history_df or _read_stored_predictions(
            spark, snapshot_path(folder, PREDICTIONS), run
        )
        if not stored_df:
            raise ValueError(
                f"run {run.run_id} is registered, but has no stored predictions; choose another prefix"
            )
        log.warning(
            "Reporting the stored run %s. To run anew on this cutoff, choose another prefix.",
            run.run_id,
        )
        return stored_df
    if history_df:
        replace(run, notes="registered after a stop").register(spark, folder)
        return history_df

    training_df, scoring_df = map_concurrently(
        spark,
        materialize,
        _build_training_and_scoring_sets(tables, cutoff_date, settings),
    )
    classifier, quantile_model = map_concurrently(
        spark,
        lambda model_cls: model_cls.fit(training_df),
        [ProfitClassifier, ProfitQuantileModel],
    )
    predictions_df = scoring_df.select(
        "*",
        *to_aliased_columns(
            p_profit=classifier.probability(),
            shap_top5_json=classifier.reasons(),
            **quantile_model.predictions(),
        ),
    )
    decisions_df = with_decision(
        _with_screening(predictions_df, settings), settings.decisions
    )
    output_df = run.stamp(decisions_df).selectExpr(
        *column_names(PREDICTIONS), "decision_reason", *_EVIDENCE_COLUMNS
    )
    published = publish(
        output_df, folder, PREDICTIONS, settings, history_partition="date"
    )
    replace(run, notes=f"learned from {classifier.example_count} outcomes").register(
        spark, folder
    )
    return published.snapshot


def _read_stored_predictions(
    spark: SparkSession, path: str, run: ModelRun
) -> DataFrame | None:
    """Return the run's rows from a predictions table, or ``None`` if there are none."""
    folder = Folder(spark, path)
    if not folder.has("*.parquet") and not folder.has("date=*"):
        return None
    predictions_df = spark.read.parquet(path).filter(
        f"run_id = {literal(run.run_id)} AND date = {literal(run.cutoff)}"
    )
    return None if predictions_df.isEmpty() else predictions_df


def _build_training_and_scoring_sets(
    tables: Tables, cutoff_date: dt.date | None, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the training examples whose profit period closed by the cutoff, and product features as of the cutoff."""
    closed_outcomes_df = outcomes(tables[PROFITS]).filter(
        f"date <= date_sub({literal(cutoff_date)}, {PROFIT_DAYS})"
    )
    features_df = (model_feature_families(settings) + ECONOMICS_INPUTS).at(
        tables, cutoff_date
    )
    scoring_df = with_model_inputs(
        features_df, "*", f"date({literal(cutoff_date)}) AS date"
    )
    return build_training_examples(tables, closed_outcomes_df, settings), scoring_df


def _with_screening(products_df: DataFrame, settings: Settings) -> DataFrame:
    """Add the gate flags and a flag for whether advertising stays affordable in the worst standard scenario."""
    scenarios_df = build_standard_scenarios(products_df.sparkSession, settings.stress)
    worst_case_df = summarize_worst_cases(
        compute_scenario_economics(products_df, scenarios_df, settings.advertising),
        settings.thresholds,
    )
    return (
        add_gate_flags(products_df, settings.thresholds)
        .join(worst_case_df, "product_id")
        .selectExpr(
            "*",
            f"{is_at_least('worst_mos_ratio', MIN_AFFORDABLE_RATIO)} AS survives_stress",
        )
    )
