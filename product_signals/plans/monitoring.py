"""Production monitoring: validity, accuracy and drift of stored model runs, and late-arriving feed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from product_signals.features.outcomes import outcomes
from product_signals.functions.expressions import (
    literal,
    to_aliased_columns,
    to_utc_date,
)
from product_signals.functions.parsing import (
    parse_element_members,
    parse_json_array,
    get_typed_member,
)
from product_signals.operators.frames import stack_tables
from product_signals.operators.joins import find_hot_keys, salted_join
from product_signals.operators.run_checks import IS_VALID, check_predictions, check_runs
from product_signals.operators.trailing import PRODUCT_DAY_KEY
from product_signals.sources.feed import check_records, typed_field
from product_signals.sources.schemas import (
    DATED_TABLES,
    FEED,
    MODEL_RUNS,
    PREDICTIONS,
    PROFITS,
    column_names,
)
from product_signals.sources.sinks import write_snapshot
from product_signals.sources.tables import read_raw_table, read_table, table_path
from product_signals.sources.workspace import (
    materialize,
    resolve_output_folder,
    check_not_data_folder,
)

# A product is classified as profitable at or above this probability.
PROBABILITY_THRESHOLD = 0.5
DELAY_PERCENTILES = (50, 90, 99)

# Bucket scores and arrival times so that no single task has to sort an entire run or table.
_SCORE_BUCKET_EXPR = "floor(p_profit * 4096)"
_TIME_BUCKET_EXPR = "floor(received / 600000000)"


def validate_model_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the stored model runs and predictions, and count their rows by run and status.

    Valid rows are deduplicated and written to ``valid/``. The rest go to ``quarantine/`` with their status and number
    of copies.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "validated")
    for subfolder in ("valid", "quarantine"):
        check_not_data_folder(spark, data_dir, f"{folder}/{subfolder}")
    runs, predictions = _load_checked_runs_and_predictions(spark, data_dir)
    checked_tables = {
        MODEL_RUNS: runs,
        PREDICTIONS: materialize(predictions, partition_by="status"),
    }
    for table_name, df in checked_tables.items():
        write_snapshot(
            df.filter(IS_VALID).select(*column_names(table_name)),
            table_path(f"{folder}/valid", table_name),
        )
        write_snapshot(
            df.filter(f"NOT {IS_VALID}"), table_path(f"{folder}/quarantine", table_name)
        )
    return (
        stack_tables(
            checked_tables, "coalesce(run_id, 'unknown') AS run_id", "status", "copies"
        )
        .groupBy("table_name", "run_id", "status")
        .agg(*to_aliased_columns(distinct_rows="count(*)", source_rows="sum(copies)"))
    )


def run_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each valid run against realized profits: Brier score, ROC AUC and quantile coverage.

    Only predictions with a known profit are evaluated.
    """
    runs, predictions = (
        df.filter(IS_VALID)
        for df in _load_checked_runs_and_predictions(spark, data_dir)
    )
    agg_exprs = {
        "predicted": "count(*)",
        "gains": "count_if(profit_positive_30d)",
        "losses": "count_if(NOT profit_positive_30d)",
        **{
            f"{q}_stated": f"count(net_profit_30d <= net_profit_{q})"
            for q in ("p50", "p90")
        },
        **{
            f"{q}_covered": f"count_if(net_profit_30d <= net_profit_{q})"
            for q in ("p50", "p90")
        },
    }
    by_score = (
        predictions.join(
            outcomes(read_table(spark, data_dir, PROFITS)),
            list(PRODUCT_DAY_KEY),
            "left",
        )
        .groupBy("run_id", "p_profit")
        .agg(*to_aliased_columns(**agg_exprs))
        .selectExpr(
            "*",
            f"{_SCORE_BUCKET_EXPR} AS block",
            "gains * pow(1 - p_profit, 2) + losses * pow(p_profit, 2) AS squared_error",
            "double(gains) * losses / 2 AS ordered_pairs",
        )
    )

    def merge_partials(
        partials: DataFrame, keys: list[str], order_by: str
    ) -> DataFrame:
        """Sum partial aggregates per key, adding the concordant pairs of positives with lower-ranked negatives."""
        losses_below = f"sum(losses) OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) - losses AS losses_below"
        sum_exprs = {name: f"sum({name})" for name in (*agg_exprs, "squared_error")}
        concordant_pairs = "sum(ordered_pairs + double(gains) * losses_below)"
        return (
            partials.selectExpr("*", losses_below)
            .groupBy(*keys)
            .agg(*to_aliased_columns(**sum_exprs, ordered_pairs=concordant_pairs))
        )

    by_run = merge_partials(
        merge_partials(by_score, ["run_id", "block"], "p_profit"), ["run_id"], "block"
    )
    return runs.join(by_run, "run_id", "left").selectExpr(
        "run_id",
        "model_version",
        "data_cutoff_date",
        "coalesce(predicted, 0) AS predicted",
        "coalesce(gains + losses, 0) AS judged",
        "try_divide(squared_error, gains + losses) AS brier_score",
        "try_divide(ordered_pairs, double(gains) * losses) AS roc_area",
        "try_divide(p50_covered, p50_stated) AS p50_coverage",
        "try_divide(p90_covered, p90_stated) AS p90_coverage",
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure prediction drift between each valid run and each run whose predictions it superseded.

    Each prediction is compared with the previous one for the same product, ordered by date and then by run timestamp.
    """
    runs, predictions = (
        df.filter(IS_VALID)
        for df in _load_checked_runs_and_predictions(spark, data_dir)
    )
    hot_keys = find_hot_keys(predictions, "run_id")
    previous_prediction = "lag(struct(run_id, date, p_profit)) OVER (PARTITION BY product_id ORDER BY date, run_ts, run_id)"
    was_positive = f"earlier.p_profit >= {PROBABILITY_THRESHOLD}"
    is_positive = f"p_profit >= {PROBABILITY_THRESHOLD}"
    return (
        salted_join(
            predictions,
            runs.select("run_id", "run_ts"),
            ["run_id"],
            hot_keys,
            "product_id",
        )
        .selectExpr("*", f"{previous_prediction} AS earlier")
        .filter("earlier IS NOT NULL")
        .groupBy("run_id", *to_aliased_columns(previous_run_id="earlier.run_id"))
        .agg(
            *to_aliased_columns(
                pair_count="count(*)",
                same_date_pairs="count_if(date = earlier.date)",
                mean_abs_shift="avg(abs(p_profit - earlier.p_profit))",
                max_abs_shift="max(abs(p_profit - earlier.p_profit))",
                turned_up=f"count_if({is_positive} AND NOT {was_positive})",
                turned_down=f"count_if({was_positive} AND NOT {is_positive})",
            )
        )
    )


def reason_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importance and direction per model version from the SHAP values of its valid predictions.

    A reason is an object in ``shap_top5_json`` with a string ``feature`` and a finite numeric ``value``; other elements
    are skipped. ``importance`` is a feature's mean absolute SHAP value over all explained predictions. ``top_count`` is
    how often it had the largest absolute value, with ties broken by array position.
    """
    runs, predictions = (
        df.filter(IS_VALID)
        for df in _load_checked_runs_and_predictions(spark, data_dir)
    )
    feature = get_typed_member("members", "feature", "string")
    value = get_typed_member("members", "value", "double")
    json_objects = f"transform({parse_json_array('shap_top5_json')}, element -> {parse_element_members('element')})"
    parsed_reasons = f"transform({json_objects}, members -> struct({feature} AS feature, {value} AS value))"
    valid_reasons = f"filter({parsed_reasons}, reason -> reason.feature IS NOT NULL AND reason.value IS NOT NULL)"
    agg_exprs = {
        "reason_count": "count(*)",
        "positive_count": "count_if(reason.value > 0)",
        "weight": "sum(abs(reason.value))",
        "top_count": "count_if(place = strongest)",
    }
    by_run = (
        predictions.selectExpr("run_id", f"{valid_reasons} AS reasons")
        .selectExpr("*", "transform(reasons.value, value -> abs(value)) AS strengths")
        .selectExpr(
            "run_id",
            "reasons",
            "array_position(strengths, array_max(strengths)) - 1 AS strongest",
        )
        .selectExpr(
            "run_id", "strongest", "posexplode_outer(reasons) AS (place, reason)"
        )
        .filter("place IS NOT NULL")
        .groupBy("run_id", "reason.feature")
        .agg(*to_aliased_columns(**agg_exprs))
    )
    by_version = materialize(
        by_run.join(runs.select("run_id", "model_version"), "run_id")
        .groupBy("model_version", "feature")
        .agg(*to_aliased_columns(**{name: f"sum({name})" for name in agg_exprs}))
    )
    explained_counts = by_version.groupBy("model_version").agg(
        *to_aliased_columns(explained_predictions="sum(top_count)")
    )
    hot_keys = find_hot_keys(by_version, "model_version")
    return salted_join(
        by_version, explained_counts, ["model_version"], hot_keys, "feature"
    ).selectExpr(
        "model_version",
        "feature",
        "explained_predictions",
        "reason_count",
        "positive_count",
        "weight / explained_predictions AS importance",
        "top_count",
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay in days and out-of-order statistics for the valid feed records of each dated table.

    A record is out of order if one with a later date arrived before it. Features can change while such records arrive.
    """
    records = read_table(spark, data_dir, FEED).filter(
        f"target_table IN ({', '.join(map(literal, DATED_TABLES))})"
    )
    arrivals = materialize(
        check_records(records.distinct(), DATED_TABLES)
        .filter(IS_VALID)
        .selectExpr(
            "target_table",
            "received_at",
            f"{typed_field('date', DATED_TABLES)} AS date",
        )
        .selectExpr(
            "*",
            "unix_micros(received_at) AS received",
            f"datediff({to_utc_date('received_at')}, date) AS delay",
        )
    ).filter("date IS NOT NULL")
    return _compute_delay_percentiles(arrivals).join(
        _compute_out_of_order_stats(arrivals), "target_table"
    )


def _load_checked_runs_and_predictions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    runs = materialize(check_runs(read_raw_table(spark, data_dir, MODEL_RUNS)))
    return runs, check_predictions(
        read_raw_table(spark, data_dir, PREDICTIONS), runs.filter(IS_VALID)
    )


def _compute_delay_percentiles(arrivals: DataFrame) -> DataFrame:
    """Compute exact percentiles from a histogram of record counts by delay in days."""
    cumulative_count = (
        "sum(count) OVER (PARTITION BY target_table ORDER BY delay) AS reached"
    )
    percentiles = {
        f"delay_p{p}": f"min(IF(100 * reached >= {p} * total, delay, NULL))"
        for p in DELAY_PERCENTILES
    }
    return (
        arrivals.groupBy("target_table", "delay")
        .count()
        .selectExpr(
            "*",
            cumulative_count,
            "sum(count) OVER (PARTITION BY target_table) AS total",
        )
        .groupBy("target_table")
        .agg(
            *to_aliased_columns(
                record_count="sum(count)", **percentiles, max_delay="max(delay)"
            )
        )
    )


def _compute_out_of_order_stats(arrivals: DataFrame) -> DataFrame:
    def max_preceding_date(partition_by: str, order_by: str) -> str:
        window_frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"max(date) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {window_frame})"

    arrival_counts = (
        arrivals.groupBy("target_table", "received", "date")
        .count()
        .selectExpr("*", f"{_TIME_BUCKET_EXPR} AS block")
    )
    bucket_watermarks = (
        arrival_counts.groupBy("target_table", "block")
        .agg(*to_aliased_columns(date="max(date)"))
        .selectExpr(
            "target_table",
            "block",
            f"{max_preceding_date('target_table', 'block')} AS before_block",
        )
    )
    high_watermark = f"greatest(date, before_block, {max_preceding_date('target_table, block', 'received')})"
    return (
        arrival_counts.join(bucket_watermarks, ["target_table", "block"])
        .selectExpr("*", f"datediff({high_watermark}, date) AS behind")
        .groupBy("target_table")
        .agg(
            *to_aliased_columns(
                out_of_order="sum(IF(behind > 0, count, 0))",
                max_days_behind="max(behind)",
            )
        )
    )
