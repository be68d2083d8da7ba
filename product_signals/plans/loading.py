"""Load raw tables and connector records into storage."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from product_signals.concurrency import map_concurrently
from product_signals.functions.expressions import to_aliased_columns
from product_signals.operators.frames import nullify_non_finite, inline_table, union_all
from product_signals.operators.timeseries import (
    PRODUCT_KEY,
    PRODUCT_MARKETPLACE_KEY,
    top_row_per_key,
    drop_null_keys,
)
from product_signals.settings import DEFAULTS, Settings
from product_signals.sources.feed import check_records, latest_records, store_routed
from product_signals.sources.keyed_table import (
    KeyedTable,
    Partitioning,
    by_hash,
    by_month,
)
from product_signals.sources.schemas import (
    DATED_TABLES,
    FEED,
    PRICING,
    PRODUCTS,
    RAW_TABLES,
    column_types,
)
from product_signals.sources.sinks import publish, write_snapshot
from product_signals.sources.tables import read_table, read_tables, table_path
from product_signals.sources.workspace import resolve_output_folder

OFFER_KEY = (*PRODUCT_MARKETPLACE_KEY, "date")

log = logging.getLogger(__name__)


def load_raw_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite each raw table's snapshot, append its rows unchanged to its history, and return reconciliation counts.

    A failed write is logged and does not block the other tables; the error is raised after they finish.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "raw")

    def load_table(table_name: str) -> DataFrame:
        try:
            published = publish(
                read_table(spark, data_dir, table_name), folder, table_name, settings
            )
        except Exception as error:
            log.error("Could not load %s: %s", table_name, error)
            raise
        name_expr = f"'{table_name}' AS table_name"
        date_expr = "date" if table_name in DATED_TABLES else "date(NULL) AS date"
        snapshot_rows = published.snapshot.selectExpr(
            name_expr, "true AS in_snapshot", "string(NULL) AS product_id", date_expr
        )
        if published.history is None:
            return snapshot_rows
        return snapshot_rows.union(
            published.history.selectExpr(name_expr, "false", "product_id", "NULL")
        )

    table_stats = (
        union_all(map_concurrently(spark, load_table, RAW_TABLES))
        .groupBy("table_name", "product_id")
        .agg(
            *to_aliased_columns(
                current="count_if(in_snapshot)",
                past="count_if(NOT in_snapshot)",
                latest="max(date)",
            )
        )
        .groupBy("table_name")
        .agg(
            *to_aliased_columns(
                snapshot_rows="sum(current)",
                history_rows="sum(past)",
                product_count="count(product_id)",
                latest_date="max(latest)",
            )
        )
    )
    return (
        inline_table(spark, ["table_name"], zip(RAW_TABLES))
        .join(table_stats, "table_name", "left")
        .fillna(0)
    )


def validate_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route connector feed records to typed target tables or quarantine, and return each record's validation status.

    Redelivered records are deduplicated. The feed is parsed only once, into ``checked_records.parquet``.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "feed")
    records = check_records(read_table(spark, data_dir, FEED).distinct())
    checked_records = write_snapshot(
        records, table_path(folder, "checked_records"), partition_by="route"
    )
    store_routed(checked_records, folder)
    return checked_records.selectExpr(
        "record_id", "target_table", "status", "bad_fields"
    )


def merge_price_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new and corrected offers into a stored price history with one row per offer and day.

    The first run seeds the table from the raw price history, keeping the highest-priced row per key. ``action``
    indicates whether a row was ``kept`` from the seed data, or ``updated`` or ``inserted`` by the feed.
    """
    tables = read_tables(spark, data_dir, [PRICING, FEED])
    offers = nullify_non_finite(
        drop_null_keys(tables[PRICING], PRODUCT_MARKETPLACE_KEY)
    )
    prices = _open_feed_table(
        spark,
        resolve_output_folder(spark, data_dir, output_dir, "merged"),
        PRICING,
        OFFER_KEY,
        by_month(),
    )
    prices.seed(
        _as_initial_rows(
            top_row_per_key(offers, OFFER_KEY, ["price", "in_stock"]), "kept"
        )
    )
    _apply_updates(
        prices, latest_records(tables[FEED], PRICING, OFFER_KEY), is_update="true"
    )
    return prices.read().selectExpr(*OFFER_KEY, "price", "in_stock", "action")


def upsert_product_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's product records into a stored catalog. Each record replaces its product's entire row.

    The first run seeds the table from the raw catalog. ``action`` indicates whether a product is ``unchanged`` from
    the seed data, was ``updated`` with different values or was ``inserted`` by the feed.
    """
    tables = read_tables(spark, data_dir, [PRODUCTS, FEED])
    folder = resolve_output_folder(spark, data_dir, output_dir, "merged")
    catalog = _open_feed_table(
        spark, folder, PRODUCTS, PRODUCT_KEY, by_hash("product_id")
    )
    catalog.seed(_as_initial_rows(tables[PRODUCTS], "unchanged"))
    has_changed = " OR ".join(
        f"NOT old.{column} <=> new.{column}" for column in column_types(PRODUCTS)
    )
    _apply_updates(
        catalog,
        latest_records(tables[FEED], PRODUCTS, catalog.keys),
        is_update=has_changed,
    )
    return catalog.read().selectExpr(*column_types(PRODUCTS), "action")


def _open_feed_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    keys: tuple[str, ...],
    partitioning: Partitioning,
) -> KeyedTable:
    """Open a keyed table with audit columns that identify the feed record that last wrote each row."""
    columns = {
        **column_types(table_name),
        "received_at": "timestamp",
        "record_id": "bigint",
        "action": "string",
    }
    return KeyedTable(
        spark, table_path(folder, table_name), columns, keys, partitioning
    )


def _as_initial_rows(df: DataFrame, action: str) -> DataFrame:
    return df.selectExpr(
        "*",
        "timestamp(NULL) AS received_at",
        "bigint(NULL) AS record_id",
        f"'{action}' AS action",
    )


def _apply_updates(table: KeyedTable, updates: DataFrame, is_update: str) -> None:
    """Upsert ``updates``, keeping the newest record per key so that the order in which they are applied is irrelevant.

    ``is_update`` is a SQL predicate on the ``old`` and ``new`` structs: whether a replaced row counts as ``updated``.
    """
    keys = list(table.keys)
    is_newer = "old.record_id IS NULL OR (new.received_at, new.record_id) > (old.received_at, old.record_id)"
    action_expr = f"""CASE WHEN old IS NULL THEN new.action
                      WHEN replaced AND old.action != 'inserted' AND ({is_update}) THEN 'updated'
                      ELSE old.action END"""

    def merge_rows(existing: DataFrame, changes: DataFrame) -> DataFrame:
        row_struct = f"struct({', '.join(table.columns)})"
        return (
            existing.selectExpr(*keys, f"{row_struct} AS old")
            .join(changes.selectExpr(*keys, f"{row_struct} AS new"), keys, "full")
            .selectExpr("old", "new", f"new IS NOT NULL AND ({is_newer}) AS replaced")
            .selectExpr("IF(replaced, new, old) AS winner", f"{action_expr} AS action")
            .selectExpr("winner.* EXCEPT (action)", "action")
        )

    table.merge(updates.selectExpr("*", "'inserted' AS action"), merge_rows)
