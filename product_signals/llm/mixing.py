"""Mix sources to target weights with hash-threshold sampling, using only DataFrame operations.

Each document gets a deterministic sampling hash (the ``ticket`` column). A source contributes zero or more full passes
over its documents, plus the documents whose hash is below a threshold. The threshold comes from a histogram of word
counts by hash bucket: only the bucket where the budget is reached is subdivided, until it contains a single hash
value. Documents are never sorted, and because all budgets use the same hashes, a smaller mix is always a subset of a
larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from product_signals.functions.expressions import (
    array_literal,
    finite_or_null,
    literal,
    to_aliased_columns,
)
from product_signals.llm.documents import (
    HOT_KEY_ROW_THRESHOLD,
    TEXT_SQL,
    WORD_COUNT_SQL,
    null_safe_key,
    add_exclusive_prefix_sum,
)
from product_signals.operators.joins import HotKeys, find_hot_keys, salted_join
from product_signals.sources.workspace import materialize

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 10

_SOURCE_KEY_SQL = f"{null_safe_key('source')} AS origin"


@dataclass(frozen=True)
class Recipe:
    """Sampling settings. ``budgets`` are fractions of the total word count; ``max_passes`` caps passes per source."""

    budgets: tuple[float, ...] = (1.5,)
    max_passes: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.budgets or min(self.budgets) < 0 or self.max_passes <= 0:
            raise ValueError(
                "a recipe needs budgets of at least 0 and a positive max_passes"
            )

    @property
    def ticket(self) -> str:
        """SQL expression for a document's deterministic sampling hash, aliased as ``ticket``."""
        return f"shiftrightunsigned(xxhash64({self.seed}, bigint(doc_id), {TEXT_SQL}), {64 - SAMPLING_HASH_BITS}) AS ticket"


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources sorted by code point and nulls last."""
    ranked = add_exclusive_prefix_sum(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "1", "rank"
    )
    return ranked.selectExpr(
        "source",
        f"{array_literal(map(float, weight_cycle))}[int(rank % {len(weight_cycle)})] AS weight",
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: Recipe = Recipe()
) -> DataFrame:
    """Compute the number of ``copies`` of each input row for each ``budget``.

    The result also includes the row's ``size`` in words and its source's ``source_size`` and ``target``. Each budget
    is allocated across sources by ``weights`` (``source``, ``weight``). Any amount a source cannot supply within
    ``max_passes`` is redistributed to the others. A source deviates from its target by at most half the size of one
    document, including its duplicates.

    A null source is treated as a separate source. Multiple weights for a source are summed, and a source without a
    positive weight contributes nothing. Null text has size 0, and duplicate rows each get the same number of copies.
    Other columns are ignored, and empty input returns an empty DataFrame. The result does not depend on row order or
    partitioning.
    """
    doc_sizes, hot_keys, thresholds = _compute_thresholds(docs, weights, config)
    plan = _add_copy_counts(doc_sizes, thresholds, hot_keys)
    return plan.select(
        "doc_id", "source", "budget", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: Recipe = Recipe()
) -> DataFrame:
    """Repeat each row by its ``plan_mix`` copy count, preserving all columns. Requires exactly one budget."""
    if len(config.budgets) != 1:
        raise ValueError("a mix has one budget; plan_mix compares several")
    _, hot_keys, thresholds = _compute_thresholds(docs, weights, config)
    plan = _add_copy_counts(
        docs.selectExpr("struct(*) AS document", _SOURCE_KEY_SQL, config.ticket),
        thresholds,
        hot_keys,
    )
    return plan.selectExpr(
        "document", "explode(array_repeat(true, int(copies)))"
    ).select("document.*")


def _add_copy_counts(
    df: DataFrame, thresholds: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    joined = salted_join(df, thresholds, ["origin"], hot_keys, "ticket")
    return joined.selectExpr("*", "passes + int(ticket < threshold) AS copies")


def _compute_thresholds(
    docs: DataFrame, weights: DataFrame, config: Recipe
) -> tuple[DataFrame, HotKeys, DataFrame]:
    """Return document sizes and hashes, the hot source keys, and the passes and threshold per source and budget."""
    doc_sizes = materialize(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id",
            "source",
            _SOURCE_KEY_SQL,
            f"{WORD_COUNT_SQL} AS size",
            config.ticket,
        )
    )
    hot_keys = find_hot_keys(doc_sizes, "origin", HOT_KEY_ROW_THRESHOLD)
    targets = _compute_targets(doc_sizes, weights, config)
    searches = targets.selectExpr(
        "origin", "budget", "0L AS prefix", "target - passes * source_size AS wanted"
    )
    thresholds = _refine_thresholds(
        doc_sizes.filter("size > 0"), searches.filter("wanted > 0"), hot_keys
    )
    return (
        doc_sizes,
        hot_keys,
        materialize(
            targets.join(thresholds, ["origin", "budget"], "left").fillna(
                0, "threshold"
            )
        ),
    )


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: Recipe
) -> DataFrame:
    source_weights = (
        weights.selectExpr(
            _SOURCE_KEY_SQL, f"{finite_or_null('double(weight)')} AS weight"
        )
        .groupBy("origin")
        .sum("weight")
    )
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(*to_aliased_columns(source_size="sum(size)"))
        .join(source_weights.toDF("origin", "weight"), "origin", "left")
        .selectExpr(
            "origin",
            "source_size",
            "greatest(weight, 0D) AS weight",
            f"source_size * {literal(float(config.max_passes))} AS supply",
        )
    )
    budget_levels_sql = ", ".join(
        f"struct({literal(budget)} AS budget, {literal(_solve_words_per_weight(sources, budget))} AS level)"
        for budget in sorted(set(map(float, config.budgets)))
    )
    targets = sources.selectExpr("*", f"inline(array({budget_levels_sql}))").selectExpr(
        "origin",
        "budget",
        "source_size",
        "IF(weight > 0, least(supply, level * weight), 0D) AS target",
    )
    return targets.selectExpr(
        "*", "coalesce(floor(try_divide(target, source_size)), 0L) AS passes"
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit weight that meet the budget, by water-filling until no more sources hit their cap."""
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = f"supply <= {literal(words_per_weight)} * weight"
        total_words, capped_words, uncapped_weight, capped_count = sources.selectExpr(
            "sum(source_size)",
            f"sum(IF(weight > 0 AND {is_capped}, supply, 0D))",
            # Decimal sums are order-independent, so reruns give bit-identical results.
            f"sum(CAST(IF({is_capped}, 0D, weight) AS decimal(38, 18)))",
            f"count_if({is_capped})",
        ).first()
        if not uncapped_weight:
            return float("inf")
        if capped_count <= prev_capped_count:
            return words_per_weight
        words_per_weight = (budget * total_words - capped_words) / float(
            uncapped_weight
        )
        prev_capped_count = capped_count


def _refine_thresholds(
    candidates: DataFrame, searches: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """For each search, find the ``threshold`` selecting ``wanted`` words among the source's hashes with ``prefix``."""
    threshold_dfs = []
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = materialize(_find_boundary_buckets(candidates, searches, shift))
        # Include the last remaining hash value if that brings the total closer to the target.
        threshold_sql = "lowest + int(2 * wanted >= words) AS threshold"
        threshold_dfs.append(
            boundaries.filter("lowest = highest").selectExpr(
                "origin", "budget", threshold_sql
            )
        )
        searches = boundaries.filter("lowest < highest").select(
            "origin", "budget", "prefix", "wanted"
        )
        if searches.isEmpty():
            break
        bucketed = candidates.selectExpr(
            "origin", "ticket", "size", f"shiftright(ticket, {shift}) AS prefix"
        )
        unresolved_buckets = searches.select("origin", "prefix").distinct()
        candidates = materialize(
            salted_join(
                bucketed, unresolved_buckets, ["origin", "prefix"], hot_keys, "ticket"
            )
        )
    return reduce(DataFrame.unionByName, threshold_dfs)


def _find_boundary_buckets(
    candidates: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Narrow each search to the sub-bucket where its target is reached, updating ``prefix`` and ``wanted``."""
    histogram = candidates.groupBy(
        "origin", *to_aliased_columns(bucket=f"shiftright(ticket, {shift})")
    ).agg(
        *to_aliased_columns(
            words="sum(size)", lowest="min(ticket)", highest="max(ticket)"
        )
    )
    return (
        histogram.selectExpr("*", f"shiftright(bucket, {BUCKET_BITS}) AS prefix")
        .join(searches, ["origin", "prefix"])
        .selectExpr(
            "*",
            "sum(words) OVER (PARTITION BY origin, budget ORDER BY bucket) - words AS before",
        )
        .filter("before < wanted AND wanted <= before + words")
        .selectExpr(
            "origin",
            "budget",
            "bucket AS prefix",
            "wanted - before AS wanted",
            "words",
            "lowest",
            "highest",
        )
    )
