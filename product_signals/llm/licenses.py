"""Detect license statements with an exact set-similarity join, using only DataFrame operations.

Texts are split into overlapping blocks, and blocks and templates are represented as token sets. Tokens are word
bigrams, so word order matters while line breaks and comment markers do not. A block matches a template if it contains
a given fraction of the template's tokens. The join is PPJoin (Xiao, Wang, Lin and Yu, WWW 2008): with tokens sorted by
ascending corpus frequency, length, prefix and positional filters prune most pairs without false negatives.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from product_signals.functions.expressions import (
    TOLERANCE,
    array_literal,
    literal,
    to_aliased_columns,
)
from product_signals.llm.documents import select_texts
from product_signals.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from product_signals.sources.workspace import materialize

MIN_CONTAINMENT = 0.8
# Words between block starts. Blocks are twice this long, so any passage of this length fits within one block.
BLOCK_STRIDE = 64

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def extract_words(text: str) -> list[str]:
    """Split a text into words, lowercasing ASCII letters only."""
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def extract_bigrams(text: str) -> set[str]:
    """Return the distinct word bigrams in a text."""
    return {" ".join(pair) for pair in pairwise(extract_words(text))}


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
    stride: int = BLOCK_STRIDE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, phrase ``mentions`` and template ``matches`` for each input row.

    A mention holds the phrase's zero-based start index (``word``) and its ``label``. A match holds the block's start
    index (``word``), a ``label`` and the ``containment``. Each license is reported once per block with its highest
    containment, excluding similar licenses that match only on the same words. Blocks overlap, so one statement
    usually matches twice. Both arrays are sorted.

    Null or empty text yields zero words and empty arrays. Rows are scanned independently, regardless of their ids or
    any duplicates. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    if not templates or not all(
        2 <= len(extract_words(template.text)) <= stride + 1 for template in templates
    ):
        raise ValueError(
            f"templates are needed, and each must have from 2 to {stride + 1} words"
        )
    vocabulary = sorted(
        set().union(*(extract_bigrams(template.text) for template in templates))
    )
    scanned = materialize(_scan_documents(docs, vocabulary, phrases, stride))
    blocks = scanned.selectExpr("row", "inline(blocks)")
    matches = _similarity_join(
        blocks,
        templates,
        _sort_tokens_by_frequency(blocks, vocabulary),
        min_containment,
    )
    best_matches = _drop_subsumed_matches(matches)
    matches_by_row = best_matches.groupBy("row").agg(
        *to_aliased_columns(
            matches="sort_array(collect_list(struct(word, label, containment)))"
        )
    )
    return scanned.join(matches_by_row, "row", "left").selectExpr(
        "doc_id", "n_words", "mentions", "coalesce(matches, array()) AS matches"
    )


def _scan_documents(
    docs: DataFrame, vocabulary: Sequence[str], phrases: Mapping[str, str], stride: int
) -> DataFrame:
    """Extract word counts, mentions and blocks in one pass. Blocks keep only template tokens, as no others can match."""
    lowercase_sql = (
        f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    first_words_sql = ", ".join(
        map(literal, sorted({token.split(" ")[0] for token in vocabulary}))
    )
    bigram_sql = "concat(word, ' ', get(words, at + 1))"
    token_sql = f"IF(word IN ({first_words_sql}) AND {bigram_sql} IN ({', '.join(map(literal, vocabulary))}), {bigram_sql}, NULL)"
    block_tokens_sql = f"slice(tokens, at + 1, {2 * stride})"
    ordered_tokens_sql = f"array_join({block_tokens_sql}, ',', '') AS in_order"
    block_sql = f"struct(bigint(at) AS word, array_distinct(array_compact({block_tokens_sql})) AS tokens, {ordered_tokens_sql})"
    starts_sql = f"sequence(0, greatest(size(tokens) - {stride} - 1, 0), {stride})"
    return (
        select_texts(docs)
        .selectExpr(
            "doc_id",
            f"regexp_extract_all({lowercase_sql}, {literal(WORD_PATTERN)}, 0) AS words",
        )
        .selectExpr("*", f"transform(words, (word, at) -> {token_sql}) AS tokens")
        .selectExpr(
            "monotonically_increasing_id() AS row",
            "doc_id",
            "bigint(size(words)) AS n_words",
            f"{_build_mentions_sql(phrases)} AS mentions",
            f"filter(transform({starts_sql}, at -> {block_sql}), block -> size(block.tokens) > 0) AS blocks",
        )
    )


def _build_mentions_sql(phrases: Mapping[str, str]) -> str:
    """Build a SQL expression that finds every position in ``words`` where a phrase starts."""
    mention_arrays = ["CAST(array() AS array<struct<word: bigint, label: string>>)"]
    for phrase, label in phrases.items():
        words = extract_words(phrase)
        if not words:
            raise ValueError(f"the phrase for {label} has no words")
        phrase_condition = " AND ".join(
            f"get(words, at + {offset}) = {literal(word)}"
            for offset, word in enumerate(words)
        )
        positions_sql = f"IF(array_contains(words, {literal(words[0])}), sequence(0, size(words) - 1), array())"
        mention_sql = f"struct(bigint(at) AS word, {literal(label)} AS label)"
        mention_arrays.append(
            f"transform(filter({positions_sql}, at -> {phrase_condition}), at -> {mention_sql})"
        )
    return f"sort_array(concat({', '.join(mention_arrays)}))"


def _sort_tokens_by_frequency(
    blocks: DataFrame, vocabulary: Sequence[str]
) -> list[str]:
    """Sort template tokens by descending block frequency. Collects at most one count per token to the driver."""
    counts = dict(
        blocks.selectExpr("explode(tokens) AS token").groupBy("token").count().collect()
    )
    return sorted(vocabulary, key=lambda token: -counts.get(token, 0))


def _similarity_join(
    blocks: DataFrame,
    templates: Sequence[LicenseTemplate],
    tokens_by_frequency: Sequence[str],
    min_containment: float,
) -> DataFrame:
    """Return one row per block-template pair whose ``overlap`` meets the containment threshold.

    ``shared`` holds the common tokens, and ``quotes`` holds the spans of the block that match the template verbatim.
    """
    # Negative ranks make the rarest tokens sort first, while the most frequent remain the fastest to look up.
    rank_by_token = {
        token: -position for position, token in enumerate(tokens_by_frequency, 1)
    }
    template_structs = []
    min_overlap = len(rank_by_token)
    for label, family, text in templates:
        ranks = sorted(rank_by_token[token] for token in extract_bigrams(text))
        required_overlap = max(1, math.ceil(min_containment * len(ranks) - TOLERANCE))
        bigrams_sql = array_literal(
            [" ".join(pair) for pair in pairwise(extract_words(text))]
        )
        template_structs.append(
            f"struct({literal(label)}, {literal(family)}, {bigrams_sql}, {array_literal(ranks)}, {required_overlap})"
        )
        min_overlap = min(min_overlap, required_overlap)
    # Prefix filter: two sorted sets with n common tokens must share one that is not among the last n - 1 of either.
    template_prefixes = (
        blocks.sparkSession.range(1, numPartitions=1)
        .selectExpr(
            f"inline(array({', '.join(template_structs)})) AS (label, family, wording, wanted, needed)"
        )
        .selectExpr(
            "*",
            "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (wanted_at, rank)",
        )
    )
    ranks = f"sort_array(transform(tokens, token -> -int(array_position({array_literal(tokens_by_frequency)}, token))))"
    block_prefixes = (
        blocks.filter(f"size(tokens) >= {min_overlap}")
        .selectExpr("row", "word", "in_order", f"{ranks} AS held")
        .selectExpr(
            "*",
            f"posexplode(slice(held, 1, size(held) - {min_overlap} + 1)) AS (held_at, rank)",
        )
    )
    length_filter = "size(held) >= needed"
    positional_filter = (
        "least(size(held) - held_at, size(wanted) - wanted_at) >= needed"
    )
    is_first_common_token = (
        "NOT arrays_overlap(slice(held, 1, held_at), slice(wanted, 1, wanted_at))"
    )
    is_exact_match = (
        "placed[at] = wording[0] AND slice(placed, at + 1, size(wording)) = wording"
    )
    span_sql = "struct(at AS start, at + size(wording) AS stop)"
    exact_spans_sql = f"transform(filter(sequence(0, size(placed) - 1), at -> {is_exact_match}), at -> {span_sql})"
    return (
        # The broadcast side is built only from the templates, so it does not grow with the corpus.
        block_prefixes.join(F.broadcast(template_prefixes), "rank")
        .filter(f"{length_filter} AND {positional_filter} AND {is_first_common_token}")
        .selectExpr("*", "size(array_intersect(held, wanted)) AS overlap")
        .filter("overlap >= needed")
        .selectExpr(
            "*",
            "array_intersect(held, wanted) AS shared",
            "split(in_order, ',') AS placed",
        )
        .selectExpr(
            "*", "overlap / size(wanted) AS containment", f"{exact_spans_sql} AS quotes"
        )
        .select(
            "row",
            "word",
            "family",
            "label",
            "overlap",
            "containment",
            "shared",
            "quotes",
        )
    )


def _drop_subsumed_matches(matches: DataFrame) -> DataFrame:
    """Return each block's labels, dropping matches subsumed by a higher-ranked match in the same family.

    A match is subsumed if a higher-ranked match contains all its shared tokens, and each of its verbatim spans lies
    within a span of a higher-ranked match. For example, "CC BY-NC-SA" is not also reported as "CC BY-NC", but a block
    that states both keeps both.
    """

    def build_better_match_predicate(condition: str) -> str:
        return f"exists(rivals, rival -> rival.merit > own.merit AND {condition})"

    tokens_subsumed = build_better_match_predicate(
        "size(array_except(own.shared, rival.shared)) = 0"
    )
    span_subsumed = build_better_match_predicate(
        "exists(rival.quotes, wide -> wide.start <= part.start AND part.stop <= wide.stop)"
    )
    best_matches_sql = f"filter(rivals, own -> NOT ({tokens_subsumed} AND forall(own.quotes, part -> {span_subsumed})))"
    return (
        # The collected list is bounded: a block has at most one match per template.
        matches.groupBy("row", "word", "family")
        .agg(
            *to_aliased_columns(
                rivals="collect_list(struct(struct(containment, overlap, label) AS merit, shared, quotes))"
            )
        )
        .selectExpr("row", "word", "family", f"inline({best_matches_sql}.merit)")
        .groupBy("row", "word", "family", "label")
        .agg(*to_aliased_columns(containment="max(containment)"))
    )
