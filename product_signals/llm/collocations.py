"""Mine collocations: phrases that occur far more often than expected by chance under any split into two parts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from product_signals.functions.expressions import to_aliased_columns
from product_signals.llm.documents import TEXT_SQL
from product_signals.llm.phrase_counts import find_frequent_phrases
from product_signals.llm.prefix_free import (
    PHRASE_DELIMITERS,
    TRIGGER_MODULUS,
    build_chunk_dictionary,
)
from product_signals.operators.joins import find_hot_keys, salted_join
from product_signals.sources.workspace import materialize

UNKNOWN_LANG = "und"
SCORE_SCALE = 1000

# Top phrases are first selected within each salt bucket, so that no single task ranks an entire language.
_RANKING_SALT_BUCKETS = 256


@dataclass(frozen=True)
class PhraseRules:
    """Thresholds for selecting collocations.

    A candidate has two to ``max_words`` words and at least ``min_count`` occurrences. It is dropped as a fragment if a
    longer candidate contains it and has at least ``fragment_percent`` percent of its occurrences. The ``top``
    highest-ranked candidates are kept per language.
    """

    max_words: int = 5
    min_count: int = 100
    fragment_percent: int = 100
    top: int = 2000

    def __post_init__(self) -> None:
        if self.max_words < 2 or min(self.min_count, self.top) < 1:
            raise ValueError(
                "phrases need at least two words, one occurrence and one place in the ranking"
            )


def mine_collocations(
    docs: DataFrame,
    rules: PhraseRules = PhraseRules(),
    trigger_modulus: int = TRIGGER_MODULUS,
) -> DataFrame:
    """Return the top phrases per ``lang``: ``rank``, ``phrase``, ``count``, the lowest-scoring ``cut`` and its ``score``.

    Text is tokenized on spaces and tabs, with A-Z lowercased, and phrases never span punctuation or line breaks.
    Splitting a phrase after ``cut`` words gives two parts that occur ``left_count`` and ``right_count`` times among the
    language's ``n_words``. The score is the exact floor of 1000 times the ratio of the observed count to the count
    expected if the parts were independent. Ties between cuts go to the earliest. Ranking ties are broken by descending
    count, then by the phrase's byte order.

    Null and empty texts contribute no words, and long texts are not truncated. A null language defaults to ``und``.
    Duplicate rows are all counted. IDs and other columns are ignored, and empty input produces an empty result.
    ``trigger_modulus`` does not affect the result.
    """
    texts = docs.selectExpr(
        f"coalesce(string(lang), '{UNKNOWN_LANG}') AS lang", f"{TEXT_SQL} AS text"
    )
    dictionary = materialize(
        build_chunk_dictionary(texts, rules.max_words - 1, trigger_modulus)
    )
    frequent_phrases = find_frequent_phrases(
        dictionary, rules.max_words, rules.min_count
    )
    word_totals = materialize(
        dictionary.groupBy("lang").agg(
            *to_aliased_columns(phrase="''", count="sum(own * frequency)")
        )
    )
    candidates = _drop_fragments(
        frequent_phrases.filter("words > 1"), rules.fragment_percent
    )
    return _rank_top_phrases(
        _score_candidates(
            candidates, frequent_phrases.drop("words").unionByName(word_totals)
        ),
        rules.top,
    )


def build_collocations_sql(rules: PhraseRules) -> str:
    """Build a DuckDB query that reproduces the ``mine_collocations`` ranking by enumerating every phrase occurrence."""
    return rf"""
WITH pieces AS (
    SELECT coalesce(lang, '{UNKNOWN_LANG}') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[{PHRASE_DELIMITERS}]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, words[place:place + size - 1] AS words, count(*) AS f
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM pieces, range(1, {rules.max_words + 1}) t(size)
    )
    GROUP BY ALL
    HAVING f >= {rules.min_count}
), fragments AS (
    SELECT lang, words[first:last] AS words, max(f) AS longer
    FROM counts, range(1, {rules.max_words + 1}) t(first), range(1, {rules.max_words + 1}) u(last)
    WHERE first < last AND last <= len(counts.words) AND last - first + 1 < len(counts.words)
    GROUP BY ALL
), scored AS (
    SELECT cut.lang, array_to_string(cut.words, ' ') AS phrase, cut.f AS a, head.f AS l, rest.f AS r, n,
        ({SCORE_SCALE} * a::HUGEINT * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts LEFT JOIN fragments USING (lang, words)) AS cut
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    JOIN counts AS head ON head.lang = cut.lang AND head.words = cut.words[:k]
    JOIN counts AS rest ON rest.lang = cut.lang AND rest.words = cut.words[k + 1:]
    WHERE longer IS NULL OR 100 * longer < {rules.fragment_percent} * cut.f
    QUALIFY row_number() OVER (PARTITION BY cut.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= {rules.top}
"""


COLLOCATIONS_SQL = build_collocations_sql(PhraseRules())


def _drop_fragments(candidates: DataFrame, fragment_percent: int) -> DataFrame:
    """Drop candidates that are fragments of a longer candidate.

    Checking candidates that are one word longer is sufficient, because further extensions cannot occur more often.
    """
    prefix_and_suffix = "array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))"
    subphrases = candidates.filter("words > 2").selectExpr(
        "lang", "count", f"explode({prefix_and_suffix}) AS phrase"
    )
    max_extension_counts = subphrases.groupBy("lang", "phrase").agg(
        *to_aliased_columns(longer="max(count)")
    )
    joined_df = candidates.join(max_extension_counts, ["lang", "phrase"], "left")
    return joined_df.filter(
        f"longer IS NULL OR 100 * longer < {fragment_percent} * count"
    ).drop("longer")


def _score_candidates(candidates: DataFrame, phrase_counts: DataFrame) -> DataFrame:
    """Return each candidate's lowest-scoring cut. In ``phrase_counts``, the empty phrase holds the language's word count."""
    parts_expr = """stack(3, 'left_count', substring_index(phrase, ' ', cut),
        'right_count', substring_index(phrase, ' ', cut - words), 'n_words', '') AS (role, part)"""
    cuts = candidates.selectExpr("*", "explode(sequence(1, words - 1)) AS cut")
    join_key_expr = "xxhash64(lang, part) AS part_hash"
    parts_df = materialize(
        cuts.selectExpr("*", parts_expr).selectExpr("*", join_key_expr)
    )
    lookup_df = phrase_counts.selectExpr(
        "lang", "phrase AS part", "count AS part_count"
    ).selectExpr("*", join_key_expr)
    joined_df = salted_join(
        parts_df,
        lookup_df,
        ["part_hash", "lang", "part"],
        find_hot_keys(parts_df, "part_hash"),
        "phrase",
    )
    pivot_exprs = {
        role: f"max(IF(role = '{role}', part_count, NULL))"
        for role in ("left_count", "right_count", "n_words")
    }
    return (
        joined_df.groupBy("lang", "phrase", "count", "cut")
        .agg(*to_aliased_columns(**pivot_exprs))
        .groupBy("lang", "phrase", "count")
        .agg(
            *to_aliased_columns(
                weakest=f"min(struct({build_score_sql('count', *pivot_exprs)} AS score, cut, {', '.join(pivot_exprs)}))"
            )
        )
        .select("lang", "phrase", "count", "weakest.*")
    )


def build_score_sql(count: str, left_count: str, right_count: str, n_words: str) -> str:
    """Build the SQL expression for a cut's score. Uses decimals because the products can overflow 64 bits."""
    to_decimal = "CAST({} AS decimal(19, 0))".format
    return f"({to_decimal(count)} * {n_words} * {SCORE_SCALE}) div ({to_decimal(left_count)} * {right_count})"


def _rank_top_phrases(scored_df: DataFrame, top_n: int) -> DataFrame:
    def keep_top_n(df: DataFrame, partition_by: str) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, count DESC, phrase)"
        return df.selectExpr(*scored_df.columns, f"bigint({rank_expr}) AS rank").filter(
            f"rank <= {top_n}"
        )

    ranked_df = keep_top_n(
        keep_top_n(scored_df, f"lang, pmod(xxhash64(phrase), {_RANKING_SALT_BUCKETS})"),
        "lang",
    )
    return ranked_df.select(
        "lang",
        "rank",
        "phrase",
        "count",
        "cut",
        "left_count",
        "right_count",
        "n_words",
        "score",
    )
