"""Score document quality from text and source site, using hierarchical empirical Bayes.

Host quality varies around the corpus-wide share of good documents, and path quality varies around that of the host. The
variance components are estimated from the corpus by nested ANOVA, and determine how far each site's observed share is
shrunk towards its parent level (Jewell's hierarchical credibility, 1975). A large site stays close to its observed
share, while a sparse one gets nearly the global prior. A document's final odds are its path's odds times its text's
likelihood ratio.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from product_signals.functions.expressions import clamp, literal, to_aliased_columns
from product_signals.llm.documents import (
    ROW_KEY_SQL,
    left_join_with_bloom_filter,
    join_balanced,
    select_keyed_texts,
    null_safe_key,
    get_unused_column_name,
)
from product_signals.llm.text_classifier import TextClassifier
from product_signals.llm.workers import map_texts
from product_signals.sources.workspace import materialize

MIN_QUALITY = 0.5
# Site priors are clamped to this range so that a confident text score always overrides them.
SITE_PRIOR_RANGE = (0.02, 0.98)
# Lower bound on the variance among the documents of one path.
MIN_WITHIN_VARIANCE = 0.01


@dataclass(frozen=True)
class Site:
    """SQL expressions for a document's host, and for its path within the host."""

    host: str
    path: str

    @classmethod
    def from_url(cls, url: str = "url") -> Site:
        """Extract the host without ``www.`` and the first directory from a URL column. Both are null if it is invalid."""
        host = f"regexp_replace(lower(try_parse_url({url}, 'HOST')), '^www[.]', '')"
        return cls(host, f"regexp_extract(try_parse_url({url}, 'PATH'), '^/([^/]*)/')")


@dataclass(frozen=True)
class VarianceComponents:
    """The mean quality probability and its variance between hosts, between a host's paths and within a path."""

    mean: float
    hosts: float
    paths: float
    within: float


def score_documents(
    docs: DataFrame,
    classifier: TextClassifier,
    site: Site,
    min_quality: float = MIN_QUALITY,
) -> DataFrame:
    """Return ``doc_id``, ``host``, ``path``, the quality probabilities and a ``keep`` flag for every row.

    ``p_text`` is based on the text alone. ``p_host`` and ``p_path`` are leave-one-out site posteriors, so no evidence
    is counted twice. ``p_quality`` combines them, and must be at least ``min_quality`` for the row to be kept.

    A null text or one without words has quality 0, is never kept and does not affect its site's statistics. A null
    host or path forms its own group. Duplicate rows are all counted and get the same result. Other columns are
    ignored, and empty input produces empty output.
    """
    quality_df = _with_quality_scores(docs, classifier, site, min_quality)
    return quality_df.select(
        "row.doc_id", "host", "path", "p_text", "p_host", "p_path", "p_quality", "keep"
    )


def drop_low_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    site: Site,
    min_quality: float = MIN_QUALITY,
) -> DataFrame:
    """Return the rows that ``score_documents`` flags as ``keep``, with all their columns."""
    key_template = "CAST(struct({}, {}, {}) AS struct<row: struct<doc_id: bigint, variant: bigint>, host: string, path: string>)"
    flag_col = get_unused_column_name(docs, "rejected")
    rejected_df = _with_quality_scores(docs, classifier, site, min_quality).filter(
        "NOT keep"
    )
    rejected_keys = rejected_df.selectExpr(
        f"{key_template.format('row', 'host', 'path')} AS row", f"true AS {flag_col}"
    ).distinct()
    flagged_df = left_join_with_bloom_filter(
        docs,
        materialize(rejected_keys),
        key_template.format(ROW_KEY_SQL, site.host, site.path),
    )
    return flagged_df.filter(f"{flag_col} IS NULL").drop(flag_col)


def _with_quality_scores(
    docs: DataFrame, classifier: TextClassifier, site: Site, min_quality: float
) -> DataFrame:
    texts = select_keyed_texts(
        docs, f"string({site.host}) AS host", f"string({site.path}) AS path"
    )
    text_scores = materialize(
        map_texts(texts, lambda batch: [classifier.log_odds(batch)], "log_odds double")
    ).selectExpr(
        "*",
        f"{null_safe_key('host')} AS host_key",
        f"{null_safe_key('path')} AS path_key",
        _sigmoid_expr("log_odds", "p_text"),
    )
    path_stats = materialize(
        text_scores.groupBy("host_key", "path_key").agg(
            *to_aliased_columns(
                n="double(count(p_text))",
                good="coalesce(sum(p_text), 0)",
                squares="sum(p_text * p_text)",
            )
        )
    )
    posteriors_df = _with_site_posteriors(
        text_scores, path_stats, estimate_variance_components(path_stats)
    )
    prior = clamp("p_path", *SITE_PRIOR_RANGE)
    combined_log_odds = f"log_odds - {literal(classifier.prior_log_odds)} + ln(({prior}) / (1 - ({prior})))"
    quality_df = posteriors_df.selectExpr(
        "*", _sigmoid_expr(combined_log_odds, "p_quality")
    )
    keep_expr = f"coalesce(p_quality >= {literal(min_quality - 1e-9)}, false) AS keep"
    return quality_df.selectExpr("*", keep_expr).fillna(0.0, "p_quality")


def estimate_variance_components(path_stats: DataFrame) -> VarianceComponents:
    """Compute moment estimates from each path's count ``n``, sum of probabilities ``good`` and sum of ``squares``."""
    host_stats = (
        path_stats.filter("n > 0")
        .groupBy("host_key")
        .agg(
            *to_aliased_columns(
                size="sum(n)",
                total="sum(good)",
                n_paths="count(*)",
                row_squares="sum(squares)",
                path_squares="sum(good * good / n)",
                size_squares="sum(n * n)",
            )
        )
    )
    sums = host_stats.select(
        *to_aliased_columns(
            n_hosts="count(*)",
            n_paths="sum(n_paths)",
            n="sum(size)",
            good="sum(total)",
            by_row="sum(row_squares)",
            by_path="sum(path_squares)",
            by_host="sum(total * total / size)",
            path_in_host="sum(size_squares / size)",
            path_in_all="try_divide(sum(size_squares), sum(size))",
            host_in_all="try_divide(sum(size * size), sum(size))",
        )
    ).first()
    if not sums.n_hosts:
        return VarianceComponents(0.5, 0.0, 0.0, 1.0)

    def estimate_variance(excess_ss: float, weight: float) -> float:
        return max(excess_ss, 0.0) / weight if weight > 0.5 else 0.0

    grand_mean_ss = sums.good**2 / sums.n
    # A level with one document per group is indistinguishable from noise, so it is pooled into the residual variance.
    levels = (
        (sums.by_path, sums.n_paths),
        (sums.by_host, sums.n_hosts),
        (grand_mean_ss, 1),
        (grand_mean_ss, 0),
    )
    explained_ss, num_groups = next(level for level in levels if level[1] < sums.n)
    within_var = max(
        estimate_variance(sums.by_row - explained_ss, sums.n - num_groups),
        MIN_WITHIN_VARIANCE,
    )
    path_excess_ss = (
        sums.by_path - sums.by_host - (sums.n_paths - sums.n_hosts) * within_var
    )
    path_var = estimate_variance(path_excess_ss, sums.n - sums.path_in_host)
    host_noise = (sums.n_hosts - 1) * within_var + path_var * (
        sums.path_in_host - sums.path_in_all
    )
    host_var = estimate_variance(
        sums.by_host - grand_mean_ss - host_noise, sums.n - sums.host_in_all
    )
    return VarianceComponents(sums.good / sums.n, host_var, path_var, within_var)


def _with_site_posteriors(
    text_scores: DataFrame, path_stats: DataFrame, components: VarianceComponents
) -> DataFrame:
    """Add the leave-one-out posteriors ``p_host`` and ``p_path``."""
    mean, host_var, path_var, within_var = map(
        literal,
        (components.mean, components.hosts, components.paths, components.within),
    )

    def weighted_expr(value: str, n: str) -> str:
        """Weight a path's sum for the host estimate. Even a very large path counts as only one draw from its host."""
        return f"({value} / ({path_var} * {n} + {within_var}))"

    host_stats = path_stats.groupBy("host_key").agg(
        *to_aliased_columns(
            host_n=f"sum({weighted_expr('n', 'n')})",
            host_good=f"sum({weighted_expr('good', 'n')})",
        )
    )
    site_stats = materialize(
        join_balanced(path_stats, host_stats, ["host_key"], "path_key")
    )
    leave_one_out_df = join_balanced(
        text_scores, site_stats, ["host_key", "path_key"], "row"
    ).selectExpr(
        "*",
        "n - int(p_text IS NOT NULL) AS other_n",
        "good - coalesce(p_text, 0) AS other_good",
    )
    host_n = (
        f"host_n - {weighted_expr('n', 'n')} + {weighted_expr('other_n', 'other_n')}"
    )
    host_good = f"host_good - {weighted_expr('good', 'n')} + {weighted_expr('other_good', 'other_n')}"
    p_host = f"({mean} + {host_var} * ({host_good})) / (1 + {host_var} * ({host_n}))"
    p_path = f"({within_var} * p_host + {path_var} * other_good) / ({within_var} + {path_var} * other_n)"
    return leave_one_out_df.selectExpr("*", f"{p_host} AS p_host").selectExpr(
        "*", f"{p_path} AS p_path"
    )


def _sigmoid_expr(log_odds: str, alias: str) -> str:
    return f"1 / (1 + exp(-({log_odds}))) AS {alias}"
