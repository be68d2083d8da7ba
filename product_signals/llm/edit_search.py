"""Near-duplicate detection by edit distance: LSH bands generate candidate pairs, and the exact distance verifies them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from product_signals.functions.expressions import literal, to_aliased_columns
from product_signals.llm.anchored_walks import compute_anchored_bands
from product_signals.llm.bloom import BloomFilter
from product_signals.llm.documents import (
    MAX_KEY_FILTER_WORDS,
    join_balanced,
    select_texts,
)
from product_signals.llm.edit_distance import edit_distances
from product_signals.llm.edit_embedding import EmbeddingConfig
from product_signals.llm.pair_blocks import filter_near_duplicate_pairs
from product_signals.llm.rare_segments import (
    MAX_SUPPORTED_EDIT_RATIO,
    find_segment_candidates,
    size_class_expr,
)
from product_signals.llm.shared_bands import find_shared_bands
from product_signals.llm.workers import SLICE_BYTES, ship_package, slice_bounds
from product_signals.operators.graph import connected_components
from product_signals.sources.workspace import materialize

# Near-duplicates differ by at most this many edits per character of the longer text.
MAX_EDIT_RATIO = 0.05
# A high edit count misaligns most walks, so the search uses many walks. Their bands cover texts of up to about 1,000
# characters, and anchored bands cover all but the shortest texts. Combined candidate recall is over 90% at any length.
SEARCH_EMBEDDING = EmbeddingConfig(walks=24, samples=42, band_samples=7)
# Bands with more similar-length texts than this use rare-segment matching instead of pairwise candidate generation.
HOT_BAND_THRESHOLD = 16


def edit_groups(
    docs: DataFrame,
    max_edit_share: float = MAX_EDIT_RATIO,
    embedding: EmbeddingConfig = SEARCH_EMBEDDING,
    crowded_band: int = HOT_BAND_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``group_id``, the smallest id in its connected component of near-duplicates.

    Two texts are connected if they share a fingerprint band or an anchored band and their edit distance is within the
    limit. Identical texts are deduplicated before the search. Each band's texts are first compared with one pivot,
    which connects a large cluster in linear time. Only texts outside the band's largest component are then compared
    with the rest, so no edge that could merge two components is missed. In a hot band (e.g. pages with the same
    header), a lossless filter selects those pairs and may add near-duplicates from other hot bands.

    Null and empty texts form one group, and duplicate input rows each produce an output row. Null ids are ignored when
    choosing ``group_id``. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 <= max_edit_share <= MAX_SUPPORTED_EDIT_RATIO:
        raise ValueError(
            f"max_edit_share must lie between 0 and {MAX_SUPPORTED_EDIT_RATIO}"
        )
    hashed_docs = select_texts(docs).selectExpr("*", "sha2(text, 256) AS digest")
    doc_digests = materialize(hashed_docs.drop("text"))
    distinct_texts = _deduplicate_texts(hashed_docs, doc_digests)
    texts = materialize(
        distinct_texts.selectExpr(
            "*", "monotonically_increasing_id() AS node", "length(text) AS size"
        )
    )

    band_members = materialize(
        find_shared_bands(texts, embedding).join(texts.select("node", "size"), "node")
    )
    pivots = band_members.groupBy("band").agg(
        *to_aliased_columns(
            other="struct(min(node) AS node, min_by(size, node) AS size)"
        )
    )
    with_pivot = join_balanced(band_members, pivots, ["band"], "node").filter(
        "node != other.node"
    )
    edges = _verify_pairs(
        with_pivot.selectExpr("struct(node, size) AS one", "other"),
        texts,
        max_edit_share,
    )
    unresolved_pairs = _find_unresolved_pairs(
        _add_component(band_members, edges), texts, max_edit_share, crowded_band
    )
    edges = edges.unionByName(_verify_pairs(unresolved_pairs, texts, max_edit_share))

    with_component = _add_component(texts.select("node", "digest", "first_id"), edges)
    group_ids = with_component.groupBy("component").agg(
        *to_aliased_columns(group_id="min(first_id)")
    )
    groups = join_balanced(with_component, group_ids, ["component"], "node")
    return join_balanced(doc_digests, groups, ["digest"], "doc_id").select(
        "doc_id", "group_id"
    )


def add_pair_comparison(
    pairs: DataFrame, left_prefix: str, right_prefix: str, output_col: str
) -> DataFrame:
    """Apply the ``edit_groups`` checks to the given pairs and add a struct column of ``shares_band`` and ``edits``.

    ``left_prefix`` and ``right_prefix`` identify each side's ``text`` and ``fingerprint`` columns. Fingerprints must be
    computed with ``SEARCH_EMBEDDING``. Pairs that fail the length filter are treated as sharing no band. ``edits`` is
    null unless the texts share a band and are near-duplicates. Null texts are treated as empty. All input rows and
    columns are preserved, and empty input returns an empty result.
    """

    def compare_pairs(
        left_texts: pa.Array, right_texts: pa.Array, fingerprints_overlap: pa.Array
    ) -> pa.Array:
        shares_band = pc.and_(fingerprints_overlap, left_texts.is_valid()).to_pylist()
        for i in pc.indices_nonzero(
            pc.and_not(left_texts.is_valid(), fingerprints_overlap)
        ).to_pylist():
            left_bands, right_bands = compute_anchored_bands(
                pa.array([left_texts[i], right_texts[i]])
            ).to_pylist()
            shares_band[i] = not set(left_bands).isdisjoint(right_bands)
        shares_band = pa.array(shares_band, pa.bool_())
        edits = _compute_near_duplicate_distances(
            pc.if_else(shares_band, left_texts, None), right_texts, MAX_EDIT_RATIO
        )
        return pa.StructArray.from_arrays(
            [shares_band, edits], ["shares_band", "edits"]
        )

    ship_package(pairs.sparkSession)
    text_exprs = [
        f"coalesce({prefix}text, '')" for prefix in (left_prefix, right_prefix)
    ]
    length_filter = _length_filter_sql(
        *(f"length({text})" for text in text_exprs), MAX_EDIT_RATIO
    )
    bands_sql = ", ".join(
        SEARCH_EMBEDDING.bands(f"{prefix}fingerprint")
        for prefix in (left_prefix, right_prefix)
    )
    udf_args = (
        *(f"IF({length_filter}, {text}, NULL)" for text in text_exprs),
        f"{length_filter} AND arrays_overlap({bands_sql})",
    )
    return pairs.withColumn(
        output_col,
        F.arrow_udf(compare_pairs, "shares_band boolean, edits long")(
            *map(F.expr, udf_args)
        ),
    )


def _compute_near_duplicate_distances(
    left_texts: pa.Array, right_texts: pa.Array, max_edit_ratio: float
) -> pa.Array:
    """Return each pair's edit distance, or null if either text is null or the texts are not near-duplicates."""
    # A null text has length NaN, so it always fails the length filter.
    lengths = np.array(
        [
            pc.utf8_length(texts).to_numpy(zero_copy_only=False)
            for texts in (left_texts, right_texts)
        ]
    )
    limits = np.floor(max_edit_ratio * lengths.max(axis=0))
    candidate_indices = np.flatnonzero(abs(lengths[0] - lengths[1]) <= limits)
    distances = np.ma.masked_all(len(left_texts), np.int64)
    for start, stop in slice_bounds(left_texts.take(candidate_indices), SLICE_BYTES):
        row_indices = candidate_indices[start:stop]
        encoded = pa.concat_arrays(
            [left_texts.take(row_indices), right_texts.take(row_indices)]
        ).dictionary_encode()
        text_indices = encoded.indices.to_numpy().reshape(2, -1)
        distances[row_indices] = edit_distances(
            encoded.dictionary.to_pylist(), *text_indices, limits[row_indices]
        )
    return pa.array(distances)


def _length_filter_sql(
    left_length: str, right_length: str, max_edit_ratio: float
) -> str:
    return f"abs({left_length} - {right_length}) <= {literal(float(max_edit_ratio))} * greatest({left_length}, {right_length})"


def _deduplicate_texts(hashed_docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Return one row per ``digest`` with its ``first_id`` and ``text``. Only possible duplicates are shuffled."""
    duplicate_digests = materialize(
        digests.groupBy("digest").count().filter("count > 1")
    )
    key = "xxhash64(digest)"
    possible_duplicates, unique_docs = BloomFilter.of(
        duplicate_digests, key, MAX_KEY_FILTER_WORDS
    ).split(hashed_docs, key)
    deduplicated = possible_duplicates.groupBy("digest").agg(
        *to_aliased_columns(first_id="min(doc_id)", text="first(text)")
    )
    return deduplicated.unionByName(unique_docs.withColumnRenamed("doc_id", "first_id"))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, max_edit_ratio: float
) -> DataFrame:
    return filter_near_duplicate_pairs(
        pairs.filter(_length_filter_sql("one.size", "other.size", max_edit_ratio)),
        texts,
        max_edit_ratio,
    )


def _add_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    joined = df.join(connected_components(edges), "node", "left")
    return materialize(joined.withColumn("component", F.coalesce("component", "node")))


def _find_unresolved_pairs(
    band_members: DataFrame, texts: DataFrame, max_edit_ratio: float, crowded_band: int
) -> DataFrame:
    """Return candidate pairs covering all near-duplicates that share a band but are not yet connected.

    A cell is the subset of a band in two adjacent size classes, so near-duplicates that share a band also share a cell.
    """
    component_sizes = band_members.groupBy("band", "component").count()
    band_stats = component_sizes.groupBy("band").agg(
        *to_aliased_columns(
            largest="max(struct(count, component)).component", groups="count(*)"
        )
    )
    multi_component = join_balanced(
        band_members, band_stats.filter("groups > 1"), ["band"], "node"
    )
    cells_sql = ", ".join(
        f"xxhash64(band, {size_class_expr('size', max_edit_ratio)} + {offset})"
        for offset in (0, 1)
    )
    flagged = materialize(
        multi_component.selectExpr(
            "band", "node", "size", "component", "component != largest AS seeks"
        )
    )
    cell_members = flagged.selectExpr(
        "* EXCEPT (band)", f"explode(array({cells_sql})) AS cell"
    )
    cell_stats = cell_members.groupBy("cell").agg(
        *to_aliased_columns(
            members="count(*)", mixed="min(component) != max(component)"
        )
    )
    unresolved = materialize(
        join_balanced(
            cell_members, cell_stats.filter("mixed").drop("mixed"), ["cell"], "node"
        )
    )
    small_cells = unresolved.filter(f"members <= {crowded_band}")
    hot_cells = unresolved.filter(f"members > {crowded_band}")

    probes = small_cells.filter("seeks").selectExpr(
        "cell", "component AS theirs", "struct(node, size) AS other"
    )
    pairs = (
        small_cells.join(probes, "cell")
        .filter("component != theirs")
        .selectExpr("struct(node, size) AS one", "other")
    )
    if hot_cells.isEmpty():
        return pairs
    hot_nodes = materialize(
        hot_cells.groupBy("node", "component").agg(
            *to_aliased_columns(seeks="bool_or(seeks)")
        )
    )
    prefiltered, _ = BloomFilter.of(
        hot_nodes, "xxhash64(node)", MAX_KEY_FILTER_WORDS
    ).split(texts, "xxhash64(node)")
    hot_texts = materialize(
        prefiltered.select("node", "size", "text").join(hot_nodes, "node")
    )
    return pairs.unionByName(
        find_segment_candidates(hot_texts.filter("seeks"), hot_texts, max_edit_ratio)
    )
