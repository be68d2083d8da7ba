"""Jobs that run each corpus operator on a data directory's ``documents`` table with production settings.

The jobs return reports with one row per document or piece. Large values, such as token ids, are reported as
checksums so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from product_signals.llm.collocations import mine_collocations
from product_signals.llm.conversations import repair_conversations, repair_report
from product_signals.llm.decontamination import find_contamination, remove_contamination
from product_signals.llm.edit_search import edit_groups
from product_signals.llm.exact_dedup import exact_duplicates
from product_signals.llm.licenses import find_licenses
from product_signals.llm.mixing import Recipe, assign_cyclic_weights, plan_mix
from product_signals.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from product_signals.llm.pseudonyms import pseudonymise
from product_signals.llm.quality import Site, score_documents
from product_signals.llm.randomness import (
    generate_labelled_samples,
    train_randomness_model,
)
from product_signals.llm.secret_scan import RULES, find_secrets
from product_signals.llm.simhash import find_simhash_groups
from product_signals.llm.text_classifier import TextClassifier, train_text_classifier
from product_signals.llm.token_shards import read_token_shards, write_token_shards
from product_signals.llm.tokens import Encoder, tokenize
from product_signals.sources.tables import read_raw_table
from product_signals.sources.workspace import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
STORED_END_ID = 2
PACKED_END_ID = 1

SOURCE_WEIGHTS = (3, 1, 2)
DEFAULT_MIX_CONFIG = Recipe(budgets=(1.5,), max_passes=2)

# For documents without a URL, use the source as the host and the language as the path.
DEFAULT_SITE = Site(host="source", path="lang")

# Spark redacts config keys containing "secret" from its logs.
PSEUDONYM_SECRET_CONF = "spark.product_signals.pseudonym.secret"
_DEMO_KEY = "public key for trial runs only"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus from a data directory."""
    return read_raw_table(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, which cover a subset of the data directory's documents."""
    return read_raw_table(spark, data_dir, "labels")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must not appear in the corpus."""
    return read_raw_table(spark, data_dir, "benchmark")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversation turns from a data directory."""
    return read_raw_table(spark, data_dir, "conversations")


def infer_site(docs: DataFrame) -> Site:
    """Derive host and path expressions from a ``url`` string column, falling back to source and language."""
    return Site.from_url() if ("url", "string") in docs.dtypes else DEFAULT_SITE


def quality_classifier(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Train a classifier on the data directory's labelled documents."""
    return train_text_classifier(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )


def load_packing_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the encoder with the tokenizer and end-of-document token id used for training sequences."""
    return Encoder.from_file(TOKENIZER_FILE, PACKED_END_ID, tokenizer_dir)


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return pack_pieces(
        _tokenize_and_split(docs, tokenizer_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def _tokenize_and_split(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return split_into_pieces(tokenize(docs, load_packing_encoder(tokenizer_dir)))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document using known patterns and a token randomness model.

    The pattern counts and ``base_sha256`` do not depend on model training. ``spans`` lists all findings.
    """

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def count_spans_sql(kind: str) -> str:
        return f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"

    docs = read_documents(spark, data_dir)
    pattern_spans = "filter(spans, span -> span.kind != 'random')"
    return find_secrets(
        docs, train_randomness_model(generate_labelled_samples(docs))
    ).selectExpr(
        "doc_id",
        *(count_spans_sql(rule.kind) for rule in RULES if not rule.must_look_random),
        f"sha2({format_spans_sql(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        count_spans_sql("random"),
        "array_max(spans.log_ratio) AS max_log_ratio",
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences that it mentions or quotes.

    The base columns cover licence name mentions only. ``labels`` also includes template matches, and ``score`` is
    their maximum containment, or 0 if there are none.
    """

    def format_labels_sql(labels_expr: str) -> str:
        return f"array_join(sort_array(array_distinct({labels_expr})), ',')"

    return find_licenses(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        f"{format_labels_sql('mentions.label')} AS base_labels",
        f"{format_labels_sql('concat(mentions.label, matches.label)')} AS labels",
        "coalesce(array_max(matches.containment), 0D) AS score",
    )


def pseudonymise_documents(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Replace card, account and phone numbers, addresses and dates with format-preserving pseudonyms.

    ``key`` defaults to the Spark config ``spark.product_signals.pseudonym.secret``; the job fails if neither is set.
    Adds ``pii_spans`` and ``n_replaced``, overwriting any existing columns with those names.
    """
    key = key or spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not key:
        raise ValueError(f"set {PSEUDONYM_SECRET_CONF} to a secret key")
    pseudonymised = pseudonymise(read_documents(spark, data_dir), key.encode())
    return pseudonymised.withColumn("n_replaced", F.size("pii_spans").cast("long"))


def preview_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview pseudonymisation with a demo key. The key is public, so anyone can reverse the result."""
    return pseudonymise_documents(spark, data_dir, _DEMO_KEY)


def rate_quality(
    spark: SparkSession, data_dir: str, site: Site | None = None
) -> DataFrame:
    """Score each document on its text and site, and flag whether to keep it."""
    docs = read_documents(spark, data_dir)
    return score_documents(
        docs, quality_classifier(spark, data_dir), site or infer_site(docs)
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization, and select one per group to keep."""
    return exact_duplicates(read_documents(spark, data_dir))


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by connecting SimHash fingerprints within a Hamming distance of two."""
    groups = find_simhash_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def find_edited_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by character edit distance."""
    return edit_groups(read_documents(spark, data_dir))


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of copies and words that each document contributes to the training mix."""
    docs = read_documents(spark, data_dir)
    mix_plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), DEFAULT_MIX_CONFIG
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as seekable token shards under ``tokens``, then read them back for a per-document report."""
    shard_dir = f"{resolve_output_folder(spark, data_dir, output_dir, 'store_token_ids')}/tokens"
    encoder = Encoder.from_file(TOKENIZER_FILE, STORED_END_ID, tokenizer_dir)
    write_token_shards(read_documents(spark, data_dir), shard_dir, encoder)
    return (
        read_token_shards(spark, shard_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack the corpus into 4,096-token training sequences, heuristically minimizing the sequence count."""
    return packing_report(read_documents(spark, data_dir), tokenizer_dir)


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed training sequences, with their token ids and document start offsets."""
    return assemble_sequences(
        pack_pieces(_tokenize_and_split(read_documents(spark, data_dir), tokenizer_dir))
    )


def rank_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's top 2,000 collocations of two to five words by association score.

    The score is ``1000 a n / (l r)``, where ``a`` is the phrase count, ``n`` is the total word count, and ``l`` and
    ``r`` are the counts of the phrase's left and right parts.
    """
    return mine_collocations(read_documents(spark, data_dir)).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n_words AS n",
        "score",
    )


def scan_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and the benchmark items that they match."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def decontaminate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with all passages that overlap the benchmark removed."""
    return remove_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def audit_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each conversation's violations and list the minimum-cost edits that repair it."""
    return repair_report(read_conversations(spark, data_dir))


def mend_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after applying the minimum-cost edits that make its roles alternate."""
    return repair_conversations(read_conversations(spark, data_dir))


JOBS = {
    job.__name__: job
    for job in (
        scan_secrets,
        scan_licenses,
        pseudonymise_documents,
        preview_pseudonyms,
        rate_quality,
        find_exact_copies,
        find_near_copies,
        find_edited_copies,
        plan_source_mix,
        store_token_ids,
        pack_documents,
        training_sequences,
        rank_collocations,
        scan_contamination,
        decontaminate_documents,
        audit_conversations,
        mend_conversations,
    )
}
