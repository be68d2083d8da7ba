"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's documents and the data directory. Every stage but the last
preserves its input schema, so stages can be rerun or skipped independently.

Usage: ``python corpus_pipeline.py run --data <folder> --output <folder>``.
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from product_signals.cli import main
from product_signals.llm import jobs
from product_signals.llm.exact_dedup import drop_exact_duplicates
from product_signals.llm.mixing import assign_cyclic_weights, mix_sources
from product_signals.llm.packing import SEQUENCE_TOKENS
from product_signals.llm.quality import MIN_QUALITY, Site, drop_low_quality
from product_signals.llm.simhash import (
    MAX_HAMMING_DISTANCE,
    SHINGLE_WORDS,
    drop_near_duplicates,
)
from product_signals.llm.stages import Stage, run_stages


def filter_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, site: Site | None = None
) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Null texts and texts with no words are also dropped. Long texts are scored in full, and duplicate rows get the
    same result. All input columns are preserved, and empty input returns an empty DataFrame.
    """
    return drop_low_quality(
        docs, jobs.quality_classifier(spark, sf_dir), site or jobs.infer_site(docs)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id.

    Null text is treated as empty. Long texts are compared in full, and repeated rows count as duplicates.
    All input columns are preserved, and empty input returns an empty DataFrame.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the row with the smallest id in each cluster.

    Texts with no words form a single cluster. Long texts are hashed in full, and repeated rows count as duplicates.
    All input columns are preserved, and empty input returns an empty DataFrame.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight.

    Repeated rows keep their id. Null text has size zero, and long texts are never truncated.
    All input columns are preserved, and empty input returns an empty DataFrame.
    """
    return mix_sources(
        docs, assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS), jobs.DEFAULT_MIX_CONFIG
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document, including repeated rows, a position in a training sequence.

    Null text is encoded as just the end-of-text token. Only texts longer than a sequence are split into multiple
    chunks. Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    return jobs.packing_report(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    site: Site | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet.

    With ``output_dir``, each output is persisted in a data directory that any corpus job can read, and later runs skip
    stages whose input and settings are unchanged. Otherwise, each output is deleted once the next one is written.
    Empty input returns an empty DataFrame.
    """
    docs = jobs.read_documents(spark, sf_dir)
    site = site or jobs.infer_site(docs)
    stage_settings = {
        filter_quality: (site, MIN_QUALITY),
        remove_near_copies: (SHINGLE_WORDS, MAX_HAMMING_DISTANCE),
        mix_to_weights: (jobs.SOURCE_WEIGHTS, jobs.DEFAULT_MIX_CONFIG),
        pack_sequences: (jobs.load_packing_encoder(), SEQUENCE_TOKENS),
    }
    stages = [
        Stage(
            name,
            partial(
                stage_fn,
                spark,
                sf_dir=sf_dir,
                **({"site": site} if stage_fn is filter_quality else {}),
            ),
            "pieces" if stage_fn is pack_sequences else "documents",
            repr(stage_settings.get(stage_fn)),
        )
        for name, stage_fn in STAGES
    ]
    return run_stages(docs, stages, [jobs.read_labels(spark, sf_dir)], output_dir)


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
