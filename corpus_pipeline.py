"""Build a training mix from raw documents: filter by quality and language, deduplicate, decontaminate, mix sources.

Run it with `spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`. `DATA_DIR` must contain `documents.parquet`,
`labels.parquet` and `benchmark.parquet`. Stages only drop or repeat rows; the schema and values are preserved.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm.decontamination import drop_contaminated
from candlewick.llm.language import filter_by_language, train_language_identifier
from candlewick.llm.mixing import assign_cyclic_weights, plan_mix
from candlewick.llm.near_duplicates import drop_near_duplicates
from candlewick.llm.quality import filter_by_quality, train_quality_classifier
from candlewick.llm.queries import (
    MIX_BUDGET,
    QUALITY_METADATA,
    SOURCE_WEIGHTS,
    read_corpus_table,
)
from candlewick.session import build_session
from candlewick.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents."""
    corpus, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return filter_by_quality(
        docs, train_quality_classifier(corpus, labels, QUALITY_METADATA)
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be confidently identified as one of the corpus languages."""
    return filter_by_language(docs, train_language_identifier(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source meets its target share of the word budget."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), [MIX_BUDGET]
    ).apply(docs, MIX_BUDGET)


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in `sf_dir`, materializing each stage's output to scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
