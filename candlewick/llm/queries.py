"""Queries that apply each corpus operator to a full table in a dataset directory, returning one row per input row.

Models are trained on a split chosen by a checksum of the id. The remaining rows are flagged as `held_out`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.decontamination import contamination
from candlewick.llm.embeddings import find_embedding_components
from candlewick.llm.extraction import (
    default_labelled_blocks,
    extract_main_text,
    train_block_tree,
)
from candlewick.llm.language import train_language_identifier
from candlewick.llm.language_model import train_model
from candlewick.llm.license_templates import CORE_NAMES, TEMPLATES
from candlewick.llm.licenses import index_templates
from candlewick.llm.mixing import assign_cyclic_weights, plan_mix
from candlewick.llm.near_duplicates import find_near_duplicate_components
from candlewick.llm.quality import MIN_SCORE, train_quality_classifier
from candlewick.llm.toxicity import CATEGORY_SEEDS, train_chain

QUALITY_METADATA = ("n_chars",)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir` without enforcing a schema."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _is_in_fold(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. A null id belongs to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language by PPM code length, with a confidence score."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(4, 2)
    prediction = train_language_identifier(docs.filter(~held_out)).identify(
        F.col("text")
    )
    return docs.select("doc_id", held_out, prediction.alias("guess")).selectExpr(
        "doc_id",
        "held_out",
        "guess.lang AS lang_pred",
        "guess.confidence AS score",
        "guess.bits_per_byte",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to components at 80% word-bigram Jaccard similarity and flag the one to keep in each."""
    components = find_near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=2
    )
    return components.withColumn("kept", F.expr("doc_id <=> component_id"))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a Kneser-Ney trigram model and a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(10, 0)
    model = train_model(docs.filter(~held_out))
    return docs.select(
        "doc_id", held_out, model.score(F.col("text")).alias("scored")
    ).selectExpr(
        "doc_id",
        "held_out",
        "scored.n_tokens",
        "scored.n_known",
        f"{model.train_tokens}L AS train_tokens",
        "scored.unigram_log10_probability AS base_score",
        "scored.log10_probability AS score",
        "scored.perplexity",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's overall and per-category toxicity probabilities with a classifier chain."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(5, 1)
    chain = train_chain(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(~held_out),
        ["toxic"],
        CATEGORY_SEEDS,
    )
    return docs.select(
        "doc_id", held_out, chain.probabilities(F.col("text")).alias("chance")
    ).selectExpr(
        "doc_id",
        "held_out",
        "chance.toxic AS score",
        "int(chance.toxic >= 0.5) AS predicted",
        *[f"chance.{category} AS {category}_score" for category in CATEGORY_SEEDS],
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component and `kept` flag at 0.93 cosine similarity within its label."""
    components = find_embedding_components(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return components.withColumn("kept", F.expr("vec_id <=> component_id"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    text = extract_main_text(
        F.col("html"), train_block_tree(default_labelled_blocks(spark))
    )
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document names or quotes. The `base` columns cover the MIT, Apache and GPL names."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = docs.select(
        "doc_id", index_templates(docs).scan(F.col("text")).alias("scan")
    ).select("doc_id", "scan.*")
    core_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(
            [TEMPLATES.index(name) for name in CORE_NAMES]
        ),
    )
    return scanned.withColumn("core", core_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(core)) AS n_base",
        "array_min(core.first_word) AS first_word",
        "array_max(core.first_word) AS last_word",
        "array_join(sort_array(array_distinct(core.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.containment), 0D) AS score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, the matched items and a contamination flag."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a factorisation machine."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(3, 1)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    score = train_quality_classifier(docs, labels, QUALITY_METADATA).score(docs)
    scored = docs.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with cyclic source weights 5, 2, 1 and a budget of 150% of all words."""
    docs = read_corpus_table(spark, data_dir, "documents")
    report = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), [MIX_BUDGET]
    ).report(MIX_BUDGET)
    return report.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )
