"""Detect benchmark contamination in training documents using phrase search over a positional index.

Each n-gram of `window_words` words in a benchmark item is a search phrase, and shorter items are used whole. A word
in a document counts as a hit if it falls within a match of any phrase.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.frames import ROW_KEY, broadcast_if_small, with_row_key
from candlewick.llm.inverted_index import PositionalIndex, build_index, extract_terms
from candlewick.operators.lookup import Lookup
from candlewick.sources.scratch import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct item_id, phrase_id and terms of all n-gram windows. Items with no words produce no rows."""
    items = benchmark.select(
        "item_id", extract_terms(F.col("text")).alias("words")
    ).filter("size(words) > 0")
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    )
    terms = F.slice("words", "start", window_words).alias("terms")
    windows = items.withColumn("start", starts).select("item_id", terms)
    return materialize(windows.distinct().withColumn("phrase_id", F.xxhash64("terms")))


def find_benchmark_matches(
    index: PositionalIndex, windows: DataFrame, slop: int = 0
) -> DataFrame:
    """Return the document row key, item_id and word span (`start`, `end`) of each benchmark match."""
    matches = index.search(windows.select("phrase_id", "terms").distinct(), slop)
    item_matches = Lookup(windows.select("phrase_id", "item_id"), ["phrase_id"]).join(
        matches, salt_by="id_hash"
    )
    return item_matches.selectExpr(
        *ROW_KEY, "item_id", "greatest(start, 0) AS start", "start + length AS end"
    )


def _flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_hit_percent: int
) -> DataFrame:
    windows = build_benchmark_windows(benchmark, window_words)
    index = build_index(docs, windows.select(F.explode("terms").alias("term")))
    preceding_rows = (
        Window.partitionBy(*ROW_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_rows)), F.lit(0)
    )
    hits = (
        find_benchmark_matches(index, windows)
        .withColumn("fresh", new_hit_count)
        .groupBy(*ROW_KEY)
    )
    hits = hits.agg(
        F.sum("fresh").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return (
        index.documents()
        .join(materialize(hits), ROW_KEY, "left")
        .selectExpr(
            *ROW_KEY,
            "doc_id",
            "bigint(n_words) AS n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            f"coalesce(100 * n_hit >= {min_hit_percent} * bigint(n_words), false) AS contaminated",
        )
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return doc_id, n_words, n_hit, the sorted matching item_ids and a `contaminated` flag for each row of `docs`.

    A row is contaminated if it has hits and they cover at least `min_hit_percent` of its words. Null text has no words.
    Duplicate rows and rows with duplicate or null ids are each evaluated on their own text. Benchmark items with a
    null id contribute hits but are not listed, and duplicate items are listed once.
    """
    return _flag_contaminated(docs, benchmark, window_words, min_hit_percent).drop(
        *ROW_KEY
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Filter contaminated rows out of `docs`, leaving the remaining rows unchanged."""
    flagged_docs = _flag_contaminated(docs, benchmark, window_words, min_hit_percent)
    contaminated_keys = materialize(
        flagged_docs.filter("contaminated").select(*ROW_KEY).distinct()
    )
    return (
        with_row_key(docs)
        .join(broadcast_if_small(contaminated_keys), ROW_KEY, "left_anti")
        .select("row.*")
    )
