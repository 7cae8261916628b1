"""Shared DataFrame helpers for the corpus operators: row keys, size-checked broadcasts and bounded sampling."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.lookup import MAX_BROADCAST_ROWS
from candlewick.sources.scratch import materialize

ROW_KEY = ["id_hash", "text_hash"]
SAMPLE_HASH_BITS = 60
MAX_STRATA = 1_000

_SLICES_PER_HALVING = 16


def row_key() -> list[Column]:
    """Return two non-null hash columns that identify a document even when `doc_id` is null or duplicated."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the row key and nest the original columns in a `row` struct to avoid name collisions."""
    return docs.select(*row_key(), F.struct("*").alias("row"))


def draw(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudo-random integer of `SAMPLE_HASH_BITS` bits."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - SAMPLE_HASH_BITS)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `MAX_BROADCAST_ROWS` rows. Larger inputs use a shuffle join.

    This triggers a count and ignores row width, so `df` should be materialized and narrow.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def bounded_sample(
    df: DataFrame,
    sample_hash: Column,
    size: Column,
    budget: int,
    stratum: Column | None = None,
):
    """Return a deterministic sample whose total `size` is at most `budget`, with the budget split evenly by stratum.

    The range of `sample_hash` is divided into log-scale slices, so one small histogram supports any sampling rate.
    Slices are selected greedily in ascending hash order, skipping any that would exceed the stratum's budget.
    A stratum that fits within its budget is included in full.
    """
    stratum = F.lit(0) if stratum is None else F.xxhash64(stratum)
    slice_idx = F.floor(F.log2(sample_hash + 1) * _SLICES_PER_HALVING)
    bin_key = F.xxhash64(stratum, slice_idx)
    histogram = df.groupBy(
        stratum.alias("stratum"), slice_idx.alias("slice"), bin_key.alias("cell")
    ).agg(F.sum(size))
    histogram = histogram.limit(
        MAX_STRATA * (SAMPLE_HASH_BITS * _SLICES_PER_HALVING + 1) + 1
    ).collect()
    n_strata = len({row.stratum for row in histogram})
    if n_strata > MAX_STRATA:
        raise ValueError(f"cannot share a sample among more than {MAX_STRATA} classes")

    used_budget, selected_bins = defaultdict(int), []
    for stratum_id, _, bin_id, bin_size in sorted(histogram):
        if used_budget[stratum_id] + bin_size <= budget / n_strata:
            used_budget[stratum_id] += bin_size
            selected_bins.append(bin_id)
    return (
        df
        if len(selected_bins) == len(histogram)
        else df.filter(bin_key.isin(selected_bins))
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample labelled documents, limited to `max_rows` ids and `max_bytes` of text in total. No text is truncated.

    Returns the columns of `docs` plus `targets`, an array of the `labels` columns other than `doc_id`. Label rows
    containing nulls are dropped, multiple labels for one id are averaged, and documents are deduplicated.
    """
    label_columns = [name for name in labels.columns if name != "doc_id"]
    targets = F.array(*[F.avg(F.col(name).cast("double")) for name in label_columns])
    doc_targets = labels.dropna().groupBy("doc_id").agg(targets.alias("targets"))
    sampled_targets = bounded_sample(doc_targets, draw("doc_id"), F.lit(1), max_rows)
    sample = materialize(docs.join(F.broadcast(sampled_targets), "doc_id").distinct())
    return bounded_sample(
        sample,
        draw("text", "doc_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)) + 1,
        max_bytes,
    )
