"""Perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Training uses no pruning or sampling. Words are counted first and assigned ids, with lower ids for frequent words.
The highest-order n-grams are counted next, and each further shuffle derives the next lower order: an n-gram's
continuation count comes from the distinct n-grams it is a suffix of, and its context statistics from those it is a
prefix of. Every order is stored as sorted hash arrays, which scoring tasks memory-map, so scoring needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.arrays import (
    hash_columns,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    splitmix64,
)
from candlewick.llm.hash_arrays import (
    FILE_SCHEMA,
    ShardedHashTable,
    MappedFolder,
    serialize_shard,
    write_files,
)
from candlewick.llm.tallies import (
    BLOCK_SCHEMA,
    shuffle_by_shard,
    partition_counts,
    merge_shard_counts,
)
from candlewick.llm.text import (
    WHITESPACE_TOKEN_PATTERN,
    iter_text_chunks,
    make_text_udf,
    split_words,
)
from candlewick.sources.scratch import create_scratch_folder

ORDER = 3
SHARD_BYTES = 6_000_000
UNIGRAM_SMOOTHING = 0.1

_CACHE_BYTES = 200_000
_CHUNK_BYTES = 3_000_000
_VOCABULARY_CHUNK_BYTES = 12_000_000
_END_HASH = 0
_START_ID = 1
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# An n-gram's own count, then its context statistics: the total count of its successors, the part of that total from
# repeated successors, and the number of successors seen exactly twice and more than twice.
_NGRAM_COUNT_FIELDS = 5


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes, followed by an end-of-text token, as a ragged array."""
    tokens, sizes = [], []
    for _, chunk in iter_text_chunks(pa.array(texts, pa.large_binary()), _CACHE_BYTES):
        words = split_words(chunk, WHITESPACE_TOKEN_PATTERN)
        tokens.append(np.insert(words.hashes, words.offsets[1:], _END_HASH))
        sizes.append(np.diff(words.offsets) + 1)
    return np.concatenate(tokens), sizes_to_offsets(np.concatenate(sizes))


def _lookup_tokens(
    texts: list[bytes], vocabulary: ShardedHashTable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a (count, id) row per distinct token, the row index of every token, and the per-text offsets."""
    tokens, offsets = _hash_tokens(texts)
    encoded = pa.array(tokens).dictionary_encode()
    table, rows = vocabulary.lookup(hash_columns([encoded.dictionary.to_numpy()]))
    return table.take(rows, axis=0), encoded.indices.to_numpy().astype(np.intp), offsets


def _pad_with_start_tokens(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend `order` start tokens to each text. Return the padded sequence and the original tokens' positions."""
    sizes = np.diff(offsets)
    positions = concat_ranges(offsets[:-1] + order * np.arange(1, len(offsets)), sizes)
    padded = np.full(len(ids) + order * len(sizes), _START_ID, np.uint64)
    padded[positions] = ids
    return padded, positions


def _count_words(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"], _VOCABULARY_CHUNK_BYTES):
            yield partition_counts(
                np.array(
                    np.unique(_hash_tokens(texts)[0], return_counts=True), np.uint64
                ),
                1,
                shards,
            )


def _assign_word_ids(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Interleave ids across shards so frequent words get small ids without a global sort. Id 0 means unknown."""
    for shard, keys, (_, counts) in merge_shard_counts(batches, 1):
        ids = np.empty(len(keys), np.uint64)
        ids[np.argsort(counts, kind="stable")[::-1]] = (
            _START_ID + 1 + shard + shards * np.arange(len(keys))
        )
        yield serialize_shard("words", shard, shards, keys, np.array([counts, ids]))


def _count_highest_order_ngrams(
    batches: Iterable[pa.RecordBatch], words: MappedFolder, order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    vocabulary = ShardedHashTable(words, "words", shards, 2)
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            entries, entry_idx, offsets = _lookup_tokens(texts, vocabulary)
            padded, positions = _pad_with_start_tokens(
                entries[:, 1].take(entry_idx), offsets, order
            )
            ngrams = [padded[positions - lag] for lag in reversed(range(order))]
            yield partition_counts(
                np.array([*ngrams, np.ones(len(positions), np.uint64)]), order, shards
            )


def _is_valid_ngram(count_table: np.ndarray, size: int) -> np.ndarray:
    """Mask out n-grams with two start tokens, which only carry their raw count to the equivalent lower-order n-gram."""
    return (
        count_table[1] != _START_ID if size > 1 else np.ones(count_table.shape[1], bool)
    )


def _count_lower_order_ngrams(
    batches: Iterable[pa.RecordBatch], size: int, order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit each n-gram's contributions to the counts of its lower-order suffix and prefix.

    In raw counts, an n-gram is followed exactly as often as it is preceded. The highest-order n-grams therefore emit
    context totals on their suffix record, so singletons, which are the majority, need no prefix record.
    """
    total_via_suffix = size == order > 2
    width = size - 1
    for _, _, count_table in merge_shard_counts(batches, size):
        is_valid = _is_valid_ngram(count_table, size)
        counts = count_table[size]
        prefix_idx = np.flatnonzero(
            is_valid & (counts > 1) if total_via_suffix else is_valid
        )
        successor_counts = counts[prefix_idx]
        lower_table = np.zeros(
            (width + _NGRAM_COUNT_FIELDS, len(counts) + len(successor_counts)),
            np.uint64,
        )
        suffixes = lower_table[:, : len(counts)]
        contexts = lower_table[:, len(counts) :]
        suffixes[:width], suffixes[width] = count_table[1:size], np.where(
            is_valid, 1, counts
        )
        contexts[:width] = count_table[:width].take(prefix_idx, axis=1)
        contexts[width + 2 :] = (
            successor_counts * (successor_counts > 1),
            successor_counts == 2,
            successor_counts > 2,
        )
        if total_via_suffix:
            suffixes[width + 1] = counts
        else:
            contexts[width + 1] = successor_counts
        yield partition_counts(lower_table, width, shards)


def _serialize_ngram_shards(
    batches: Iterable[pa.RecordBatch], size: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for shard, keys, count_table in merge_shard_counts(batches, size):
        is_valid = _is_valid_ngram(count_table, size)
        yield serialize_shard(
            f"grams{size}",
            shard,
            shards,
            keys[is_valid],
            count_table[size:].compress(is_valid, axis=1),
        )


def estimate_discounts(count_freqs: list[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams seen one to four times.

    Falls back to 0.5, 1 and 1.5 if the corpus is too small or too regular for the estimate.
    """
    if all(count_freqs):
        ratio = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
        estimates = [
            count - (count + 1) * ratio * count_freqs[count] / count_freqs[count - 1]
            for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array(_FALLBACK_DISCOUNTS)


def _open_tables(
    words: MappedFolder, ngrams: MappedFolder, order: int, shards: int
) -> list[ShardedHashTable]:
    """Open the vocabulary, then one n-gram table per order. The highest order has no context statistics."""
    widths = {
        size: 1 if size == order else _NGRAM_COUNT_FIELDS
        for size in range(1, order + 1)
    }
    tables = [
        ShardedHashTable(ngrams, f"grams{size}", shards, width)
        for size, width in widths.items()
    ]
    return [ShardedHashTable(words, "words", shards, 2), *tables]


@dataclass(frozen=True)
class KneserNeyModel:
    """A persisted Kneser-Ney model.

    For each table, `totals` holds the number of entries, the sum of their counts, and how many were seen 1 to 4 times.
    """

    words: MappedFolder
    grams: MappedFolder
    order: int
    shards: int
    totals: list[list[int]]

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end-of-text tokens."""
        return self.totals[0][1]

    def _shares(self, size: int, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's normalization factor and backoff weight for n-grams of order `size`."""
        _, totals, repeated_totals, n2, n3_plus = contexts.T
        _, d1, d2, d3_plus = estimate_discounts(self.totals[size][2:])
        norm = (totals > 0) / np.maximum(totals, 1)
        discount_mass = d1 * (totals - repeated_totals) + d2 * n2 + d3_plus * n3_plus
        return norm, np.where(totals > 0, discount_mass * norm, 1)

    def _discounted(self, size: int, ngrams: np.ndarray) -> np.ndarray:
        return (
            ngrams[:, 0]
            - estimate_discounts(self.totals[size][2:])[np.minimum(ngrams[:, 0], 3)]
        )

    def _probabilities(
        self,
        tables: list[ShardedHashTable],
        ids: np.ndarray,
        entry_idx: np.ndarray,
        offsets: np.ndarray,
    ):
        """Return each token's interpolated probability.

        The base distribution is uniform over the vocabulary plus one unknown word.
        """
        ids = np.concatenate([np.arange(_START_ID + 1), ids]).astype(np.uint64)
        padded_idx, positions = _pad_with_start_tokens(
            entry_idx + _START_ID + 1, offsets, self.order
        )
        padded_idx = padded_idx.view(np.intp)

        n_entries, total, n1, n2 = self.totals[1][:4]
        norm, backoff = self._shares(
            1, np.array([[0, total, total - n1, n2, n_entries - n1 - n2]])
        )
        ngrams, rows = tables[1].lookup(splitmix64(ids))
        unigram_probs = self._discounted(1, ngrams) * norm + backoff / (
            self.totals[0][0] + 1
        )
        rows = rows.take(padded_idx)
        probabilities = unigram_probs.take(rows)
        keys = splitmix64(ids).take(padded_idx)
        words = ids.take(padded_idx)
        for size in range(2, self.order + 1):
            (norm, backoff), context_rows = self._shares(size, ngrams), np.roll(rows, 1)
            keys = splitmix64(np.roll(keys, 1) + words)
            ngrams, rows = tables[size].lookup(keys)
            probabilities *= backoff.take(context_rows)
            probabilities += self._discounted(size, ngrams).take(rows) * norm.take(
                context_rows
            )
        return np.minimum(probabilities.take(positions), 1)

    def score(self, text: Column) -> Column:
        """Return a struct of n_tokens, n_known, log10_probability, perplexity and unigram_log10_probability.

        The last field is a unigram baseline with additive smoothing of `UNIGRAM_SMOOTHING`. End-of-text counts as a
        token, so a null or empty text has one. A model trained on an empty corpus gives every token probability 1.
        """
        tables = []

        def score_texts(texts: list[bytes]) -> dict[str, np.ndarray]:
            tables[:] = tables or _open_tables(
                self.words, self.grams, self.order, self.shards
            )
            entries, entry_idx, offsets = _lookup_tokens(texts, tables[0])
            counts = entries[:, 0].take(entry_idx)
            smoothed = (counts + UNIGRAM_SMOOTHING) / (
                self.train_tokens + UNIGRAM_SMOOTHING * (self.totals[0][0] + 1)
            )
            log_probs = row_sums(
                np.log10(
                    self._probabilities(tables, entries[:, 1], entry_idx, offsets)
                ),
                offsets,
            )
            return {
                "n_tokens": np.diff(offsets),
                "n_known": row_sums(counts > 0, offsets),
                "log10_probability": log_probs,
                "perplexity": 10 ** (-log_probs / np.diff(offsets)),
                "unigram_log10_probability": row_sums(np.log10(smoothed), offsets),
            }

        fields = "log10_probability double, perplexity double, unigram_log10_probability double"
        return make_text_udf(
            score_texts, f"n_tokens long, n_known long, {fields}", _CHUNK_BYTES
        )(text)


def load_model(spark: SparkSession, path: str) -> KneserNeyModel:
    """Load the model that `train_model` wrote to `path`."""
    summary = spark.read.parquet(f"{path}/summary").first()
    words, ngrams = (
        MappedFolder(spark, f"{path}/{part}-{summary.tag}")
        for part in ("words", "grams")
    )
    return KneserNeyModel(
        words, ngrams, len(summary.totals) - 1, summary.shards, summary.totals
    )


def train_model(
    docs: DataFrame,
    order: int = ORDER,
    path: str | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> KneserNeyModel:
    """Train a model of the given `order` on the `text` of `docs`, writing to the new folder `path` or scratch space.

    One shard is created per `shard_bytes` of text, and a task needs about 40 times that much memory regardless of
    corpus size. Fewer shards make scoring faster. Null text is treated as empty, and rows are not deduplicated.
    """
    if order < 1:
        raise ValueError("order must be 1 or more")
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string"))
    path = path or create_scratch_folder(spark)
    tag = uuid4().hex
    shards = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1

    blocks = shuffle_by_shard(
        texts.mapInArrow(partial(_count_words, shards=shards), BLOCK_SCHEMA), 1, shards
    )
    write_files(
        blocks.mapInArrow(partial(_assign_word_ids, shards=shards), FILE_SCHEMA),
        f"{path}/words-{tag}",
    )
    words = MappedFolder(spark, f"{path}/words-{tag}")

    # Write all orders in a single query, so each shuffle is computed once and read twice.
    files = []
    blocks = texts.mapInArrow(
        partial(_count_highest_order_ngrams, words=words, order=order, shards=shards),
        BLOCK_SCHEMA,
    )
    for size in range(order, 0, -1):
        blocks = shuffle_by_shard(blocks, size, shards)
        files.append(
            blocks.mapInArrow(
                partial(_serialize_ngram_shards, size=size, shards=shards), FILE_SCHEMA
            )
        )
        blocks = blocks.mapInArrow(
            partial(_count_lower_order_ngrams, size=size, order=order, shards=shards),
            BLOCK_SCHEMA,
        )
    write_files(reduce(DataFrame.union, files), f"{path}/grams-{tag}")
    ngrams = MappedFolder(spark, f"{path}/grams-{tag}")

    def compute_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((order + 1, 6), np.int64)
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for total, table in zip(totals, _open_tables(words, ngrams, order, shards)):
                counts, n_entries = table.histogram(shard)
                total += n_entries @ np.column_stack(
                    [counts[:, 0] > 0, counts[:, 0], counts[:, :1] == [1, 2, 3, 4]]
                )
        yield pa.record_batch({"totals": [totals.tolist()]})

    partial_totals = (
        spark.range(shards)
        .mapInArrow(compute_totals, "totals array<array<long>>")
        .collect()
    )
    totals = np.sum([row.totals for row in partial_totals], axis=0).tolist()
    summary = pa.table({"tag": [tag], "shards": [shards], "totals": [totals]})
    spark.createDataFrame(summary).write.parquet(f"{path}/summary")
    return KneserNeyModel(words, ngrams, order, shards, totals)
