"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context it was observed in, after an
escape from each longer one. Escapes follow method C with exclusion (Moffat, "Implementing the PPM Data
Compression Scheme", 1990). The counts are frozen after training, so a text's code length is an exact sum.
The predicted language is the one with the shortest code length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import sizes_to_offsets, concat_ranges, row_sums
from candlewick.llm.frames import bounded_sample, draw
from candlewick.llm.text import iter_text_chunks, make_text_udf

UNDETERMINED = "und"
ORDER = 4
SAMPLE_BYTES = 8_000_000
MIN_CONFIDENCE = 0.65

_START_BYTE = b"\xff"
_CHUNK_BYTES = 1 << 21


def _iter_byte_ngrams(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield byte n-grams as ragged arrays with one row per text, in chunks of bounded size.

    Each n-gram packs a byte and the `order` preceding bytes into one integer. Texts are left-padded with a byte
    that never occurs in UTF-8. A long text can span several chunks.
    """
    joined = b"".join(_START_BYTE * 7 + text for text in texts).lower()
    offsets = sizes_to_offsets([len(text) for text in texts])
    for chunk_start in range(0, offsets[-1], _CHUNK_BYTES):
        chunk_offsets = np.clip(offsets, chunk_start, chunk_start + _CHUNK_BYTES)
        positions = concat_ranges(
            chunk_offsets[:-1] + 7 * np.arange(len(texts)), np.diff(chunk_offsets)
        )
        byte_windows = np.ndarray(len(joined) - 7, ">i8", joined, strides=(1,))
        yield _last_bytes(
            byte_windows[positions], order + 1
        ), chunk_offsets - chunk_start


def _last_bytes(ngrams: np.ndarray, size: int) -> np.ndarray:
    return ngrams & ((1 << 8 * size) - 1)


def _lookup_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


class _ContextLevel(NamedTuple):
    """Code lengths, in bits, of the observed bytes and the escapes for all contexts of one length."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """Static PPM model for one language, built from its highest-order n-gram counts."""

    def __init__(self, longest: np.ndarray, longest_counts: np.ndarray, order: int):
        self.levels: list[_ContextLevel] = []
        lower_counts = lower_weights = None
        for size in range(order + 1):
            ngrams, ngram_idx = np.unique(
                _last_bytes(longest, size + 1), return_inverse=True
            )
            counts = np.bincount(ngram_idx, longest_counts)
            contexts, context_idx, escapes = np.unique(
                ngrams >> 8, return_inverse=True, return_counts=True
            )
            weights = np.bincount(context_idx, counts) + escapes
            escape_bits = np.log2(weights / escapes)
            if size:
                # An escape excludes this context's bytes from the lower-order context, shortening the remaining codes.
                lower_level = self.levels[-1]
                lower_totals = lower_weights[
                    np.searchsorted(
                        lower_level.contexts, _last_bytes(contexts, size - 1)
                    )
                ]
                excluded_counts = lower_counts[
                    np.searchsorted(lower_level.grams, _last_bytes(ngrams, size))
                ]
                escape_bits += np.log2(
                    1 - np.bincount(context_idx, excluded_counts) / lower_totals
                )
            self.levels.append(
                _ContextLevel(
                    ngrams,
                    np.log2(weights[context_idx] / counts),
                    contexts,
                    escape_bits,
                )
            )
            lower_counts, lower_weights = counts, weights

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte. Bytes unseen in any context get uniform probability."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for size, level in reversed(list(enumerate(self.levels, 1))):
            suffixes = _last_bytes(ngrams[pending], size)
            indices, is_seen = _lookup_sorted(level.grams, suffixes)
            bits[pending[is_seen]] += level.gram_bits[indices[is_seen]]
            pending = pending[~is_seen]
            indices, has_context = _lookup_sorted(
                level.contexts, suffixes[~is_seen] >> 8
            )
            bits[pending[has_context]] += level.escape_bits[indices[has_context]]
        bits[pending] += np.log2(max(256 - len(self.levels[0].grams), 1))
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return each full text's code length in bits under each language, after ASCII lowercasing."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_byte_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            ngram_idx = encoded.indices.to_numpy().astype(np.intp)
            for lang_idx, tree in enumerate(self.trees.values()):
                lengths[:, lang_idx] += row_sums(
                    tree.bits(unique_ngrams)[ngram_idx], offsets
                )
        return lengths

    def _guess(
        self, texts: list[bytes], has_letter: pa.Array
    ) -> dict[str, np.ndarray | pa.Array]:
        lengths = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        is_known = has_letter.fill_null(False).to_numpy(zero_copy_only=False) & bool(
            self.trees
        )
        min_lengths = lengths.min(axis=1)
        return {
            "lang": pa.array([UNDETERMINED, *self.trees]).take(
                np.where(is_known, lengths.argmin(axis=1) + 1, 0)
            ),
            "confidence": is_known
            / np.exp2(min_lengths[:, None] - lengths).sum(axis=1),
            "bits_per_byte": pa.array(
                min_lengths / np.maximum([len(text) for text in texts], 1),
                mask=~is_known,
            ),
        }

    def identify(self, text: Column) -> Column:
        """Return a struct of the predicted `lang`, its posterior `confidence` (uniform prior) and `bits_per_byte`.

        Ties are broken by language name. Null texts and texts without letters get `und`, confidence 0 and
        null `bits_per_byte`, as do all texts if the model has no languages.
        """
        return make_text_udf(
            self._guess,
            "lang string, confidence double, bits_per_byte double",
            _CHUNK_BYTES // 2,
        )(text, _has_letter(text))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def train_language_identifier(
    docs: DataFrame, order: int = ORDER, sample_bytes: int = SAMPLE_BYTES
) -> LanguageIdentifier:
    """Train an identifier with contexts of up to `order` bytes on the `text` and `lang` columns of `docs`.

    Whole texts are sampled up to a total of `sample_bytes` across all languages, which also bounds the number of
    n-grams in the model. Rows with a null language or no letters are ignored. Rows are not deduplicated.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")
    labelled = docs.where(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    labelled = labelled.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    sample = bounded_sample(
        labelled, draw("text"), F.octet_length("text"), sample_bytes, F.col("lang")
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            for lang_idx, lang in enumerate(languages.dictionary):
                for _, texts in iter_text_chunks(
                    batch["text"].filter(languages.indices.to_numpy() == lang_idx)
                ):
                    for chunk, _ in _iter_byte_ngrams(texts, order):
                        ngrams, counts = np.unique(chunk, return_counts=True)
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(lang, len(ngrams)),
                                "gram": ngrams,
                                "n": counts,
                            }
                        )

    partial_counts = sample.mapInArrow(count_ngrams, "lang string, gram long, n long")
    ngram_counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .to_pandas()
    )
    by_language = ngram_counts.groupby("lang", sort=True)
    trees = {
        lang: ContextTree(rows["gram"].to_numpy(), rows["n"].to_numpy(), order)
        for lang, rows in by_language
    }
    return LanguageIdentifier(trees, order)


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    languages: list[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, identified as one of `languages` with at least `min_confidence`.

    `languages` defaults to all trained languages. Texts without letters are always dropped. If the identifier has
    no languages, all other rows are kept.
    """
    if not identifier.trees:
        return docs.where(_has_letter(F.col("text")))
    prediction = identifier.identify(F.col("text"))
    allowed_langs = [
        lang
        for lang in (identifier.trees if languages is None else languages)
        if lang != UNDETERMINED
    ]
    return docs.where(
        prediction["lang"].isin(allowed_langs)
        & (prediction["confidence"] >= min_confidence)
    )
