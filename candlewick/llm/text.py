"""Text tokenization utilities: Spark expressions and vectorized token hashing for Arrow UDFs.

Two token patterns are supported: sequences of anything except ASCII whitespace, and sequences of ASCII letters,
digits and non-ASCII characters. In both cases only A-Z is lowercased. Null text is treated as an empty string.
"""

import re
import string
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.llm.arrays import sizes_to_offsets, concat_ranges, row_sums, splitmix64

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

CHUNK_BYTES = 1 << 19

_ROW_BYTES = 32
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def lower_ascii(word: Column) -> Column:
    """Lowercase A-Z only. The slower `translate` is used only for non-ASCII words that contain A-Z."""
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = F.octet_length(word) == F.length(word)
    return (
        F.when(is_ascii, F.lower(word))
        .when(word.rlike("[A-Z]"), translated)
        .otherwise(word)
    )


class HashedWords(NamedTuple):
    """Tokens from a batch of texts, each stored as a 64-bit hash, its first eight bytes and its byte length."""

    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(texts: list[bytes], word: str) -> HashedWords:
    """Tokenize UTF-8 texts and hash each token in 8-byte blocks. `word` is one of the two token patterns."""
    pattern = re.compile(word.encode())
    translation_table = bytes(
        byte if pattern.match(bytes([byte])) else 32 for byte in range(256)
    ).lower()
    buffer = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_token = np.frombuffer(buffer, np.uint8) != 32
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    heads = uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = splitmix64(heads) + lengths.astype(np.uint64)
    long_tokens = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_tokens] - 1) // 8
    token_idx = np.repeat(long_tokens, tail_counts)
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tails = (
        uint64_view[starts[token_idx] + byte_offsets]
        & _BYTE_MASKS[np.minimum(lengths[token_idx] - byte_offsets, 8)]
    )
    hashes[long_tokens] += row_sums(
        splitmix64(tails + splitmix64(byte_offsets)), sizes_to_offsets(tail_counts)
    )

    offsets = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return HashedWords(splitmix64(hashes), heads, lengths, offsets)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) chunks of roughly `chunk_bytes`. A text is never split across chunks."""
    chunk, size = [], 0
    for row_number, text in enumerate(texts.cast(pa.large_binary()), 1):
        chunk.append(text.as_py() or b"")
        size += len(chunk[-1]) + _ROW_BYTES
        if size >= chunk_bytes or row_number == len(texts):
            yield slice(row_number - len(chunk), row_number), chunk
            chunk, size = [], 0


def make_text_udf(
    func: Callable[..., Mapping[str, np.ndarray | pa.Array]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Wrap `func(texts, *other_columns)`, which returns one array per struct field, in an Arrow UDF.

    Per-task working memory scales with `chunk_bytes` or the longest text, whichever is larger.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts, *extra_cols = columns
        results = [
            func(chunk, *(col[rows] for col in extra_cols))
            for rows, chunk in iter_text_chunks(texts, chunk_bytes)
        ]
        return pa.concat_arrays(
            [pa.record_batch(dict(fields)).to_struct_array() for fields in results]
        )

    udf = F.arrow_udf(process_batch, schema)
    return lambda text, *extra_cols: udf(
        (F.col(text) if isinstance(text, str) else text).cast("string"), *extra_cols
    )
