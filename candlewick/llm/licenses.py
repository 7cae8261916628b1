"""License scanning as an exact set-similarity join of text blocks with templates (Xiao et al., "PPJoin", 2008).

A template of up to `stride` words is joined with blocks of twice that length, starting every `stride` words, so any
passage of the template's length is fully contained in a block. Tokens are ordered by corpus frequency, rarest first.
Three filters then prune candidate pairs without false negatives:

- prefix: the block must contain at least one of the template's rarest tokens;
- length: the block must have enough tokens to reach the required overlap;
- position: enough tokens must follow the first common one to reach that overlap.

There are few templates, so every task holds the full index and the corpus is never shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import (
    distinct,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
    to_list_array,
)
from candlewick.llm.license_templates import TEMPLATES, Template
from candlewick.llm.text import (
    ALPHANUMERIC_TOKEN_PATTERN,
    HashedWords,
    iter_text_chunks,
    make_text_udf,
    split_words,
)

_MATCH_SCHEMA = "struct<template: long, label: string, first_word: long, end_word: long, containment: double>"
_MIN_STRIDE = 4
_PREFILTER_MASK = (1 << 16) - 1


def _lookup_token_ranks(hashes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return each hash's index in `tokens`, or -1 if absent. A bitmap prefilter skips the search for most words."""
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    ranks = np.full(len(hashes), -1)
    order = np.argsort(tokens)
    prefilter[tokens & _PREFILTER_MASK] = True
    candidates = np.flatnonzero(prefilter[hashes & _PREFILTER_MASK])
    nearest = order[
        np.minimum(
            np.searchsorted(tokens, hashes[candidates], sorter=order), len(tokens) - 1
        )
    ]
    ranks[candidates] = np.where(tokens[nearest] == hashes[candidates], nearest, -1)
    return ranks


def _tokenize_templates(templates: Sequence[Template]) -> HashedWords:
    words = split_words(
        [template.text.encode() for template in templates], ALPHANUMERIC_TOKEN_PATTERN
    )
    if (
        not templates
        or not np.diff(words.offsets).all()
        or not all(0 < t.min_percent <= 100 for t in templates)
    ):
        raise ValueError(
            "every template needs a word and a threshold above 0 and at most 100"
        )
    return words


class TemplateIndex:
    """Index of templates as sorted sets of token ranks. `tokens` holds the hashes of all their words, rarest first."""

    def __init__(self, templates: Sequence[Template], tokens: np.ndarray):
        words = _tokenize_templates(templates)
        self.templates = tuple(templates)
        self.tokens = tokens
        self.sequences = np.split(
            _lookup_token_ranks(words.hashes, tokens), words.offsets[1:-1]
        )
        rank_sets = [distinct(sequence) for sequence in self.sequences]
        self.sizes = np.array([len(ranks) for ranks in rank_sets])
        self.needed = -(
            -self.sizes * [template.min_percent for template in templates] // 100
        )
        self.strides = np.array(
            [
                max(1 << (len(words) - 1).bit_length(), _MIN_STRIDE)
                for words in self.sequences
            ]
        )

        # One entry for each token of each template, ordered by template and rank.
        self.of_template, self.positions = offsets_to_row_indices(
            sizes_to_offsets(self.sizes)
        ), concat_ranges(0, self.sizes)
        self.ranks = np.concatenate(rank_sets)
        self.in_prefix = self.positions <= (self.sizes - self.needed)[self.of_template]

    def _join(self, ranks: np.ndarray, offsets: np.ndarray, stride: int) -> np.ndarray:
        """Join blocks with this stride's templates, returning one (template, start, end, overlap) column per match."""
        prefix = np.flatnonzero(
            self.in_prefix & (self.strides[self.of_template] == stride)
        )
        prefix = prefix[np.argsort(self.ranks[prefix], kind="stable")]
        postings = np.searchsorted(self.ranks[prefix], np.arange(len(self.tokens) + 1))

        # Prefix filter: only build blocks that contain a prefix token.
        positions = np.flatnonzero(ranks >= 0)
        positions = positions[np.diff(postings)[ranks[positions]] > 0]
        text_starts = offsets[np.searchsorted(offsets, positions, side="right") - 1]
        aligned = positions - (positions - text_starts) % stride
        starts = distinct(
            np.concatenate([aligned, np.maximum(aligned - stride, text_starts)])
        )
        ends = np.minimum(
            starts + 2 * stride, offsets[np.searchsorted(offsets, starts, side="right")]
        )
        block_ranks = ranks[concat_ranges(starts, ends - starts)]
        block_ids = offsets_to_row_indices(sizes_to_offsets(ends - starts))
        block_ids, block_ranks = np.divmod(
            distinct((block_ids * len(self.tokens) + block_ranks)[block_ranks >= 0]),
            len(self.tokens),
        )
        block_offsets = np.searchsorted(block_ids, np.arange(len(starts) + 1))

        # Deduplicate (block, template) pairs, keeping the first common token of each.
        fan_out = np.diff(postings)[block_ranks]
        token_idx, entry_idx = (
            np.repeat(np.arange(len(block_ranks)), fan_out),
            prefix[concat_ranges(postings[block_ranks], fan_out)],
        )
        _, first_idx = np.unique(
            block_ids[token_idx] * len(self.templates) + self.of_template[entry_idx],
            return_index=True,
        )
        token_idx, entry_idx = token_idx[first_idx], entry_idx[first_idx]
        block, template = block_ids[token_idx], self.of_template[entry_idx]

        remaining_in_block = block_offsets[block + 1] - token_idx
        passes_length = np.diff(block_offsets)[block] >= self.needed[template]
        passes_position = (
            np.minimum(
                remaining_in_block, self.sizes[template] - self.positions[entry_idx]
            )
            >= self.needed[template]
        )
        token_idx, block, template, remaining = (
            x[passes_length & passes_position]
            for x in (token_idx, block, template, remaining_in_block)
        )

        probe_keys = (
            np.repeat(template, remaining) * len(self.tokens)
            + block_ranks[concat_ranges(token_idx, remaining)]
        )
        overlap = row_sums(
            np.isin(probe_keys, self.of_template * len(self.tokens) + self.ranks),
            sizes_to_offsets(remaining),
        )
        return np.array([template, starts[block], ends[block], overlap])[
            :, overlap >= self.needed[template]
        ]

    def _pin_phrases(
        self, matches: np.ndarray, ranks: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Replace each phrase template's matching blocks with the spans of its exact occurrences in them."""
        matches = matches[:, np.argsort(matches[0], kind="stable")]
        for group in np.split(matches, run_starts(matches[0])[1:], axis=1):
            if group.size and self.templates[template_idx := group[0, 0]].is_phrase:
                words = self.sequences[template_idx]
                starts = distinct(
                    concat_ranges(
                        group[1], np.maximum(group[2] - group[1] - len(words) + 1, 0)
                    )
                )
                starts = starts[
                    (ranks[starts[:, None] + np.arange(len(words))] == words).all(
                        axis=1
                    )
                ]
                group = np.array(
                    np.broadcast_arrays(
                        template_idx,
                        starts,
                        starts + len(words),
                        self.sizes[template_idx],
                    )
                )
            yield group

    def _scan(self, texts: list[bytes]) -> dict[str, np.ndarray | pa.Array]:
        words = split_words(texts, ALPHANUMERIC_TOKEN_PATTERN)
        ranks = _lookup_token_ranks(words.hashes, self.tokens)
        blocks = np.hstack(
            [
                self._join(ranks, words.offsets, stride)
                for stride in distinct(self.strides)
            ]
        )
        matches = np.hstack(list(self._pin_phrases(blocks, ranks)))
        template, start, end, overlap = matches[:, np.lexsort(matches[:2])]
        offsets = np.searchsorted(start, words.offsets)
        text_starts = words.offsets[offsets_to_row_indices(offsets)]
        fields = {
            "template": template,
            "label": pa.array([t.label for t in self.templates]).take(template),
            "first_word": start - text_starts,
            "end_word": end - text_starts,
            "containment": overlap / self.sizes[template],
        }
        return {
            "n_words": np.diff(words.offsets),
            "matches": to_list_array(
                pa.record_batch(fields).to_struct_array(), offsets
            ),
        }

    def scan(self, text: Column) -> Column:
        """Return a struct of `n_words` and all `matches` in the text, ordered by position and then template index.

        Each match has the zero-based word range [`first_word`, `end_word`), covering the phrase for phrase templates
        and the block otherwise. Overlapping blocks may both match. A null or empty text has no words and no matches.
        """
        return make_text_udf(
            self._scan, f"n_words long, matches array<{_MATCH_SCHEMA}>"
        )(text)


def index_templates(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> TemplateIndex:
    """Build a template index with tokens ranked by frequency in the `text` of `docs`. Ties are broken by hash."""
    tokens = distinct(_tokenize_templates(templates).hashes)

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(tokens) + 1, np.int64)
        for batch in batches:
            for _, texts in iter_text_chunks(batch["text"]):
                token_idx = _lookup_token_ranks(
                    split_words(texts, ALPHANUMERIC_TOKEN_PATTERN).hashes, tokens
                )
                counts += np.bincount(token_idx + 1, minlength=len(counts))
        yield pa.record_batch({"token": np.arange(len(tokens)), "n": counts[1:]})

    partial_counts = docs.select(F.col("text").cast("string")).mapInArrow(
        count_tokens, "token long, n long"
    )
    frequency = dict(partial_counts.groupBy("token").sum("n").collect())
    return TemplateIndex(
        templates,
        tokens[sorted(range(len(tokens)), key=lambda token: frequency.get(token, 0))],
    )
