"""Matrix operations on one tile of the correlation matrix, run inside a Spark task.

A tile covers the return series of two blocks of symbols, or of one block against itself. The module
imports nothing from the package, so that it can be sent to executors that do not have it installed.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd

# A variance this small relative to its raw sum of squares indicates catastrophic cancellation and is recomputed.
_CANCELLATION_TOLERANCE = 1e-4


class Tile(NamedTuple):
    """Correlations of `left[i]` with `right[j]` over `shared[i, j]` overlapping hours, or NaN for incomparable pairs."""

    left: np.ndarray
    right: np.ndarray
    shared: np.ndarray
    correlation: np.ndarray

    def directions(self) -> list["Tile"]:
        """Return this tile and, if it is off the diagonal, its transpose."""
        transposed = Tile(self.right, self.left, self.shared.T, self.correlation.T)
        return [self] if self.left is self.right else [self, transposed]


class _Moments(NamedTuple):
    """Pairwise statistics over overlapping hours: count, means, and centred sums of squares and cross products."""

    shared: np.ndarray
    mean_x: np.ndarray
    mean_y: np.ndarray
    squares_x: np.ndarray
    squares_y: np.ndarray
    products: np.ndarray

    def merge(self, other: "_Moments") -> "_Moments":
        """Combine the moments of two disjoint sets of hours (Chan, Golub and LeVeque, 1979)."""
        other_fraction = other.shared / np.maximum(self.shared + other.shared, 1)
        delta_x = other.mean_x - self.mean_x
        delta_y = other.mean_y - self.mean_y
        weight = self.shared * other_fraction
        return _Moments(
            self.shared + other.shared,
            self.mean_x + delta_x * other_fraction,
            self.mean_y + delta_y * other_fraction,
            self.squares_x + other.squares_x + delta_x * delta_x * weight,
            self.squares_y + other.squares_y + delta_y * delta_y * weight,
            self.products + other.products + delta_x * delta_y * weight,
        )


def _direct_moments(series: np.ndarray, peers: np.ndarray) -> list[np.ndarray]:
    """Compute all moments except the count for `series` and each peer, centring each pair on its overlapping hours."""
    missing_mask = np.isnan(series) | np.isnan(peers)
    means, centred = [], []
    for values in (
        np.where(missing_mask, np.nan, series),
        np.where(missing_mask, np.nan, peers),
    ):
        minimum = np.nanmin(values, axis=1, keepdims=True)
        shifted_mean = np.nanmean(values - minimum, axis=1, keepdims=True)
        means.append((minimum + shifted_mean)[:, 0])
        centred.append(np.nan_to_num(values - minimum - shifted_mean))
    x, y = centred
    return [*means, (x * x).sum(axis=1), (y * y).sum(axis=1), (x * y).sum(axis=1)]


def _pairwise_moments(left: np.ndarray, right: np.ndarray) -> _Moments:
    """Compute the moments of every pair of rows, skipping hours in which either is NaN."""
    valid_x = (~np.isnan(left)).astype(float)
    valid_y = (~np.isnan(right)).astype(float)
    centre_x, centre_y = (
        np.nansum(values, axis=1, keepdims=True)
        / np.maximum(valid.sum(axis=1, keepdims=True), 1)
        for values, valid in ((left, valid_x), (right, valid_y))
    )
    x = np.nan_to_num(left - centre_x)
    y = np.nan_to_num(right - centre_y)
    shared = valid_x @ valid_y.T
    offset_x = x @ valid_y.T / np.maximum(shared, 1)
    offset_y = valid_x @ y.T / np.maximum(shared, 1)
    raw_squares_x = (x * x) @ valid_y.T
    raw_squares_y = valid_x @ (y * y).T
    squares_x = raw_squares_x - shared * offset_x**2
    squares_y = raw_squares_y - shared * offset_y**2
    moments = _Moments(
        shared,
        centre_x + offset_x,
        centre_y.T + offset_y,
        squares_x,
        squares_y,
        x @ y.T - shared * offset_x * offset_y,
    )
    unstable_mask = (shared > 0) & (
        (squares_x <= _CANCELLATION_TOLERANCE * raw_squares_x)
        | (squares_y <= _CANCELLATION_TOLERANCE * raw_squares_y)
    )
    for row in np.flatnonzero(unstable_mask.any(axis=1)):
        for moment, recomputed in zip(
            moments[1:], _direct_moments(left[row], right[unstable_mask[row]])
        ):
            moment[row, unstable_mask[row]] = recomputed
    return moments


def _build_tile(
    members: pd.DataFrame, chunks: Iterable[pd.DataFrame], min_shared_hours: int
) -> Tile:
    members = members.sort_values("symbol")
    symbols, in_left, in_right = (
        members[name].to_numpy() for name in ("symbol", "in_left", "in_right")
    )

    def compute_chunk_moments(chunk: pd.DataFrame) -> _Moments:
        hours, columns = np.unique(
            np.concatenate(chunk["hours"].to_list()), return_inverse=True
        )
        returns = np.full((len(symbols), len(hours)), np.nan)
        rows = np.repeat(
            np.searchsorted(symbols, chunk["symbol"]), chunk["hours"].map(len)
        )
        returns[rows, columns] = np.concatenate(chunk["returns"].to_list())
        return _pairwise_moments(returns[in_left], returns[in_right])

    chunks_with_both_blocks = (
        chunk for chunk in chunks if chunk["in_left"].any() and chunk["in_right"].any()
    )
    zero_moments = _Moments(
        *np.zeros((len(_Moments._fields), in_left.sum(), in_right.sum()))
    )
    moments = reduce(
        _Moments.merge,
        map(compute_chunk_moments, chunks_with_both_blocks),
        zero_moments,
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = np.clip(
            moments.products / np.sqrt(moments.squares_x * moments.squares_y), -1, 1
        )
    shared = moments.shared.astype(np.int64)
    correlation = np.where(moments.shared >= min_shared_hours, correlation, np.nan)
    if (in_left & in_right).all():
        return Tile(symbols, symbols, shared, _symmetrize_off_diagonal(correlation))
    return Tile(symbols[in_left], symbols[in_right], shared, correlation)


def correlate(batches: Iterable[pd.DataFrame], min_shared_hours: int) -> Iterator[Tile]:
    """Correlate each tile's `in_left` series with its `in_right` series. Rows must be sorted by tile and chunk."""
    groups = (
        group
        for batch in batches
        for group in batch.fillna({"chunk": -np.inf}).groupby(["tile", "chunk"])
    )
    for _, tile_groups in groupby(groups, key=lambda group: group[0][0]):
        chunks = (
            pd.concat([rows for _, rows in chunk_groups])
            for _, chunk_groups in groupby(tile_groups, key=lambda group: group[0])
        )
        yield _build_tile(next(chunks), chunks, min_shared_hours)


def _symmetrize_off_diagonal(matrix: np.ndarray) -> np.ndarray:
    symmetric = np.where(np.tri(len(matrix), dtype=bool), matrix, matrix.T)
    np.fill_diagonal(symmetric, np.nan)
    return symmetric


def top_correlated_peers(tile: Tile, count: int, decimals: int) -> pd.DataFrame:
    """Return each symbol's `count` most correlated peers in the tile, breaking `score` ties by ascending peer symbol."""
    peer_dfs = []
    for view in tile.directions():
        score = view.correlation.round(decimals)
        top_indices = np.argsort(-score, axis=1, kind="stable")[:, :count]
        pair_indices = (
            np.repeat(np.arange(len(view.left)), top_indices.shape[1]),
            top_indices.ravel(),
        )
        peer_dfs.append(
            pd.DataFrame(
                {
                    "symbol": view.left[pair_indices[0]],
                    "peer": view.right[pair_indices[1]],
                    "shared_hours": view.shared[pair_indices],
                    "correlation": view.correlation[pair_indices],
                    "score": score[pair_indices],
                }
            )
        )
    return pd.concat(peer_dfs).dropna()


def link_summary(tile: Tile, threshold: float) -> pd.DataFrame:
    """Return each linked symbol's link count and the minimum symbol of its connected component within the tile.

    This preserves connectivity in one row per symbol, however many pairs are linked.
    """
    symbols = np.union1d(tile.left, tile.right)
    edges = []
    for view in tile.directions():
        rows, columns = np.nonzero(view.correlation >= threshold)
        edges.append(
            (
                np.searchsorted(symbols, view.left)[rows],
                np.searchsorted(symbols, view.right)[columns],
            )
        )
    source, target = np.concatenate(edges, axis=1)

    parents = np.arange(len(symbols))
    while (parents[source] != parents[target]).any():
        np.minimum.at(parents, parents[source], parents[target])
        while (parents != parents[parents]).any():
            parents = parents[parents]

    link_counts = np.bincount(source, minlength=len(symbols))
    summary = pd.DataFrame(
        {"symbol": symbols, "reaches": symbols[parents], "links": link_counts}
    )
    return summary[summary["links"] > 0]
