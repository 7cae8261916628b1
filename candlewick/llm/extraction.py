"""Main-text extraction from web pages, using a decision tree to classify text blocks as content or boilerplate.

Pages are segmented into blocks in an Arrow UDF. The tree is evaluated as a Spark expression over each page's array of
blocks, so extraction needs no explode or shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.arrays import from_list_array, sizes_to_offsets, to_list_array
from candlewick.llm.frames import bounded_sample, draw
from candlewick.llm.html_blocks import BlockFeatures, text_blocks
from candlewick.llm.html_layouts import generate_layout_pages
from candlewick.llm.text import make_text_udf
from candlewick.sources.scratch import materialize

MAX_DEPTH = 7
LEAF_COST = 10
SAMPLE_BLOCKS = 100_000


def extract_page_blocks(html: Column) -> Column:
    """Segment a full page into an array of (`text`, `features`) structs. A null page produces no blocks."""

    def segment_pages(pages: list[bytes]) -> dict[str, pa.Array]:
        blocks_by_page = [text_blocks(page.decode(errors="replace")) for page in pages]
        blocks = [block for page_blocks in blocks_by_page for block in page_blocks]
        features = np.array([features for _, features in blocks], float).ravel()
        columns = {
            "text": pa.array([text for text, _ in blocks], pa.string()),
            "features": to_list_array(
                features, np.arange(len(blocks) + 1) * len(BlockFeatures._fields)
            ),
        }
        return {
            "blocks": to_list_array(
                pa.record_batch(columns).to_struct_array(),
                sizes_to_offsets(list(map(len, blocks_by_page))),
            )
        }

    return make_text_udf(
        segment_pages, "blocks array<struct<text: string, features: array<double>>>"
    )(html)["blocks"]


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are represented by their boolean prediction."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def _grow_tree(
    features: np.ndarray, is_main: np.ndarray, depth: int, leaf_cost: float
) -> tuple[Split | bool, float]:
    """Grow a tree by greedily minimizing Gini impurity, breaking ties by earlier feature, then lower threshold.

    Returns the tree and its cost: the misclassification count plus `leaf_cost` per leaf. Splits that do not reduce
    the cost are pruned.
    """
    n_samples = len(is_main)
    n_positive = is_main.sum()
    leaf = (
        bool(2 * n_positive >= n_samples),
        min(n_positive, n_samples - n_positive) + leaf_cost,
    )
    if not depth or n_positive in (0, n_samples) or (features == features[0]).all():
        return leaf
    order = np.argsort(features.T, axis=1)
    values = np.take_along_axis(features.T, order, axis=1)
    n_left = np.arange(1, n_samples)
    n_positive_left = np.cumsum(is_main[order], axis=1)[:, :-1]
    purity = (
        n_positive_left**2 / n_left
        + (n_positive - n_positive_left) ** 2 / (n_samples - n_left)
    ) * (values[:, 1:] > values[:, :-1])
    feature_idx, split_idx = np.unravel_index(purity.argmax(), purity.shape)
    threshold = float(values[feature_idx, split_idx : split_idx + 2].mean())
    is_left = features[:, feature_idx] <= threshold
    subtrees, costs = zip(
        *[
            _grow_tree(features[mask], is_main[mask], depth - 1, leaf_cost)
            for mask in (is_left, ~is_left)
        ]
    )
    return (
        (Split(BlockFeatures._fields[feature_idx], threshold, *subtrees), sum(costs))
        if sum(costs) < leaf[1]
        else leaf
    )


def _predict_is_main(tree: Split | bool, features: Column) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    is_left = features[BlockFeatures._fields.index(tree.feature)] <= tree.threshold
    return F.when(is_left, _predict_is_main(tree.at_most, features)).otherwise(
        _predict_is_main(tree.above, features)
    )


def label_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per block of `html`, labelled `is_main` if it matches a line of the ground-truth `text`."""
    lines = F.split("text", "\n").alias("lines")
    blocks = pages.dropna(subset=["text"]).select(
        lines, F.inline(extract_page_blocks(F.col("html")))
    )
    return blocks.select(
        "text", "features", F.array_contains("lines", F.col("text")).alias("is_main")
    )


def default_labelled_blocks(spark: SparkSession) -> DataFrame:
    """Return labelled blocks from the built-in synthetic pages."""
    html, text = zip(*generate_layout_pages())
    return materialize(
        label_blocks(spark.createDataFrame(pa.table({"html": html, "text": text})))
    )


def train_block_tree(
    blocks: DataFrame,
    max_depth: int = MAX_DEPTH,
    leaf_cost: float = LEAF_COST,
    sample_blocks: int = SAMPLE_BLOCKS,
) -> Split | bool:
    """Fit a tree to at most `sample_blocks` labelled blocks, with a penalty of `leaf_cost` errors per leaf.

    Null labels are ignored. If there are no labels, the tree classifies every block as main content.
    """
    sample = bounded_sample(
        blocks.dropna(subset=["is_main"]),
        draw("text", "features"),
        F.lit(1),
        sample_blocks,
    )
    table = sample.select("features", "is_main").toArrow()
    features = from_list_array(table["features"])[0].reshape(
        -1, len(BlockFeatures._fields)
    )
    return _grow_tree(features, table["is_main"].to_numpy(), max_depth, leaf_cost)[0]


def extract_main_text(html: Column, tree: Split | bool) -> Column:
    """Return the blocks that `tree` classifies as main content, joined by newlines in page order.

    If there are none, the result is an empty string, never null.
    """
    return F.array_join(
        F.filter(
            extract_page_blocks(html),
            lambda block: _predict_is_main(tree, block["features"]),
        )["text"],
        "\n",
    )
