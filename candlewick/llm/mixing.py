"""Mix sources to target weights using hash thresholds, without sorting the corpus.

A source's target consists of full epochs plus a remainder. Every document has a deterministic sampling hash (`draw`),
and the remainder is filled by the documents whose hash is below a threshold. A histogram of word counts by source and
hash prefix locates the bucket containing the threshold, and only that bucket is refined by its next bits, until one
hash is left. Budgets share the histograms, and a smaller budget's mix is always a subset of a larger one's.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.frames import SAMPLE_HASH_BITS, draw
from candlewick.llm.text import WHITESPACE_TOKEN_PATTERN
from candlewick.operators.lookup import Lookup
from candlewick.sources.scratch import materialize

MAX_EPOCHS = 2
BUCKET_BITS = 10


def _source_key() -> Column:
    """Return `source` as a non-null join key."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source_key")


def _sampling_columns(seed: int) -> list[Column]:
    word_count = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WHITESPACE_TOKEN_PATTERN)),
        F.lit(0),
    ).cast("long")
    return [
        _source_key(),
        word_count.alias("size"),
        draw(F.lit(seed), "doc_id", "text").alias("draw"),
    ]


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` round-robin from `weights`, in code point order with nulls last."""
    weight_idx = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(weights)
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit([float(weight) for weight in weights])[weight_idx])
    )


def _words_per_weight(sources: DataFrame, words: float, max_epochs: float) -> float:
    """Return the allocation of `words` per unit of weight, after redistributing the excess from capped sources."""
    rate, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = F.col("weight") * rate < F.col("source_size") * max_epochs
        capped_size, uncapped_weight, n_uncapped = (
            sources.filter("weight > 0")
            .agg(
                F.sum(F.when(~is_uncapped, F.col("source_size"))),
                F.sum(F.when(is_uncapped, F.col("weight"))),
                F.count_if(is_uncapped),
            )
            .first()
        )
        if n_uncapped in (0, prev_n_uncapped):
            return rate
        rate = max(rate, (words - (capped_size or 0) * max_epochs) / uncapped_weight)
        prev_n_uncapped = n_uncapped


def _find_sampling_thresholds(
    doc_stats: DataFrame, searches: DataFrame, bucket_bits: int
) -> DataFrame:
    """Find the sampling hash `threshold` that selects approximately `rest` words for each source and budget.

    Each search tracks the hash prefix of its boundary (`bucket`) and the words still needed from that bucket (`rest`).
    """
    thresholds = searches.filter("rest <= 0").selectExpr(
        "source_key", "budget", "0L AS threshold"
    )
    shift = SAMPLE_HASH_BITS
    searches = searches.filter("rest > 0").selectExpr(
        "source_key", "budget", "rest", "0L AS bucket"
    )
    while not searches.isEmpty():
        prev_shift = shift
        shift = max(shift - bucket_bits, 0)
        boundaries = Lookup(
            searches.select("source_key", "bucket", "budget", "rest"),
            ["source_key", "bucket"],
        )
        bucketed = doc_stats.filter("size > 0").withColumn(
            "bucket", F.shiftright("draw", prev_shift)
        )
        candidates = boundaries.join(bucketed, salt_by="draw")
        histogram = candidates.groupBy(
            "source_key", "budget", "rest", F.shiftright("draw", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("source_key", "budget").orderBy("bucket")
        ) - F.col("words")
        refined = materialize(
            histogram.withColumn("rest", F.col("rest") - preceding_words).filter(
                "rest > 0 AND rest <= words"
            )
        )
        threshold_expr = "lowest + IF(2 * rest >= words, 1, 0) AS threshold"
        thresholds = thresholds.union(
            refined.filter("lowest = highest").selectExpr(
                "source_key", "budget", threshold_expr
            )
        )
        searches = refined.filter("lowest < highest")
    return thresholds


@dataclass(frozen=True)
class MixPlan:
    """Materialized word counts and sampling hashes, plus the target, epochs and threshold per source and budget."""

    sized: DataFrame
    plan: DataFrame
    budgets: Sequence[float]
    seed: int

    def _with_copies(self, doc_stats: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"the mix was planned for the budgets {self.budgets}, not {budget}"
            )
        joined = Lookup(
            self.plan.filter(F.col("budget") == budget), ["source_key"]
        ).join(doc_stats, salt_by="draw")
        return joined.withColumn(
            "copies", F.expr("passes + IF(draw < threshold, 1, 0)")
        )

    def report(self, budget: float) -> DataFrame:
        """Return doc_id, source, size, source_size, target and the number of sampled `copies` for each corpus row."""
        with_copies = self._with_copies(self.sized, budget)
        return with_copies.select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def apply(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the rows of the corpus `docs`, unchanged, each repeated as many times as the mix samples it."""
        with_copies = self._with_copies(
            docs.select(*_sampling_columns(self.seed), F.struct("*").alias("row")),
            budget,
        )
        return (
            with_copies.filter("copies > 0")
            .withColumn("copy", F.expr("explode(sequence(1, copies))"))
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    bucket_bits: int = BUCKET_BITS,
) -> MixPlan:
    """Allocate each of `budgets`, a multiple of the total word count of `docs`, across sources by `weight`.

    Targets are capped at `max_epochs` times the source size, and the excess is redistributed to the other sources.
    Documents are sampled whole, so a source misses its target by at most half a document. Null is treated as a regular
    source, sources without a weight are excluded, and null text has zero words. Rows with the same id and text are
    sampled together as one large document.
    """
    doc_stats = materialize(docs.select("doc_id", "source", *_sampling_columns(seed)))
    weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        doc_stats.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source_key", "left")
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )

    total_words, budgets = sources.agg(F.sum("source_size")).first()[0] or 0, sorted(
        {float(budget) for budget in budgets}
    )
    rates = [
        _words_per_weight(sources, budget * total_words, max_epochs)
        for budget in budgets
    ]
    targets = (
        sources.select(
            "*",
            F.explode(F.map_from_arrays(F.lit(budgets), F.lit(rates))).alias(
                "budget", "rate"
            ),
        )
        .withColumn(
            "target",
            F.least(
                F.col("weight") * F.col("rate"),
                F.col("source_size") * float(max_epochs),
            ),
        )
        .withColumn(
            "passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
        )
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    )
    plan = targets.join(
        _find_sampling_thresholds(doc_stats, targets, bucket_bits),
        ["source_key", "budget"],
    )
    plan = plan.select(
        "source_key", "budget", "source_size", "target", "passes", "threshold"
    )
    return MixPlan(doc_stats, materialize(plan), budgets, seed)
