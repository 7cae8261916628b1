"""Quantiles of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.lookup import Lookup
from candlewick.sources.scratch import materialize

# An approximate quantile has a relative rank error of at most 1 / ACCURACY.
ACCURACY = 2_000

# Groups up to this size can use Spark's exact median without clamping.
MAX_BUILTIN_MEDIAN_ROWS = 10_000


def sketch_quantiles(column: str, **quantiles: float) -> list[Column]:
    """Return aggregate expressions that estimate the named quantiles of `column` from one mergeable sketch."""
    sketch = F.percentile_approx(column, list(quantiles.values()), ACCURACY)
    return [sketch[index].alias(name) for index, name in enumerate(quantiles)]


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Compute the exact median of `column` per group as `output_column`, along with an `observations` count.

    Spark's exact median holds every distinct value of a group in one task. For large groups, approximate
    quantiles first bound the median, and values are clamped to those bounds. This preserves the median
    while greatly reducing the number of distinct values.
    """
    df = df.select(*keys, column).dropna()
    margin = 3 / ACCURACY
    group_stats = df.groupBy(*keys).agg(
        F.count(column).alias("observations"),
        *sketch_quantiles(column, lower=0.5 - margin, upper=0.5 + margin),
    )
    bounds = materialize(
        group_stats.filter(F.col("observations") > MAX_BUILTIN_MEDIAN_ROWS).drop(
            "observations"
        )
    )
    clamped = F.least(F.greatest(column, "lower"), "upper")
    joined = Lookup(bounds, keys).join(df, "left", salt_by=column)
    return joined.groupBy(*keys).agg(
        F.median(clamped).alias(output_column), F.count("*").alias("observations")
    )
