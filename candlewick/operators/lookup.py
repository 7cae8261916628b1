"""Join a large table to a much smaller lookup table on a potentially skewed key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000
NUM_SALT_BUCKETS = 32

_SALT_COLUMN = "_salt"


class Lookup:
    """A lookup table with a few narrow rows per key. It is counted eagerly, so it should be materialized or cached.

    Tables of up to `MAX_BROADCAST_ROWS` rows are broadcast, which avoids shuffling the large side. Larger ones
    can be salted: each lookup row is replicated `NUM_SALT_BUCKETS` times, and the large side's rows for each key
    are distributed across the salt buckets.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.is_broadcast = rows.count() <= MAX_BROADCAST_ROWS
        self._rows, self._keys = rows, list(keys)

    def join(
        self,
        rows: DataFrame,
        how: str = "inner",
        *,
        salt_by: str | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Join `rows` to the lookup table on the join keys and the optional `where` condition.

        `salt_by` is a column with high cardinality within each key. Omit it if the keys cannot be skewed.
        """
        lookup, keys = self._rows, self._keys
        if salt_by and not self.is_broadcast:
            lookup = lookup.withColumn(
                _SALT_COLUMN,
                F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1))),
            )
            rows, keys = rows.withColumn(
                _SALT_COLUMN, F.pmod(F.hash(salt_by), F.lit(NUM_SALT_BUCKETS))
            ), [*keys, _SALT_COLUMN]
        lookup = lookup.withColumnsRenamed({key: f"_lookup_{key}" for key in keys})
        keys_match = F.expr(" AND ".join(f"{key} = _lookup_{key}" for key in keys))
        condition = keys_match if where is None else keys_match & where
        joined = rows.join(
            lookup.hint("broadcast" if self.is_broadcast else "merge"), condition, how
        )
        return joined.drop(_SALT_COLUMN, *[f"_lookup_{key}" for key in keys])
