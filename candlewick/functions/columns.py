"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def with_pushdown_barrier(**fields: Column) -> Column:
    """Project `fields` as columns while blocking predicate pushdown through the projection.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    re-parse a message for every field the filter references. A generator expression prevents that.
    """
    return F.inline(
        F.array(F.struct(*[value.alias(name) for name, value in fields.items()]))
    )


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Return the hex MD5 of `cols`, cast to strings and joined with hyphens. Keys are stable across rebuilds."""
    return F.md5(F.concat_ws("-", *[column(col).cast("string") for col in cols]))
