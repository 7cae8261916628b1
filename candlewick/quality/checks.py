"""Declarative data-quality checks and helpers for counting their violations."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TableReader = Callable[[str], DataFrame]

# Helper column used to group rows and violations by date.
_DATE_COLUMN = "_date"


@dataclass(frozen=True)
class Check:
    """A data-quality rule for a table.

    Row-level checks set `broken_when`, a SQL predicate that matches invalid rows. Other checks set `find`,
    which takes the table and a reader for other tables and returns the violations. These are grouped by
    `date` and counted with the aggregate expression `tally`. A failed `blocking` check stops downstream builds.
    """

    name: str
    kind: str
    broken_when: str | None = None
    find: Callable[[DataFrame, TableReader], DataFrame] | None = None
    tally: str = "count(*)"
    date: str = _DATE_COLUMN
    blocking: bool = False

    def only_where(self, condition: str) -> "Check":
        """Return a copy of this row-level check that applies only to rows matching `condition`."""
        return replace(self, broken_when=f"({condition}) AND ({self.broken_when})")

    def as_blocking(self) -> "Check":
        """Return a copy of this check that blocks downstream builds on failure."""
        return replace(self, blocking=True)


def not_null(column: str) -> Check:
    """Check that `column` has no nulls."""
    return Check(f"{column}_null", "not_null", f"{column} IS NULL")


def never(name: str, condition: str) -> Check:
    """Check that no row matches `condition`. Nulls pass."""
    return Check(name, "expression", condition)


def in_range(column: str, min_value: int, max_value: int) -> Check:
    """Check that `column` is within the inclusive bounds. Nulls pass."""
    return Check(
        f"{column}_out_of_range",
        "range",
        f"{column} < {min_value} OR {column} > {max_value}",
    )


def one_of(column: str, *values: str) -> Check:
    """Check that `column` contains only the accepted `values`. Nulls pass."""
    values_sql = ", ".join(f"'{value}'" for value in values)
    return Check(
        f"{column}_not_accepted", "accepted_values", f"{column} NOT IN ({values_sql})"
    )


def unique(*columns: str) -> Check:
    """Check that `columns` form a unique key. Each duplicated key counts as one violation. Nulls pass."""

    def find_duplicates(df: DataFrame, _: TableReader) -> DataFrame:
        grouped = df.dropna(subset=list(columns)).groupBy(*columns)
        return grouped.agg(
            F.count("*").alias("count"), F.min(_DATE_COLUMN).alias(_DATE_COLUMN)
        ).filter("count > 1")

    return Check(f"{'_'.join(columns)}_repeated", "unique", find=find_duplicates)


def foreign_key(column: str, parent_table: str) -> Check:
    """Check that every value of `column` exists in the same column of `parent_table`. Nulls pass."""

    def find_orphans(df: DataFrame, read_table: TableReader) -> DataFrame:
        key_counts = df.dropna(subset=[column]).groupBy(column, _DATE_COLUMN).count()
        return key_counts.join(
            read_table(parent_table).select(column), column, "left_anti"
        )

    return Check(
        f"{column}_not_in_{parent_table}",
        "relationship",
        find=find_orphans,
        tally="coalesce(sum(count), 0)",
    )


def assertion(
    name: str,
    query: Callable[[DataFrame, TableReader], DataFrame],
    date_sql: str = "NULL",
) -> Check:
    """Check that `query` returns no rows. Without `date_sql`, violations are counted at table level."""
    return Check(name, "assertion", find=query, date=date_sql)


def count_violations_by_date(
    df: DataFrame, checks: Sequence[Check], read_table: TableReader, date_column: Column
) -> list[tuple[str, object, int]]:
    """Run `checks` as one query and return nonzero (check name, date, count) tuples. Row-level checks share a scan."""
    df = df.withColumn(_DATE_COLUMN, date_column)
    count_dfs = [
        check.find(df, read_table)
        .groupBy(F.lit(check.name), F.expr(check.date))
        .agg(F.expr(check.tally))
        for check in checks
        if check.find
    ]
    if row_rules := [
        f"'{check.name}', count_if({check.broken_when})"
        for check in checks
        if check.broken_when
    ]:
        counts_by_date = df.groupBy(_DATE_COLUMN).agg(
            F.expr(f"map({', '.join(row_rules)}) AS counts")
        )
        count_dfs.append(
            counts_by_date.select(_DATE_COLUMN, F.explode("counts")).select(
                "key", _DATE_COLUMN, "value"
            )
        )
    return (
        [tuple(row) for row in reduce(DataFrame.union, count_dfs).collect() if row[2]]
        if count_dfs
        else []
    )


def count_violations(
    table: str, checks: Sequence[Check], read_table: TableReader
) -> dict[str, int]:
    """Return each check's violation count over the whole table."""
    violations = count_violations_by_date(
        read_table(table), checks, read_table, F.lit(0)
    )
    return {
        check.name: sum(count for name, _, count in violations if name == check.name)
        for check in checks
    }
