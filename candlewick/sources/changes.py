"""Change detection by date, so that incremental jobs scale with the amount of new data rather than table size.

Spark generates unique file names for each write, so a partition with unchanged file names has unchanged rows. Only
the remaining partitions are read, and a digest of their rows distinguishes data changes from compaction.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.lookup import Lookup
from candlewick.sources import files
from candlewick.sources.scratch import cached, materialize
from candlewick.sources.table import Table
from candlewick.sources.warehouse import Warehouse


class DateMetadataStore:
    """A JSON-backed store that persists one small value per date between job runs."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._spark = warehouse.spark
        self._path = f"{warehouse.root}/ops/notes/{name}.json"
        stored_values = json.loads(files.read_text(self._spark, self._path) or "{}")
        self.values = {
            date.fromisoformat(day): value for day, value in stored_values.items()
        }

    def differing(self, values: Mapping[date, object]) -> list[date]:
        """Return the dates where `values` differ from the saved values, including dates present on only one side."""
        return sorted(
            day
            for day in {*values, *self.values}
            if values.get(day) != self.values.get(day)
        )

    def save(self, values: Mapping[date, object]) -> None:
        """Overwrite all saved values."""
        if values != self.values:
            files.write_text(
                self._spark,
                self._path,
                json.dumps({str(day): value for day, value in values.items()}),
            )
            self.values = dict(values)


class DateState(NamedTuple):
    """A table's state for one date. `days` lists the UTC dates of its minutes, and `newest` is the latest minute."""

    files: str
    digest: str
    days: list[str]
    newest: str | None


def row_digest(table: Table) -> Column:
    """Return a null-aware row hash over all of the table's columns except `batch_id`."""
    columns = [name for name in table.schema if name != "batch_id"]
    return F.xxhash64(*columns, *map(F.isnull, columns))


def digest(table: Table) -> Column:
    """Return an aggregate checksum made of the row count and the sum of row hashes, ignoring `batch_id`."""
    return F.concat_ws(
        ":", F.count("*"), F.sum(row_digest(table).cast("decimal(28,0)"))
    )


def count_changes(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the rows per `key` in `after` (`row_count`), only in `after` (`new_rows`) and only in `before` (`gone_rows`).

    Both inputs must have the key columns and a row hash named `content`. Group checksums are compared first, so
    rows are shuffled only for groups that exist on both sides and differ.
    """
    combined = before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True))
    )
    # Join on a hash of the key so that null keys also match.
    combined = combined.withColumn("place", F.xxhash64(*key))
    count_exprs = F.count_if("is_after").alias("new"), F.count_if(
        ~F.col("is_after")
    ).alias("old")
    checksum_diff = F.expr(
        "sum(CAST(content AS decimal(19,0)) * IF(is_after, 1Y, -1Y)) AS drift"
    )
    group_totals = materialize(
        combined.groupBy(*key, "place").agg(*count_exprs, checksum_diff)
    )
    modified_groups = Lookup(
        group_totals.filter(
            "new > 0 AND old > 0 AND (new != old OR drift != 0)"
        ).select("place"),
        ["place"],
    )

    row_counts = (
        modified_groups.join(combined, "left_semi")
        .groupBy(*key, "content")
        .agg(*count_exprs)
        .drop("content")
    )
    group_counts = modified_groups.join(group_totals, "left_anti").select(
        *row_counts.columns
    )
    return (
        row_counts.union(group_counts)
        .groupBy(*key)
        .agg(
            F.sum("new").alias("row_count"),
            F.expr("sum(IF(old = 0, new, 0)) AS new_rows"),
            F.expr("sum(IF(new = 0, old, 0)) AS gone_rows"),
        )
    )


def get_file_digests(table: Table) -> dict[date, str]:
    """Return a digest of the file names in each partition of a date-partitioned table."""
    files_by_date = table.files_by_partition().items()
    return {
        date.fromisoformat(day): sha256("".join(paths).encode()).hexdigest()[:16]
        for day, paths in files_by_date
    }


def date_states(
    warehouse: Warehouse, name: str, date_col: str = "dt"
) -> dict[date, DateState]:
    """Return the state of each date that has rows in the table `name`. Unpartitioned tables require a full scan."""
    table = warehouse.table(name)
    metadata_store = DateMetadataStore(warehouse, f"contents_of_{name}")
    file_digests = get_file_digests(table) if table.partition_by else {}
    states = {
        day: state
        for day, state in metadata_store.values.items()
        if state[0] == file_digests.get(day)
    }
    if file_digests.keys() - states.keys() or not table.partition_by:
        df = table.read_dates(
            file_digests.keys() - states.keys() if table.partition_by else None,
            date_col,
        )
        minute = (
            F.col("minute")
            if "minute" in table.schema
            else F.lit(None).cast("timestamp_ntz")
        )
        event_dates = F.sort_array(F.collect_set(minute.cast("date"))).cast(
            "array<string>"
        )
        state_rows = (
            df.groupBy(date_col)
            .agg(digest(table), event_dates, F.max(minute).cast("string"))
            .collect()
        )
        states |= {
            day: [file_digests.get(day, ""), *state]
            for day, *state in state_rows
            if day
        }
    metadata_store.save(states)
    return {day: DateState(*state) for day, state in sorted(states.items())}


def get_state_digests(states: Mapping[date, DateState]) -> dict[date, str]:
    """Return the content digest for each date."""
    return {day: state.digest for day, state in states.items()}


def rebuild_table(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    """Overwrite the table `name` and clear its recorded input versions, so the next refresh is a full rebuild."""
    DateMetadataStore(warehouse, f"inputs_of_{name}").save({})
    warehouse.table(name).overwrite(rows)


def refresh_dates(
    warehouse: Warehouse,
    name: str,
    versions: Mapping[date, str],
    build_rows: Callable[[list[date]], DataFrame],
    redo: Iterable[date] = (),
) -> None:
    """Rebuild the dates of the table `name` whose input versions changed since the last write, plus those in `redo`."""
    table = warehouse.table(name)
    version_store = DateMetadataStore(warehouse, f"inputs_of_{name}")
    if not version_store.values or not table.exists():
        version_store.save({})
        table.overwrite(build_rows(list(versions)))
    elif stale_dates := sorted({*version_store.differing(versions), *redo}):
        version_store.save(
            version_store.values | dict.fromkeys(stale_dates, "unfinished")
        )
        with cached(build_rows(stale_dates)) as df:
            table.rebuild_partitions(stale_dates, df)
    version_store.save(versions)
