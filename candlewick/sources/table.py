"""Read and write Parquet tables with explicit schemas.

Partitions are replaced with Spark's dynamic partition overwrite: new files are staged and committed only
after every task has succeeded, so a failed or empty write leaves existing rows in place. Parquet has
no transactions, so concurrent writers are not supported.

Upserts and compactions rewrite the only copy of their rows. They first write the new contents to a staging table
and set a pending marker. Later writes complete any pending swap before they start.

By default, writes rebalance rows to produce well-sized files. Rows mapped one-to-one from another table inherit
its layout, and are written with `rebalance=False` unless `mixes_dates` is true for that table. The scan task then
also sorts them, so the input split size is capped.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from candlewick.functions.numbers import AMOUNT_TYPE
from candlewick.operators.calendar import date_filter
from candlewick.sources import files
from candlewick.sources.partitioning import small_splits
from candlewick.sources.schemas import Schema, to_ddl
from candlewick.sources.scratch import cached

COMPRESSION = "zstd"

# Files are sorted by these columns, where present, so scans can skip row groups when filtering by symbol.
SORT_ORDER = ("symbol", "minute")

# Shards per table partition. Spark coalesces small shards and splits oversized ones.
NUM_SHARDS = 16

# A task writes one file per date. Above this many dates, a shuffle is preferable.
MAX_DATES_PER_TASK = 16

# Sentinel batch ID for compacted rows.
COMPACTED_BATCH_ID = -1

_SHARD_COLUMN = "shard"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITE_ID_PATTERN = re.compile(r"/part-\d+-([0-9a-f-]{36})[^/]*$")


@dataclass(frozen=True)
class Table:
    """A Parquet table stored at `path`. Rows within each partition are hash-sharded on `shard_by`.

    With `shard_folders`, each shard has its own folder, which an upsert can rewrite independently.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: tuple[str, ...] = ()
    shard_by: str = "symbol"
    required: bool = False
    read_only: bool = False
    shard_folders: bool = False
    is_swapping: bool = False

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return files.exists(self.spark, self.path)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in self.schema.items()
        ]
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def read(self) -> DataFrame:
        """Read all rows. A missing table is treated as empty unless it is `required`."""
        if not self.required and not self.exists():
            return self.empty()
        df = self.spark.read.schema(to_ddl(self.schema)).parquet(self.path)
        return df.select(*self.schema) if self.partition_by else df

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the top-level partitions with the given values, without listing any other folders."""
        return self._read_folders(
            [part.path for part in map(self.partition, set(values)) if part.exists()]
        )

    def read_dates(
        self, dates: Iterable[date] | None, date_col: str = "dt"
    ) -> DataFrame:
        """Read the rows for `dates`, or all rows if None. The table need not be partitioned by date."""
        if dates is None:
            return self.read()
        if self.partition_by[:1] == (date_col,):
            return self.read_partitions(dates)
        return self.read().filter(date_filter(date_col, dates))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one micro-batch, without listing the folders of other batches."""
        pattern = "/".join(
            f"{name}={batch_id if name == 'batch_id' else '*'}"
            for name in self.partition_by
        )
        return self._read_folders(
            files.glob_paths(self.spark, f"{self.path}/{pattern}")
        )

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions and shard folders that `df` would be written to."""
        if not self.shard_folders:
            return self.read_partitions(self.partitions_of(df))
        target_shards = (
            df.select(self.partition_by[0], self._shard()).distinct().collect()
        )
        folders = [
            f"{self.partition(value).path}/{_SHARD_COLUMN}={shard}"
            for value, shard in target_shards
        ]
        return self._read_folders(
            [folder for folder in folders if files.exists(self.spark, folder)]
        )

    def files_by_partition(self) -> dict[str, list[str]]:
        """Map each non-null top-level partition value, as a string, to its sorted data file paths."""
        partition_files = defaultdict(list)
        for path in sorted(self.read().inputFiles()):
            partition_files[
                path.rpartition(f"/{self.partition_by[0]}=")[2].partition("/")[0]
            ].append(path)
        return {
            value: paths
            for value, paths in partition_files.items()
            if value != _NULL_PARTITION
        }

    def read_stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream, oldest files first. By default a micro-batch reads all available files.

        Compacted files contain no new rows and are skipped.
        """
        reader = self.spark.readStream.schema(to_ddl(self.schema))
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        # The streaming file source only accepts a single file if its path is a glob pattern.
        folder, _, name = self.path.rpartition("/")
        path = (
            f"{folder}/{{{name}}}"
            if files.is_file(self.spark, self.path)
            else self.path
        )
        df = reader.parquet(path).select(*self.schema)
        return (
            df.filter(f"NOT batch_id <=> {COMPACTED_BATCH_ID}")
            if "batch_id" in self.partition_by
            else df
        )

    def partition(self, value: object) -> "Table":
        """Return a Table scoped to one top-level partition."""
        partition_col, *remaining_cols = self.partition_by
        schema = {
            name: data_type
            for name, data_type in self.schema.items()
            if name != partition_col
        }
        return replace(
            self,
            path=f"{self.path}/{partition_col}={value}",
            schema=schema,
            partition_by=tuple(remaining_cols),
        )

    def mixes_dates(self, date_col: str = "dt") -> bool:
        """Return whether a file may span so many dates that a date-partitioned write would create small files."""
        return (
            date_col not in self.partition_by
            and self.read().select(date_col).distinct().count() > MAX_DATES_PER_TASK
        )

    def overwrite(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the whole table. `df` must not read from this table."""
        writer = self._writer(self._balanced(df) if rebalance else df)
        if self._pending_swap():
            self._mark_swap("")
        with small_splits(self.spark):
            writer.option("partitionOverwriteMode", "static").mode("overwrite").save(
                self.path
            )

    def clear(self) -> None:
        """Truncate the table."""
        self.overwrite(self.empty())

    def overwrite_report(self, records: Iterable[Mapping[str, object]]) -> None:
        """Overwrite the table with a small job report held on the driver."""
        report = pa.Table.from_pylist(list(records))
        self.overwrite(
            self.spark.createDataFrame(report).coalesce(1)
            if report.num_rows
            else self.empty()
        )

    def append(self, df: DataFrame, keep_together: Sequence[str] = ()) -> None:
        """Append `df`. Rows with the same `keep_together` values share a file, so each group appears atomically."""
        self.recover()
        repartitioned_df = (
            df.repartition(*keep_together) if keep_together else self._balanced(df)
        )
        self._writer(repartitioned_df).mode("append").save(self.path)

    def append_stream(self, df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends `df` with exactly-once semantics."""
        writer = (
            self._conformed(df)
            .writeStream.format("parquet")
            .partitionBy(*self.partition_by)
        )
        return writer.options(path=self.path, compression=COMPRESSION)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently. A retried batch overwrites only its own rows."""
        self.replace_partitions(df.withColumn("batch_id", F.lit(batch_id)))

    def publish_batch(self, df: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch to a table that is partitioned by date and batch and read by a downstream stream.

        Each folder is published atomically and only once, so a retried batch causes no duplicates downstream.
        """
        staging_table = replace(self, path=f"{self.path}.staged")
        staging_table.overwrite(
            df.withColumn("batch_id", F.lit(batch_id)), rebalance=False
        )
        for value in staging_table.files_by_partition():
            if not (target := self.partition(value).partition(batch_id)).exists():
                files.move(
                    self.spark,
                    staging_table.partition(value).partition(batch_id).path,
                    target.path,
                )

    def replace_partitions(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the partitions present in `df`, leaving all others untouched."""
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        self.recover()
        writer = self._writer(self._balanced(df) if rebalance else df)
        with small_splits(self.spark):
            writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(
                self.path
            )

    def rebuild_partitions(
        self, values: Iterable[object], df: DataFrame, rebalance: bool = True
    ) -> None:
        """Overwrite the given top-level partitions with `df`, truncating any that have no rows in `df`."""
        self.replace_partitions(df, rebalance)
        for stale_partition in map(
            self.partition, set(values) - set(self.partitions_of(df))
        ):
            if stale_partition.exists():
                stale_partition.clear()

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert `df`, replacing existing rows that match on `key_cols`.

        The key must determine the target folder. Only folders in which an existing row changes are rewritten.
        New rows for all other folders are appended.
        """
        if set(key_cols) == set(self.partition_by) or not self.exists():
            self.replace_partitions(df)
            return
        self.recover()
        key_cols = list(key_cols)
        folder_cols = self._folder_columns()
        with cached(self._conformed(df)) as source_df:
            target_df = self._conformed(self.read_beside(source_df))
            keys_df = source_df.select(*key_cols).distinct()
            matched_df = target_df.join(keys_df, key_cols, "left_semi").select(
                *source_df.columns
            )
            with cached(
                matched_df.exceptAll(source_df).select(*folder_cols).distinct()
            ) as changed_folders_df:
                inserts_df = source_df.exceptAll(matched_df)
                if changed_folders_df.isEmpty():
                    self.append(
                        inserts_df,
                        keep_together=[
                            name
                            for name in (*folder_cols, self.shard_by)
                            if name in source_df.columns
                        ],
                    )
                    return
                merged_df = (
                    target_df.join(keys_df, key_cols, "left_anti")
                    .unionByName(source_df)
                    .join(changed_folders_df, folder_cols, "left_semi")
                )
                self._beside("added").overwrite(
                    inserts_df.join(changed_folders_df, folder_cols, "left_anti")
                )
                self._swap_in(merged_df, "folders")
        self.append(self._beside("added").read())
        self._beside("added").clear()

    def compact(
        self, cutoff: object, uncommitted_batch_id: int | None = None
    ) -> list[str]:
        """Compact partitions before `cutoff` that are fragmented by multiple writes, and return their values.

        Afterwards, rows with the same `shard_by` value share one file. `uncommitted_batch_id` keeps its own folders
        because that batch may be retried.
        """
        self.recover()
        excluded_folders = (
            f"/batch_id={COMPACTED_BATCH_ID}/",
            f"/batch_id={uncommitted_batch_id}/",
        )

        def is_fragmented(paths: list[str]) -> bool:
            if "batch_id" in self.partition_by:
                return any(
                    not any(folder in path for folder in excluded_folders)
                    for path in paths
                )
            folders = {_WRITE_ID_PATTERN.sub("", path) for path in paths}
            return len({_WRITE_ID_PATTERN.sub(r"/\1", path) for path in paths}) > len(
                folders
            )

        parse_value = date.fromisoformat if isinstance(cutoff, date) else int
        partitions_to_compact = [
            value
            for value, paths in self.files_by_partition().items()
            if parse_value(value) < cutoff and is_fragmented(paths)
        ]
        if partitions_to_compact:
            df = self.read_partitions(partitions_to_compact)
            if "batch_id" in self.schema:
                df = df.withColumn(
                    "batch_id",
                    F.when(
                        F.col("batch_id") == uncommitted_batch_id, uncommitted_batch_id
                    ).otherwise(COMPACTED_BATCH_ID),
                )
            self._swap_in(df, "partitions")
        return partitions_to_compact

    def recover(self) -> None:
        """Complete the pending swap of an interrupted upsert or compaction, if any."""
        if not (scope := self._pending_swap()):
            return
        target_table = replace(self, is_swapping=True)
        staging_table = self._beside("kept")
        if scope == "folders":
            target_table.replace_partitions(staging_table.read())
        else:
            for value in staging_table.files_by_partition():
                df = staging_table.read_partitions([value])
                repartitioned_df = (
                    df.repartition(self.shard_by)
                    if self.shard_by in self.schema
                    else df.hint("rebalance")
                )
                target_table.partition(value).overwrite(
                    repartitioned_df, rebalance=False
                )
        self._mark_swap("")
        staging_table.clear()

    def dates_in_swap(self) -> list[date]:
        """Return the dates that may be incomplete because a swap is in progress or was interrupted."""
        return (
            list(map(date.fromisoformat, self._beside("kept").files_by_partition()))
            if self._pending_swap()
            else []
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct top-level partition values in `df`. They are time periods, so cardinality is low."""
        return [
            value for (value,) in df.select(self.partition_by[0]).distinct().collect()
        ]

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.empty()
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*folders).select(*self.schema)

    def _beside(self, suffix: str) -> "Table":
        return Table(
            self.spark,
            f"{self.path}.{suffix}",
            self.schema,
            self.partition_by[:1],
            self.shard_by,
        )

    def _pending_swap(self) -> str | None:
        return (
            None
            if self.is_swapping
            else files.read_text(self.spark, f"{self.path}.pending")
        )

    def _mark_swap(self, scope: str) -> None:
        files.write_text(self.spark, f"{self.path}.pending", scope)

    def _swap_in(self, df: DataFrame, scope: str) -> None:
        """Stage `df`, then overwrite the leaf 'folders' or top-level 'partitions' it covers, depending on `scope`."""
        self._beside("kept").overwrite(self._conformed(df))
        self._mark_swap(scope)
        self.recover()

    def _shard(self) -> Column:
        return F.expr(f"pmod(xxhash64({self.shard_by}), {NUM_SHARDS})")

    def _folder_columns(self) -> list[str]:
        return (
            [*self.partition_by, _SHARD_COLUMN]
            if self.shard_folders
            else list(self.partition_by)
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        if self.read_only:
            raise PermissionError(f"{self.path} is an input and cannot be written")
        typed_df = df.selectExpr(
            *[
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self.schema.items()
            ]
        )
        return (
            typed_df.withColumn(_SHARD_COLUMN, self._shard())
            if self.shard_folders
            else typed_df
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` for well-sized output files, coalescing small partitions and splitting large ones."""
        if not self.partition_by:
            return df
        if self.shard_by not in self.schema:
            return df.hint("rebalance", *self.partition_by)
        return df.withColumn(_SHARD_COLUMN, self._shard()).hint(
            "rebalance", *self.partition_by, _SHARD_COLUMN
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df, folder_cols = self._conformed(df), self._folder_columns()
        sort_cols = [
            name
            for name in dict.fromkeys([*folder_cols, *SORT_ORDER])
            if name in df.columns
        ]
        if sort_cols:
            df = df.sortWithinPartitions(*sort_cols)
        return (
            df.write.format("parquet")
            .partitionBy(*folder_cols)
            .options(**self._file_options())
        )

    def _file_options(self) -> dict[str, object]:
        """Return Parquet writer options that avoid unnecessary per-value overhead.

        Data skipping uses keys and timestamps, so amounts need no min/max statistics. Doubles have too many distinct
        values for dictionary encoding.
        """
        disabled_options = {
            AMOUNT_TYPE: "parquet.column.statistics.enabled",
            "double": "parquet.enable.dictionary",
        }
        return {
            "compression": COMPRESSION,
            "parquet.size.statistics.enabled": False,
            **{
                f"{disabled_options[data_type]}#{name}": False
                for name, data_type in self.schema.items()
                if data_type in disabled_options
            },
        }
