"""Replay an archived table through a streaming job in time order.

Archive files are unordered, but most jobs need their batches in time order, so the archive is
partitioned into time slices in one pass. The slices are moved to the landing table one at a time,
and the job is restarted from its checkpoint for each.
"""

import math
from collections.abc import Callable, Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.times import timestamp_literal
from candlewick.sources import files
from candlewick.sources.table import Table

MIN_SLICES = 2
ROWS_PER_CORE = 5_000_000


def compute_slice_boundaries(archive: DataFrame, time_col: str) -> list[datetime]:
    """Return the quantiles of `time_col` that split an archive into roughly equal slices sized for the cluster."""
    num_cores = archive.sparkSession.sparkContext.defaultParallelism
    num_slices = max(
        MIN_SLICES, math.ceil(archive.count() / (ROWS_PER_CORE * num_cores))
    )
    probabilities = [i / num_slices for i in range(1, num_slices)]
    return sorted(
        set(
            archive.agg(
                F.approx_percentile(time_col, probabilities, 100 * num_slices)
            ).first()[0]
            or ()
        )
    )


def replay_archive(
    archive: DataFrame,
    time_col: str,
    landing: Table,
    start_job: Callable[[], StreamingQuery],
    boundaries: Sequence[datetime] | None = None,
) -> None:
    """Split `archive` at `boundaries` and move the slices to `landing`, running the job to completion after each."""
    spark = landing.spark
    if boundaries is None:
        boundaries = compute_slice_boundaries(archive, time_col)
    slice_expr = sum(
        (
            (F.col(time_col) >= timestamp_literal(boundary)).cast("int")
            for boundary in boundaries
        ),
        F.lit(0),
    )
    staging_path = (
        f"{files.new_session_folder(spark, landing.path.rpartition('/')[0])}/slices"
    )
    archive.withColumn("slice", slice_expr).write.partitionBy("slice").parquet(
        staging_path
    )

    for slice_id in range(len(boundaries) + 1):
        slice_path = f"{staging_path}/slice={slice_id}"
        if files.exists(spark, slice_path):
            files.move(
                spark, slice_path, f"{landing.path}/slice={slice_id}_{uuid4().hex}"
            )
            start_job().awaitTermination()
