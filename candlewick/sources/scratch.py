"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from candlewick.sources import files

_COALESCE_CACHED_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder for this application inside the shared folder named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then uses the machine's temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return files.new_session_folder(spark, checkpoint_dir or tempfile.gettempdir())


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch space and read it back.

    This truncates the lineage, lets several consumers reuse one computation with column pruning, and gives
    the optimizer accurate size statistics for broadcast join decisions.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` within the context and unpersist it on exit. Lost partitions are recomputed."""
    # Without this setting, AQE cannot coalesce the small shuffle partitions of a cached aggregate.
    conf = df.sparkSession.conf
    original_value = conf.get(_COALESCE_CACHED_CONF)
    conf.set(_COALESCE_CACHED_CONF, "true")
    df.persist()
    conf.set(_COALESCE_CACHED_CONF, original_value)
    try:
        yield df
    finally:
        df.unpersist()
