"""Shared pieces of the streaming jobs: sources, replay-safe batch logs and runners."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fieldwork.sources import versions


def stream_files(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1,
                 fmt: str = "parquet") -> DataFrame:
    """Files under ``path`` as a stream, oldest first, ``files_per_batch`` per micro-batch."""
    return (spark.readStream.schema(schema).format(fmt)
            .option("maxFilesPerTrigger", files_per_batch).load(path))


def batch_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path``/batch_id=N. A
    replayed batch overwrites its own folder, so the log holds every batch exactly once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The batch log as one table with a batch_id column, or None before the first batch."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return None
    return spark.read.option("basePath", path).parquet(path)


def latest_per_key(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For an update log, the row of the latest batch per key (null keys grouped)."""
    return (log.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))


def run_available(writer, conf: dict | None = None) -> StreamingQuery:
    """Process everything available now, then stop; raise if the query failed. ``conf``
    holds SQL settings for this query only: a streaming query copies the session's
    settings when it starts, so they are restored right after."""
    spark = writer._spark if hasattr(writer, "_spark") else SparkSession.getActiveSession()
    old = {k: spark.conf.get(k, None) for k in (conf or {})}
    for k, v in (conf or {}).items():
        spark.conf.set(k, v)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def keep_current(spark: SparkSession, out: str, keys: list[str], values: list[str]) -> DataFrame | None:
    """The table of current values behind the update log ``out``/updates, or None before the first
    batch. It is kept under ``out``/table, one row for each key (``versions.current`` names the
    folder): the last version and the updates since then are merged into a new one."""
    log, root = read_log(spark, f"{out}/updates"), f"{out}/table"
    if log is None:
        return None
    table = versions.current(spark, root)
    new = log.where(F.col("batch_id") > versions.number(table))
    last = new.agg(F.max("batch_id")).first()[0]
    if last is not None:
        if table:
            new = new.unionByName(spark.read.parquet(table).withColumn("batch_id", F.lit(-1)))
        table = versions.new_version(spark, root, last)
        latest_per_key(new, keys, values).write.parquet(table)
        versions.publish(spark, table)
    return spark.read.parquet(table)
