"""Keeping a per-key history result current while rows arrive as a stream.

Results such as a repaired or coalesced history depend on all rows of a key,
and a late row may change rows already emitted (split a run, join two runs,
cut a new gap).  Each micro-batch of the stream therefore:

1. stores its raw rows under ``<store>/rows/batch=<id>``;
2. finds the keys it touched and recomputes their result from all their
   stored rows with the ordinary batch operator;
3. writes that result as revision ``<store>/revisions/batch=<id>`` and lists
   the touched keys under ``<store>/touched/batch=<id>``;
4. optionally writes rows it refuses to ``<rejects>/batch=<id>``.

Every write replaces a folder named by the batch id, so a batch replayed after
a stop (Structured Streaming replays the batch that had not committed) leaves
exactly what a single run leaves: no loss and no double counting.  The current
result is, for each key, the rows of the latest revision that touched it
(:func:`current_result`).  Stored rows are matched by key alone, and each batch
is stored sorted by key, so that file statistics can skip what it has not touched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.sequence import ROWS_PER_TASK


def keyed_revisions(
    source: DataFrame,
    keys: Sequence[str],
    compute: Callable[[DataFrame], DataFrame],
    store: str,
    checkpoint: str,
    rejects: Callable[[DataFrame], DataFrame] | None = None,
    rejects_path: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts a stream that keeps ``compute`` of each key current (see module docstring).

    ``source`` is a streaming DataFrame; ``compute`` maps all stored rows of
    some keys to their result rows (which must carry the key columns).  With
    ``available_now`` the stream processes what has arrived and stops;
    otherwise it runs every ``processing_time``.
    """
    root = store.rstrip("/")
    keys = list(keys)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.sortWithinPartitions(*keys).write.mode("overwrite").parquet(f"{root}/rows/batch={batch_id}")
        if rejects is not None and rejects_path:
            rejects(batch).write.mode("overwrite").parquet(f"{rejects_path.rstrip('/')}/batch={batch_id}")
        touched = spark.read.parquet(f"{root}/rows/batch={batch_id}").select(*keys).distinct()
        stored = spark.read.parquet(f"{root}/rows").where(F.col("batch") <= batch_id).drop("batch")
        # the stream's own session: its shuffles get more tasks as the store grows, so that a task's memory does not
        tasks = -(-stored.count() // ROWS_PER_TASK)
        if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
            spark.conf.set("spark.sql.shuffle.partitions", tasks)
        result = compute(stored.join(touched, keys, "left_semi"))
        result.write.mode("overwrite").parquet(f"{root}/revisions/batch={batch_id}")
        touched.write.mode("overwrite").parquet(f"{root}/touched/batch={batch_id}")

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_result(spark: SparkSession, store: str, keys: Sequence[str]) -> DataFrame:
    """For each key, the rows of the latest revision that touched it.

    The more rows the revisions hold, the more tasks share them.
    """
    root = store.rstrip("/")
    latest = spark.read.parquet(f"{root}/touched").groupBy(*keys).agg(F.max("batch").alias("batch"))
    revisions = spark.read.parquet(f"{root}/revisions")
    tasks = -(-revisions.count() // ROWS_PER_TASK)
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        # the join deals the revisions out like this side
        latest = latest.repartition(tasks, *keys, "batch")
    return revisions.join(latest, [*keys, "batch"], "left_semi").drop("batch")


def file_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving in ``folder``, oldest first, ``files_per_batch`` per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
