"""Start streaming queries that write to a folder with exactly-once semantics across restarts.

A job's folder holds its output in ``table`` and its progress and state in ``checkpoint``. Starting
the job again on the same folder resumes it. ``every`` is a trigger interval such as ``"1 minute"``;
without it the job processes all available input and then stops.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetgauge.sources.files import exists
from fleetgauge.sources.keyed_table import KeyedTable


class RunningJob(NamedTuple):
    """A started streaming ``query`` and a function that reads its current ``result``."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait until the query stops and return its result."""
        self.query.awaitTermination()
        return self.result()


def start_upserting(
    changes: DataFrame,
    folder: str,
    keys: Sequence[str],
    day: Column | None = None,
    every: str | None = None,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> RunningJob:
    """Upsert the changed rows of an aggregation into a `KeyedTable`.

    ``transform_batch`` is applied to each batch of changed rows before the upsert.
    """
    spark = changes.sparkSession
    table = KeyedTable(spark, f"{folder}/table", keys, day)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.upsert(transform_batch(batch), "stream", batch_id):
            # This batch was committed before a crash, but must still run to update the state store.
            batch.write.format("noop").mode("append").save()

    def read_result() -> DataFrame:
        if table.version() == 0:
            return transform_batch(spark.createDataFrame([], changes.schema))
        return table.read()

    writer = changes.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return RunningJob(_start_query(writer, folder, every), read_result)


def start_accumulating(
    df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    folder: str,
    keys: Sequence[str],
    day: Column | None = None,
    every: str | None = None,
) -> RunningJob:
    """Apply ``aggregate_batch`` to each batch of ``df`` and add the totals to a `KeyedTable`."""
    spark = df.sparkSession
    table = KeyedTable(spark, f"{folder}/table", keys, day)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(aggregate_batch(batch), "stream", batch_id)

    def read_result() -> DataFrame:
        return (
            table.read()
            if table.version()
            else aggregate_batch(spark.createDataFrame([], df.schema))
        )

    return RunningJob(
        _start_query(df.writeStream.foreachBatch(add_batch), folder, every), read_result
    )


def start_appending(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    every: str | None = None,
) -> RunningJob:
    """Append the rows of a stream to a Parquet table."""
    table_path = f"{folder}/table"
    writer = (
        df.writeStream.format("parquet")
        .option("path", table_path)
        .partitionBy(*partition_by)
    )
    reader = df.sparkSession.read.schema(df.schema)
    return RunningJob(
        _start_query(writer, folder, every), lambda: reader.parquet(table_path)
    )


def with_pending_rows(
    job: RunningJob, folder: str, extract_pending: Callable[[DataFrame], DataFrame]
) -> RunningJob:
    """Union a job's result with the rows still pending in its state (see `read_state_store`).

    Table and state are consistent between batches, so read the result while the job is stopped or idle.
    """

    def read_result() -> DataFrame:
        committed = job.result()
        if not exists(committed.sparkSession, f"{folder}/checkpoint/state"):
            return committed
        return committed.unionByName(
            extract_pending(read_state_store(committed.sparkSession, folder))
        )

    return RunningJob(job.query, read_result)


def read_state_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read the state ``key`` and ``value`` of a job's last stateful operator at its latest batch."""
    state = spark.read.format("statestore").load(f"{folder}/checkpoint")
    # This source fails when Spark prunes its nested columns; the inline generator prevents pruning.
    return state.select(inline(array(struct("key", "value"))))


def _start_query(
    writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()
