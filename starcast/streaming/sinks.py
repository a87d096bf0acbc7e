"""Idempotent streaming sinks: replaying a micro-batch after a restart never duplicates rows.

Each sink stores its checkpoint in its output folder. With an ``interval`` such as ``"1 minute"``, a
query runs until it is stopped; without one, it processes all available input and terminates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starcast.sources.filesystem import Location
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.outputs import publish
from starcast.sources.scratch import new_scratch_path, scratch_scope


def upsert_updates(
    aggregates: DataFrame,
    table: KeyedTable,
    interval: str | None = None,
    after_upsert: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Upsert the aggregate rows updated by each micro-batch, then call ``after_upsert`` if set."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df)
        if after_upsert:
            with scratch_scope(table.spark):
                after_upsert()

    writer = aggregates.writeStream.outputMode("update")
    return _start_query(writer.foreachBatch(upsert_batch), table.path, interval)


def add_to_totals(
    stream: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Add each micro-batch's sums to a small totals table that tracks the last applied batch ID."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_batch():
            # Consume the replayed batch anyway so upstream stateful operators commit their state.
            batch_df.write.format("noop").mode("append").save()
            return
        sums = aggregate_fn(batch_df)
        if table.exists():
            sum_exprs = (
                F.sum(name).alias(name) for name in sums.drop(*table.keys).columns
            )
            sums = sums.unionByName(table.read()).groupBy(table.keys).agg(*sum_exprs)
        table.replace(sums, batch_id)

    return _start_query(
        stream.writeStream.foreachBatch(merge_batch), table.path, interval
    )


def append_batch_results(
    stream: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply ``transform_fn`` to each micro-batch and write the result to partition ``batch=N``."""
    spark = stream.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        folder = Location(spark, f"{output}/batch={batch_id}")
        if (folder / "_SUCCESS").exists():
            return
        with scratch_scope(spark):
            # Reread the batch in the main session to get size statistics and adaptive execution.
            staging_path = new_scratch_path(spark, "batch")
            batch_df.write.parquet(staging_path)
            results = transform_fn(
                spark.read.schema(batch_df.schema).parquet(staging_path)
            )
            publish(spark, str(folder), results.write.parquet)

    return _start_query(stream.writeStream.foreachBatch(write_batch), output, interval)


def append_rows(
    stream: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet folder."""
    return _start_query(
        stream.writeStream.format("parquet").option("path", output), output, interval
    )


def read_batch_results(spark: SparkSession, output: str) -> DataFrame:
    """Read all results written by ``append_batch_results``."""
    return spark.read.parquet(str(output)).drop("batch")


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=5)
            ]
    finally:
        for query in queries:
            query.stop()


def _start_query(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
