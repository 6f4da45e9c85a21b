"""Helpers for starting Parquet file streams and replaying stored rows through them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from zonecast.operators.ordering import batch_number
from zonecast.session import write_partitioned
from zonecast.sources.files import Folder


class ParquetStreamSource:
    """A streaming source that reads Parquet files from a folder with an explicit schema."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder.create()
        self.schema = schema

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all existing and future files in the folder."""
        reader = self.folder.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.folder.path)

    def stage(
        self, df: DataFrame, arrival_order: Column, num_batches: int
    ) -> list[Callable[[], None]]:
        """Write ``df`` to a staging folder hidden from the stream, batched by ascending ``arrival_order``.

        Return one callback per batch, which publishes all of that batch's files at once.
        """
        staging_id = uuid.uuid4().hex
        staging_folder = self.folder.child(f"_{staging_id}")
        write_partitioned(
            df.withColumn("batch", batch_number(df, arrival_order, num_batches)),
            "batch",
            staging_folder.path,
        )
        return [
            partial(
                staging_folder.child(f"batch={index}").create().move_to,
                self.folder.child(f"{staging_id}-{index}"),
            )
            for index in range(num_batches)
        ]


def start_stream(
    stream_df: DataFrame,
    checkpoint_folder: Folder,
    batch_handler: Callable[[DataFrame, str], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler`` with a name that is stable across replays.

    Tables skip batch names they have already committed, which turns Spark's at-least-once delivery into
    exactly-once results. Without an ``interval``, the query processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"stream-{query_id}-{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_folder.path
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()


def replay(
    start_query: Callable[[], StreamingQuery],
    *staged_sources: Sequence[Callable[[], None]],
) -> None:
    """Publish the next staged batch from every source, run the query to completion, and repeat.

    The query restarts from its checkpoint each time, as it would in a scheduled job.
    """
    for publish_callbacks in zip(*staged_sources, strict=True):
        for publish_batch in publish_callbacks:
            publish_batch()
        start_query().awaitTermination()
