"""Start streaming queries that process their micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from firmbook.sources.scratch import materialize, reopen, scratch_path, scratch_scope
from firmbook.sources.store import TableStore

BatchHandler = Callable[[DataFrame, int], None]


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str | None,
    handler: BatchHandler,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``handler``, which must be idempotent on replay.

    With an ``interval`` such as "1 minute" the stream keeps running; without one it processes the
    available input and stops. A stream without a ``name`` keeps no checkpoint across restarts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operators run only once, however often it is read.
        with scratch_scope(store.spark):
            handler(reopen(materialize(batch_df), store.spark), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = (
        store.checkpoint_location(name)
        if name
        else scratch_path(store.spark, "progress")
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
