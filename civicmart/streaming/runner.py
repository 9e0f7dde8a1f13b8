"""Start a streaming query with an idempotent ``foreachBatch`` handler."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from civicmart.sources.folders import Folder


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: Folder,
    trigger_interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, checkpointing to ``checkpoint_dir``.

    With ``trigger_interval`` the query runs until stopped; otherwise it processes the available data and
    exits. Spark replays an uncommitted batch after a restart, so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir.uri
    )
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval // timedelta(milliseconds=1)} milliseconds"
        )
    return writer.foreachBatch(process_batch).start()
