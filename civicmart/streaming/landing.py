"""Ingest a stream of fetched responses into the raw tables with exactly-once semantics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from civicmart.ingest.landing import land_responses
from civicmart.sources.lake import Lake
from civicmart.streaming.runner import start_stream


def start_landing(
    lake: Lake, responses: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Append a stream of responses to the raw tables, quarantining those that cannot be loaded.

    Each micro-batch gets a load ID built from the query ID and batch ID, so a batch replayed after
    a restart only appends to the tables it has not yet written.
    """

    def land_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        land_responses(lake, batch_df, load=f"{query_id}-{batch_id}")

    return start_stream(responses, land_batch, lake.root / "progress/landing", every)
