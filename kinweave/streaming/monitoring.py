"""Monitor daily data quality metrics for the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kinweave.operators.changes import daily_quality
from kinweave.sources.namespace import Namespace
from kinweave.streaming.feed import Feed

DAILY_QUALITY_TABLE = "daily_quality"


def track_daily_quality(feed: Feed, namespace: Namespace) -> StreamingQuery:
    """Start a query that maintains ``daily_quality``, counting each change once by event date, however late it arrives.

    The table has only one row per day, so every micro-batch writes the complete result.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        namespace.append(DAILY_QUALITY_TABLE, batch_id, batch_df)

    daily_metrics_df = daily_quality(feed.read_distinct(namespace.spark))
    return feed.start(
        daily_metrics_df,
        namespace,
        DAILY_QUALITY_TABLE,
        write_batch,
        output_mode="complete",
    )
