"""Start streaming queries with the configuration shared by all jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Use the RocksDB state store with changelog checkpointing unless the session overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame, process_batch, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start an update-mode query that calls ``process_batch(df, batch_id)`` per micro-batch."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger)
    )

    # A query copies the session config at startup, so the config can be restored right after.
    conf = stream_df.sparkSession.conf
    missing_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in missing_keys:
            conf.set(key, STATE_SETTINGS[key])
        return writer.start(checkpointLocation=f"{output_dir}/checkpoint")
    finally:
        for key in missing_keys:
            conf.unset(key)


def with_optional_watermark(quotes: DataFrame, delay: str | None) -> DataFrame:
    """Add a watermark if ``delay`` (e.g. ``"7 days"``) is set, to evict state and drop late quotes.

    Without a watermark, no quote is dropped as late, and state holds one small row per output row.
    """
    return quotes.withWatermark("fetched_at", delay) if delay else quotes
