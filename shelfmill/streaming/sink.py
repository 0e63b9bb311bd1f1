"""Exactly-once streaming sink for a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfmill.sources.filesystem import FileSystem
from shelfmill.sources.scratch import scratch_scope
from shelfmill.sources.store import Transaction, Store

# State is unbounded, so keep it on disk with RocksDB. Values already set on the session take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def commit_batches(
    stream_df: DataFrame,
    store: Store,
    write_fn: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits the changes made by ``write_fn`` in one transaction per micro-batch.

    Each commit records the batch ID, so replaying a batch after a restart is idempotent. The checkpoint is
    written inside the store to keep the two together. ``every`` is a trigger interval such as ``"5 minutes"``;
    if it is omitted, the query processes the available data and stops.
    """
    checkpoint_path = f"{store.path}/checkpoint"
    if store.snapshot().batch >= 0 and not FileSystem(
        store.spark, checkpoint_path
    ).exists(checkpoint_path):
        raise FileNotFoundError(
            f"without {checkpoint_path}, there is no telling which files the store has taken in"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn = store.begin()
        if batch_id <= txn.batch:
            # A replayed batch must still be evaluated so that Spark commits its streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            write_fn(txn, batch_df)
        txn.batch = batch_id
        txn.commit()

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    conf = stream_df.sparkSession.conf
    missing_keys = [key for key in _STATE_STORE_DEFAULTS if conf.get(key, None) is None]
    try:
        for key in missing_keys:
            conf.set(key, _STATE_STORE_DEFAULTS[key])
        return writer.start(checkpointLocation=checkpoint_path)
    finally:
        for key in missing_keys:
            conf.unset(key)
