"""Read Parquet folders as streams and commit their micro-batches to a store.

On restart, Spark replays the batch that its checkpoint does not mark as committed. Each commit
records the batch ID along with the table changes, so every batch is applied exactly once.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from talentlens import files
from talentlens.schemas import Table
from talentlens.scratch import staged
from talentlens.session import is_local
from talentlens.warehouse.changes import replace_rows
from talentlens.warehouse.layout import export_path
from talentlens.warehouse.store import Snapshot, Store, Transaction

DEFAULT_BATCHES = 3

# Limits the work replayed on restart and the number of duplicates of a row that one task receives.
MAX_FILES_PER_BATCH = 1000

_MIN_ROWS_PER_TASK = 1000
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# On a cluster, streaming state outgrows Spark's default on-heap state store.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Tracking the state row count metric costs an extra RocksDB lookup on every write.
_TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

Sink = Callable[[Transaction, DataFrame], None]


def read_feed(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Stream existing and new Parquet files from a folder, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def _get_or_create_folder(
    store: Store, name: str, initialize: Callable[[str], None] | None = None
) -> str:
    """Return a folder path under the store that is stable across runs until the store is reset."""
    with store.transaction() as txn:
        if name not in txn.notes:
            txn.notes[name] = f"{store.root}/_{name}-{uuid.uuid4().hex}"
            if initialize:
                initialize(txn.notes[name])
    return txn.notes[name]


def _write_in_batches(backlog: DataFrame, folder: str, batches: int) -> None:
    rows_per_batch = math.ceil(backlog.count() / batches)
    parallelism = backlog.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(max(rows_per_batch // _MIN_ROWS_PER_TASK, 1), parallelism)
    backlog.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / num_tasks)
    ).parquet(folder)


def _read_in_batches(
    spark: SparkSession, feed: str, table: Table, batches: int
) -> DataFrame:
    files_per_batch = math.ceil(
        len(spark.read.schema(table.ddl).parquet(feed).inputFiles()) / batches
    )
    return read_feed(
        spark, feed, table, min(max(files_per_batch, 1), MAX_FILES_PER_BATCH)
    )


def read_backlog_feed(
    store: Store, data_dir: str, table: Table, batches: int
) -> DataFrame:
    """Stream a table from ``data_dir`` in roughly ``batches`` batches, or more if it is very large.

    A table stored as a folder is read in place, so later runs pick up new files. A single file
    can't be a streaming source, so it is split once into a folder under the store.
    """
    spark = store.spark
    path = export_path(data_dir, table)

    def split_file(folder: str) -> None:
        _write_in_batches(spark.read.schema(table.ddl).parquet(path), folder, batches)

    is_file = files.is_file(spark, path)
    feed = (
        _get_or_create_folder(store, f"feeds/{table.name}", split_file)
        if is_file
        else path
    )
    return _read_in_batches(spark, feed, table, batches)


def read_committed_feed(
    store: Store,
    name: str,
    output_tables: Sequence[Table],
    source: Snapshot,
    table: Table,
    batches: int,
) -> DataFrame:
    """Stream a warehouse table for the query ``name``. Later runs read only newly appended rows.

    A stream can't retract rows. If previously streamed rows have been rewritten, for example by a
    purge, the query restarts from a new checkpoint and its ``output_tables`` are truncated.
    """
    spark, feed_key = store.spark, f"feeds/{name}"
    paths = {
        path.removeprefix(source.store.root): [path]
        for path in source.paths.get(table.name, [])
    }
    with store.transaction() as txn:
        previous_paths = txn.notes.get(f"{feed_key}/paths")
        if previous_paths is None or not paths.keys() >= set(previous_paths):
            for stale_key in (feed_key, f"streams/{name}", f"streams/{name}/batch"):
                txn.notes.pop(stale_key, None)
            txn.paths.update({output_table.name: [] for output_table in output_tables})
        txn.notes[f"{feed_key}/paths"] = list(paths)

    feed = _get_or_create_folder(store, feed_key)
    for relative_path, source_paths in (paths or {"nothing": []}).items():
        target_dir = f"{feed}/{hashlib.sha256(relative_path.encode()).hexdigest()}"
        if not files.exists(spark, target_dir):
            staging_dir = f"{feed}-draft-{uuid.uuid4().hex}"
            _write_in_batches(source.scan(table, source_paths), staging_dir, batches)
            files.rename(spark, staging_dir, target_dir)
    return _read_in_batches(spark, f"{feed}/*", table, batches)


def write_stream_to_store(
    updates: DataFrame, store: Store, name: str, sink: Sink, cache: bool = True
) -> DataStreamWriter:
    """Build a query that commits each batch of new or updated rows through ``sink``.

    The checkpoint is kept in the store, alongside the output tables. Call ``start`` on the result
    to consume a live feed, or pass it to ``process_available_data``. Disable ``cache`` only if the
    stream is stateless and the sink reads each batch once. On a cluster, state is stored in RocksDB
    unless the session configures another provider. RocksDB row count tracking is disabled unless
    the session enables it.
    """
    last_batch_key = f"streams/{name}/batch"
    spark = updates.sparkSession
    if not is_local(spark) and spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    if spark.conf.get(_TRACK_STATE_ROWS_KEY, None) is None:
        spark.conf.set(_TRACK_STATE_ROWS_KEY, "false")

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate every batch, even one that is then skipped, so that Spark's state store advances.
        has_rows = (batch_df.persist() if cache else batch_df).count() > 0
        try:
            # Sinks already merge by key, so checking keys again would add latency to every batch.
            with store.transaction(check_keys=False) as txn:
                if has_rows and batch_id > txn.notes.get(last_batch_key, -1):
                    sink(txn, batch_df)
                    txn.notes[last_batch_key] = batch_id
        finally:
            batch_df.unpersist()

    writer = updates.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option(
        "checkpointLocation", _get_or_create_folder(store, f"streams/{name}")
    )


def make_upsert_sink(table: Table) -> Sink:
    """Create a sink that upserts updated running aggregates into ``table``."""

    def sink(txn: Transaction, updates: DataFrame) -> None:
        parallelism = updates.sparkSession.sparkContext.defaultParallelism
        # Stage the batch because the upsert references it twice in one plan. The second reference
        # would miss the cache, and load, update and commit every partition's state again.
        with staged(updates.coalesce(parallelism)) as staged_df:
            replace_rows(txn, table, staged_df)

    return sink


def process_available_data(spark: SparkSession, query: DataStreamWriter) -> None:
    """Process all currently available data in micro-batches, then stop."""
    # Spark never coalesces state partitions, and the default count is too high for a single machine.
    override_partitions = (
        is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    )
    if override_partitions:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    try:
        active_query = query.trigger(availableNow=True).start()
    finally:
        if override_partitions:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
    active_query.awaitTermination()
