"""Live tables: a streaming result republished under a name after every trigger.

Two ways to publish a complete-mode result:

* ``publish_memory`` keeps it in Spark's memory sink, registered as a view.
  The table lives in the driver and starts empty after a restart, so use it
  for small results that need no history.
* ``publish_snapshots`` writes each trigger's result to its own parquet
  folder ``<path>/batch=<id>`` through ``foreachBatch`` and points the view at
  the newest one.  A retried trigger overwrites its own folder, so a retry is
  harmless, the history of snapshots stays readable, and a restarted job
  shows its last result at once.  The jobs use it for every live table.

Appended records go to ``append_to_files``: Spark's file sink, whose commit
log makes every record land exactly once across restarts.

Every query takes a checkpoint folder.  Restarting with the same folder
resumes from the last committed trigger: no file is lost or read twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Running aggregates over a handful of keys (labels, models, totals) need no
# more state partitions than this: each trigger merges one partial row per
# key and map task, and each partition more takes time to commit.
SMALL_STATE_PARTITIONS = 1

FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def stream_settings(
    spark: SparkSession,
    state_partitions: int | None = None,
    rocksdb: bool = False,
    more: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Session settings a streaming query captures when it starts, restored afterwards.

    The number of state partitions of a stateful query is fixed by its first
    start and kept in its checkpoint; a restart reuses it whatever the session
    says.  ``rocksdb`` keeps the state in RocksDB off the JVM heap, for state
    that grows with the data.  ``more`` holds other settings by their names.
    """
    saved: dict[str, str | None] = {}

    def put(key: str, value: str) -> None:
        saved[key] = spark.conf.get(key, None)
        spark.conf.set(key, value)

    if state_partitions:
        put("spark.sql.shuffle.partitions", str(int(state_partitions)))
    if rocksdb:
        put("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    for key, value in (more or {}).items():
        put(key, value)
    try:
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` drains what is available and stops; otherwise a processing-time interval."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _start(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: str | None) -> StreamingQuery:
    """Start ``writer`` with its progress kept in ``checkpoint``.

    On mounted disks, Spark's usual way of renaming a checkpoint file starts
    several processes to look for links, which takes longer than writing it.
    Its other way renames just as safely there.  Other file systems, and a
    session that chose a way itself, keep theirs.  The query opens its sources,
    which keep files of their own, only after it has started, so the setting
    stays until then.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint)
    mounted = path.getFileSystem(spark._jsc.hadoopConfiguration()).getScheme() == "file"
    plain = {FILE_MANAGER: PLAIN_FILE_MANAGER} if mounted and spark.conf.get(FILE_MANAGER, None) is None else {}
    with stream_settings(spark, more=plain):
        query = _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()
        while plain and query and query.isActive and query.status["message"].startswith("Initializing"):
            time.sleep(0.01)
    return query


@dataclass
class LiveTable:
    """A running or finished streaming query and the name its result is published under."""

    name: str
    query: StreamingQuery
    path: str | None = None
    continuous: bool = False
    finish: Callable[[DataFrame], DataFrame] | None = None
    schema: StructType | None = None
    whole: str | None = None

    def drain(self, timeout: float = 900.0) -> LiveTable:
        """Wait until the query has read everything available; ``timeout`` seconds without a finished trigger are an error.

        An available-now query stops by itself once drained; a query with a
        processing-time trigger keeps running, ready for new files.
        """
        if self.continuous:
            self.query.processAllAvailable()
            return self
        drain(self.query, timeout)
        return self

    def stop(self) -> LiveTable:
        self.query.stop()
        return self

    def current(self, spark: SparkSession) -> DataFrame:
        """The result as of the last completed trigger, also (re)registered as the view ``name``.

        Empty while nothing has been read.  A snapshot table survives a restart: a job resumed without new input
        still shows its last result.  A memory table is empty after a restart
        until a trigger with new input has run.
        """
        if self.path is None:
            return spark.table(self.name)
        newest = newest_snapshot(spark, self.path)
        if newest is None:
            table = spark.createDataFrame([], self.schema)
        elif self.whole is not None:
            _view_of_parts(spark, self.name, self.path, self.whole)
            return spark.table(self.name)
        else:
            table = spark.read.parquet(f"{self.path}/batch={newest}")
        if self.finish is not None:
            table = self.finish(table)
        table.createOrReplaceTempView(self.name)
        return table

    def snapshots(self, spark: SparkSession) -> DataFrame:
        """Every trigger's stored result, with its trigger number in column ``batch``."""
        if self.path is None:
            raise ValueError("memory tables keep no history; publish with publish_snapshots")
        if newest_snapshot(spark, self.path) is None:
            return spark.createDataFrame([], self.schema).withColumn("batch", F.lit(None).cast("int"))
        return spark.read.parquet(self.path)


def publish_memory(
    df: DataFrame,
    name: str,
    checkpoint: str,
    mode: str = "complete",
    trigger: str | None = None,
    state_partitions: int | None = SMALL_STATE_PARTITIONS,
) -> LiveTable:
    """Publish a streaming result in the memory sink as the view ``name``.

    Meant for results with few keys, hence the small default state width.
    """
    writer = (
        df.writeStream.format("memory")
        .queryName(name)
        .outputMode(mode)
    )
    with stream_settings(df.sparkSession, state_partitions):
        query = _start(df.sparkSession, writer, checkpoint, trigger)
    return LiveTable(name, query, continuous=trigger is not None)


def publish_snapshots(
    df: DataFrame,
    name: str,
    checkpoint: str,
    path: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    mode: str = "complete",
    trigger: str | None = None,
    state_partitions: int | None = None,
    rocksdb: bool = False,
) -> LiveTable:
    """Write each trigger's result (after ``finish``, a batch transform) to ``path/batch=<id>``.

    ``finish`` runs on the trigger's whole result as a batch DataFrame, so it
    may use what streams reject, such as windows and ``limit``.  The view
    ``name`` in the session that started the query points at the newest
    snapshot.  ``state_partitions`` and ``rocksdb`` apply when the query
    first starts (see ``stream_settings``).
    """
    spark = df.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish is not None else batch
        target = f"{path}/batch={batch_id}"
        out.write.mode("overwrite").parquet(target)
        # With its schema given, the snapshot is not read just to learn it.
        spark.read.schema(out.schema).parquet(target).createOrReplaceTempView(name)

    writer = (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(write_batch)
    )
    with stream_settings(spark, state_partitions, rocksdb):
        query = _start(spark, writer, checkpoint, trigger)
    return LiveTable(name, query, path, continuous=trigger is not None, schema=df.schema)


def publish_console(
    df: DataFrame, checkpoint: str, mode: str = "complete", rows: int = 20, trigger: str | None = None
) -> StreamingQuery:
    """Print each trigger's result (up to ``rows`` rows) on the driver's console."""
    writer = (
        df.writeStream.format("console")
        .outputMode(mode)
        .option("numRows", int(rows))
        .option("truncate", "false")
    )
    with stream_settings(df.sparkSession, SMALL_STATE_PARTITIONS):
        return _start(df.sparkSession, writer, checkpoint, trigger)


def publish_top_k(
    df: DataFrame,
    name: str,
    checkpoint: str,
    path: str,
    k: int,
    finish: Callable[[DataFrame], DataFrame],
    key: str = "word",
    count: str = "n",
    trigger: str | None = None,
    state_partitions: int | None = None,
    rocksdb: bool = False,
) -> LiveTable:
    """Keep the ``k`` largest running counts of a stream, merging only what changed.

    ``df`` is a running count per ``key`` (counts only grow).  In update mode
    each trigger hands over the keys whose counts changed, with their new
    totals.  A key outside the previous top ``k`` whose count did not change
    still ranks below all of them, so the new top ``k`` is the top ``k`` of
    the previous one with the changed keys put in: exact, and costing the
    number of changed keys plus ``k`` per trigger instead of the whole
    vocabulary.  Each trigger's top ``k`` is stored as ``path/batch=<id>``
    (overwritten on retry, read back on restart); ``finish`` turns it into
    the published table, registered as the view ``name``.
    """
    spark = df.sparkSession
    order = [F.col(count).desc(), F.col(key).asc()]

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(key, count)
        earlier = newest_snapshot(spark, path, before=batch_id)
        if earlier is not None:
            previous = spark.read.parquet(f"{path}/batch={earlier}").select(key, count)
            changed = previous.unionByName(changed).groupBy(key).agg(F.max(count).alias(count))
        target = f"{path}/batch={batch_id}"
        changed.orderBy(*order).limit(int(k)).write.mode("overwrite").parquet(target)
        finish(spark.read.parquet(target)).createOrReplaceTempView(name)

    writer = (
        df.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(merge)
    )
    with stream_settings(spark, state_partitions, rocksdb):
        query = _start(spark, writer, checkpoint, trigger)
    return LiveTable(name, query, path, continuous=trigger is not None, finish=finish, schema=df.select(key, count).schema)


def publish_batches(
    df: DataFrame,
    merge: Callable[[DataFrame, int], DataFrame],
    name: str,
    checkpoint: str,
    path: str,
    finish: Callable[[DataFrame], DataFrame],
    schema: StructType | str,
    trigger: str | None = None,
) -> LiveTable:
    """Store what ``merge`` makes of each trigger's new rows and its number as ``path/batch=<id>``.

    ``merge`` may read the folders of earlier triggers.  A retried trigger
    overwrites its own folder.  ``finish`` turns the newest stored table,
    which has ``schema``, into the published one, the view ``name``.
    """
    spark = df.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/batch={batch_id}"
        merge(batch, batch_id).write.mode("overwrite").parquet(target)
        finish(spark.read.parquet(target)).createOrReplaceTempView(name)

    writer = df.writeStream.queryName(name).foreachBatch(write_batch)
    stored = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return LiveTable(name, _start(spark, writer, checkpoint, trigger), path, continuous=trigger is not None, finish=finish, schema=stored)


def _view_of_parts(spark: SparkSession, name: str, path: str, whole: str) -> None:
    """Make ``name`` the view ``whole`` of the files below ``path``.

    Spark keeps the text of such a view and looks for files whenever it is read.
    """
    files = "parquet.`" + path.replace("`", "``") + "`"
    quoted = "`" + name.replace("`", "``") + "`"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quoted} AS {whole.replace('PARTS', files)}")


def publish_parts(
    df: DataFrame,
    part: Callable[[DataFrame], DataFrame],
    name: str,
    checkpoint: str,
    path: str,
    whole: str,
    schema: str,
    trigger: str | None = None,
) -> LiveTable:
    """Store what ``part`` makes of each trigger's new rows, and put all parts together when the table is read.

    ``whole`` is the SQL of the published table, with ``schema``, over the
    table PARTS of everything stored so far.  A trigger thus costs its own rows
    only, however large the result has grown.  A part is a single file, so a
    reader sees all of it or nothing; a retried trigger overwrites its own.
    """
    spark = df.sparkSession
    named = False

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal named
        part(batch).coalesce(1).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        if not named:
            _view_of_parts(spark, name, path, whole)
            named = True

    writer = df.writeStream.queryName(name).foreachBatch(write_batch)
    with stream_settings(spark, SMALL_STATE_PARTITIONS):
        query = _start(spark, writer, checkpoint, trigger)
    return LiveTable(name, query, path, continuous=trigger is not None, schema=StructType.fromDDL(schema), whole=whole)


def append_to_files(
    df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", trigger: str | None = None
) -> StreamingQuery:
    """Append every record of a stream to files under ``path``, exactly once."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("path", path)
    )
    return _start(df.sparkSession, writer, checkpoint, trigger)


def drain(query: StreamingQuery, timeout: float = 900.0) -> StreamingQuery:
    """Wait for an available-now query to finish.

    A large backlog may take any time as long as its triggers go on:
    ``timeout`` seconds in which none finishes are an error.
    """
    done = None
    while not query.awaitTermination(timeout):
        last = query.lastProgress
        if last is None or last["batchId"] == done:
            query.stop()
            raise TimeoutError(f"stream {query.name or query.id} finished no trigger within {timeout} s")
        done = last["batchId"]
    error = query.exception()
    if error is not None:
        raise error
    return query


def newest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The trigger number of the newest complete snapshot under ``path``, if any.

    Looks from the newest folder back and stops at the first that is complete.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]
    ids = sorted((int(name.removeprefix("batch=")) for name in names if name.startswith("batch=")), reverse=True)
    for i in ids:
        if (before is None or i < before) and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/batch={i}/_SUCCESS")):
            return i
    return None
