"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadsight.session import checkpoint_root
from roadsight.sources.store import TableStore

_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                 f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true"}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Let streams that start here keep their keyed state on disk; afterwards the session is as before.

    Spark's default store holds the state in memory and copies it for every batch,
    which a state that grows with the lines can't afford.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                files_per_batch: int = 1, **options) -> DataFrame:
    """Stream the files of a landing folder, oldest first, ``files_per_batch`` per batch."""
    return (spark.readStream.schema(schema).format(fmt)
            .option("maxFilesPerTrigger", files_per_batch).option("latestFirst", "false")
            .options(**options).load(folder))


def progress_folder(spark: SparkSession, store: TableStore, table: str, landing_folder: str = "") -> str:
    """Where a stream keeps its progress: the same after every restart, one for each table and landing folder."""
    return f"{checkpoint_root(spark)}/streams/{table}-{crc32(f'{store.root} {landing_folder}'.encode()):08x}"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """A stream of lines without those that came before.

    Lines equal in every column, their source file included, count once however they
    are spread over batches.  Spark keeps the lines seen as keyed state beside the
    stream's progress, so no batch reads earlier ones again.
    """
    return lines.dropDuplicates()


def stage_new_lines(store: TableStore, table: str, batch: DataFrame, number: int) -> tuple[str, dict] | None:
    """Stage the lines of a batch of :func:`distinct_lines`; None if the table has taken them in already.

    Returns their folder and what the caller's commit has to record: the last batch
    of each stream, so that a replayed batch adds nothing, and the folders of its
    lines.  These are read only by other streams into the same table, for instance
    one that has lost its progress, and only for the source files that they bring.
    """
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    streams = (store.latest(table) or {}).get("streams", {})
    own = streams.get(stream, {"batch": -1, "lines": []})
    if number <= own["batch"]:
        return None
    others = [path for name, other in streams.items() if name != stream for path in other["lines"]]
    if others:
        files = batch.select("source_file").distinct()
        batch = batch.subtract(store.read_paths(others, batch.schema).join(files, "source_file", "left_semi").select(batch.columns))
    path = store.stage(table, batch)
    if store.read_paths([path], batch.schema).isEmpty():
        store.discard(path)
        return None
    return path, {"streams": streams | {stream: {"batch": number, "lines": [*own["lines"], path]}}}


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
