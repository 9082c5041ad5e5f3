"""Streaming ingest into tables that are updated in place.

Edits arrive as new Parquet files in a source folder. A Structured Streaming
query hands them over in batches, and each batch updates the tables that depend
on it. A batch may be handed over again after a stop, so updates must come out
the same when repeated; those of :mod:`premises.sources.tables` do. A query
knows a file by its path only, so what it keeps is resumed only while the files
it has read stand unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from premises.sources.files import list_dirs

# Files taken per micro-batch.
MAX_FILES_PER_TRIGGER = 64
# The file source skips files much older than the newest one; edits may come
# in files of any age.
MAX_FILE_AGE = "36500d"
# What a state was made from: files streamed, and files of tables the rows were compared with.
FILES_READ = "state int, streamed boolean, path string, length long, modificationTime timestamp"


def run_lasting(
    spark: SparkSession, base: str, source_path: str, stream: Callable[[str], None], compared_path: str | None = None
) -> str:
    """Bring the state under ``base`` up to date with the source; returns its folder.

    ``stream`` gets a folder for its tables and checkpoint and processes what is
    new. If a file changes meanwhile, it runs again.
    """
    folder = None
    while (current := _state_folder(spark, base, source_path, compared_path)) != folder:
        folder = current
        stream(folder)
    return folder


def _state_folder(spark: SparkSession, base: str, source_path: str, compared_path: str | None) -> str:
    """The folder of the newest state, or of a new one if that one is outdated.

    Files added to the source since are noted and the state resumed. It is
    outdated once a file it has read was replaced (another size or time of
    change) or removed, or once the compared table changed in any way.
    """
    present = _files(spark, source_path, True)
    if compared_path is not None:
        present |= _files(spark, compared_path, False)
    held = list_dirs(spark, base)
    notes = spark.read.schema(FILES_READ).parquet(f"{base}/files_read").collect() if "files_read" in held else []
    # A state without notes may stem from any files.
    state = max((r["state"] for r in notes), default=int("checkpoint" in held))
    noted = {tuple(r)[1:] for r in notes if r["state"] == state}
    if noted and (noted - present or any(not streamed for streamed, *_ in present - noted)):
        state, noted = state + 1, set()
    if present - noted:
        rows = [(state, *f) for f in sorted(present - noted)]
        spark.createDataFrame(rows, FILES_READ).coalesce(1).write.mode("append").parquet(f"{base}/files_read")
    return f"{base}/{state}" if state else base


def _files(spark: SparkSession, path: str, streamed: bool) -> set[tuple]:
    """Path, size and time of change of the files at a path, whose contents are not read."""
    found = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    return {(streamed, *r) for r in found.collect()}


def run_batches(
    spark: SparkSession,
    source_path: str,
    schema: T.StructType,
    update: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    timeout_s: float | None = None,
) -> None:
    """Hand everything new in ``source_path`` to ``update``, batch by numbered batch, and stop."""
    folder, name_filter = _stream_source(spark, source_path)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER).option("maxFileAge", MAX_FILE_AGE)
    if name_filter is not None:
        reader = reader.option("pathGlobFilter", name_filter)
    stream = reader.parquet(folder)
    query = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"the stream of {source_path} did not finish")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _stream_source(spark: SparkSession, source_path: str) -> tuple[str, str | None]:
    """A file source streams a folder. A single table file is streamed as its
    folder filtered to the file's name, so files added beside it later with
    other names are not picked up."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return source_path, None
    return path.getParent().toString(), path.getName()


def source_schema(spark: SparkSession, source_path: str) -> T.StructType:
    """Schema of the Parquet files already in the source folder."""
    return spark.read.parquet(source_path).schema
