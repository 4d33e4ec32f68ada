"""Incremental loading of newly landed cluster-trace shards.

A file stream over the landing folder picks up each finished shard
(``<table>-NNNNNNNNNNNN.json.gz``) once; ``.part`` downloads are skipped by the
glob filter until they are renamed to their finished name. Progress lives in
the checkpoint, so a stopped, restarted or rerun job loads nothing twice. The
stream carries file names only; each micro-batch reads its files once, numbers
their lines and writes its flat rows to its own folder under the output table (``batch=<id>``, overwritten when a failed batch
is re-run), so the table holds each (shard_file, line_no) exactly once.

Shards must land by an atomic rename (as downloads to ``.part`` do), and
``maxFileAge`` is raised so a late shard with an old modification time is
still read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.sources import shards

MAX_FILE_AGE = "36500d"
#: Shards that one micro-batch reads, unless a job says otherwise.
FILES_PER_BATCH = 200


def shard_stream(spark: SparkSession, landing: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of raw shard records with their file's name."""
    raw = _stream_of(spark, table, max_files_per_trigger).schema(shards.RAW_SCHEMA[table]).option("mode", "FAILFAST").json(landing)
    return raw.select("*", F.col("_metadata.file_name").alias("shard_file"))


def landed_shards(spark: SparkSession, landing: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the paths of finished shards; their contents aren't read."""
    files = _stream_of(spark, table, max_files_per_trigger or FILES_PER_BATCH).schema(
        "path string, modificationTime timestamp, length bigint, content binary").format("binaryFile").load(landing)
    return files.select("path")


def _stream_of(spark: SparkSession, table: str, max_files_per_trigger: int | None):
    reader = (spark.readStream.option("pathGlobFilter", f"{table}-*.json.gz").option("maxFileAge", MAX_FILE_AGE))
    return reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader


def read_landed(batch: DataFrame, table: str) -> DataFrame:
    """Typed records of the shards in a micro-batch of ``landed_shards``, with file and line number."""
    finished = batch.where(shards.is_finished(F.element_at(F.split("path", "/"), -1), table))
    paths = [r["path"] for r in finished.orderBy("path").collect()]  # names only, no more than a batch may have
    return shards.read_shards(batch.sparkSession, paths, table)


def ingest_shards(spark: SparkSession, landing: str, table: str, out_path: str,
                  checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every finished shard not loaded before into the flat table at
    ``out_path`` and return the whole table."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        flat = shards.flatten(read_landed(batch, table), table, keep=["shard_file", "line_no"])
        flat.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    query = (landed_shards(spark, landing, table, max_files_per_trigger).writeStream
             .foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_ingested(spark, out_path, table)


def read_ingested(spark: SparkSession, out_path: str, table: str) -> DataFrame:
    """The whole flat table; empty while nothing has landed."""
    empty = shards.flatten(shards.read_shards(spark, [], table), table, keep=["shard_file", "line_no"])
    try:
        return spark.read.schema(empty.schema).parquet(out_path).select(empty.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty
