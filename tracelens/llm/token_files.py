"""Token ids of a corpus in flat binary files, and reading them back.

A corpus is a folder of shards. Shard ``<name>`` has three flat little-endian files:

* ``<name>.bin``: token ids, unsigned 16-bit or 32-bit, one document after another;
* ``<name>.idx``: signed 64-bit offsets, where each document begins, then the end;
* ``<name>.doc``: signed 64-bit document ids.

``manifest`` (Parquet) lists the shards in order with their number of tokens, type and
``base``, the number of tokens before them, from a prefix sum over the shards. Names are
new in every attempt of a task, and only attempts that end reach the manifest, so
files of a lost executor are never read. Shards follow ascending document ids.

Defined results: a null text is empty, and an empty text has its end id only; rows
without an id come first; repeated ids are neighbours; an empty table gives an empty
manifest.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.llm.token_ids import default_tokenizer_path, encoder
from tracelens.session import new_work_dir
from tracelens.tables import table_path

NO_ID = np.iinfo(np.int64).min
#: Words whose ids a worker keeps (about 250 MB). Documents arrive in the order of their ids, so words
#: repeat less than in a stored file, and little else is in memory here.
KEPT_WORDS = 1_200_000


def _qualified(spark: SparkSession, folder: str) -> str:
    """The folder with its file system's name. Without one it lies in the cluster's default file
    system, which a Python worker doesn't know."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(path).toUri().toString()


def _file_system(uri: str):
    """File system and path of a qualified folder."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), unquote(urlparse(uri).path)
    return fs.FileSystem.from_uri(uri)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encodes ``docs`` (doc_id, text) into ``folder`` and returns the manifest."""
    target = _qualified(docs.sparkSession, folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _file_system(target)
        system.create_dir(root, recursive=True)
        encode, name = encoder(tokenizer, KEPT_WORDS), uuid.uuid4().hex
        end = np.array([end_id], encode.dtype).tobytes()
        ids, sizes, low = [], [0], None
        with system.open_output_stream(f"{root}/{name}.bin") as out:
            for batch in batches:
                for text in batch["text"]:
                    packed = encode.packed(text) + end
                    out.write(packed)
                    sizes.append(len(packed) // encode.dtype.itemsize)
                ids.append(batch["doc_id"].fillna(NO_ID).to_numpy(np.int64))
        if not ids:
            return
        ids, offsets = np.concatenate(ids), np.cumsum(sizes, dtype=np.int64)
        for kind, values in (("idx", offsets), ("doc", ids)):
            with system.open_output_stream(f"{root}/{name}.{kind}") as out:
                out.write(values.tobytes())
        yield pd.DataFrame({"name": [name], "first_id": ids[0], "n_docs": len(ids),
                            "n_tokens": offsets[-1], "dtype": encode.dtype.name})

    # The hash parts the rows of one id that has many, and orders them.
    keys = ["doc_id", F.xxhash64("text")]
    shards = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("shard", F.spark_partition_id()))
    rows = shards.mapInPandas(_numbered(write), "shard int, name string, first_id long, n_docs long, n_tokens long, dtype string")
    rows.write.parquet(f"{folder}/shards")
    # One row per shard: a running sum over them is small at any scale.
    in_order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    listed = docs.sparkSession.read.parquet(f"{folder}/shards")
    listed.withColumn("base", F.coalesce(F.sum("n_tokens").over(in_order), F.lit(0))).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def _numbered(write):
    """``write`` with the number of the partition it was given in its result."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None:
            return
        shard = int(first["shard"].iloc[0]) if len(first) else 0
        for row in write(b for part in ([first], batches) for b in part if len(b)):
            yield row.assign(shard=shard)[["shard", "name", "first_id", "n_docs", "n_tokens", "dtype"]]
    return run


def _open_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """A flat file as an array, memory-mapped where the folder is a mounted one."""
    from pyarrow import fs

    system, root = _file_system(folder)
    if isinstance(system, fs.LocalFileSystem):
        path = f"{root}/{name}"
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.empty(0, dtype)
    with system.open_input_file(f"{root}/{name}") as file:
        return np.frombuffer(file.read(), dtype)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document from its shard's files."""
    folder = _qualified(manifest.sparkSession, folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples():
                ids = _open_array(folder, f"{shard.name}.bin", shard.dtype)
                offsets = _open_array(folder, f"{shard.name}.idx", "int64")
                doc_id = pd.Series(_open_array(folder, f"{shard.name}.doc", "int64"))
                for at in range(0, len(doc_id), 10_000):
                    ends = offsets[at: at + 10_001]
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends[:-1], ends[1:])]
                    part = doc_id[at: at + 10_000].astype("Int64")
                    yield pd.DataFrame({"doc_id": part.where(part != NO_ID).to_numpy(), "start": shard.base + ends[:-1],
                                        "n_tokens": np.diff(ends), "ids_crc32": sums}).astype({"doc_id": "Int64"})

    shards = manifest.count()
    return manifest.repartition(max(shards, 1), "name").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from the files."""
    folder = new_work_dir(spark, "token-files")
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return read_token_files(write_token_files(docs, folder, default_tokenizer_path()), folder)
