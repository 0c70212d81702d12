"""Read and write large numbers of text files on a file system mounted on every executor.

Spark's writer commits each file on the driver, and its reader lists all files there too. Without
its native library, Hadoop also spawns a process for every local file and folder it creates. To
avoid this overhead, tasks open the files directly and the file listing is an ordinary table.
"""

import os
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from grantlake.session import get_shuffle_partitions

PATHS_SCHEMA = "path string"

_BATCH_BYTES = 1 << 20


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each ``content`` to its ``path`` under a new folder ``root``, and return the paths.

    Files are written lazily, when the result is evaluated. Each write is atomic, so task retries
    and speculative execution are safe.
    """
    return files.select("path", "content").mapInArrow(
        partial(_write_batches, root), PATHS_SCHEMA
    )


def read_files(paths: DataFrame, root: str) -> DataFrame:
    """Read each ``path`` under ``root`` and return it with its ``content``.

    Spark estimates the result's size from ``paths``, so joins need a hint to avoid broadcasting it.
    """
    repartitioned_paths = paths.select("path").repartition(
        get_shuffle_partitions(paths.sparkSession), "path"
    )
    return repartitioned_paths.mapInArrow(
        partial(_read_batches, root), f"{PATHS_SCHEMA}, content string"
    )


def _write_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    temp_name = f".draft-{uuid.uuid4().hex}"
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            folder = os.path.dirname(f"{root}/{path}")
            os.makedirs(folder, exist_ok=True)
            with open(f"{folder}/{temp_name}", "xb") as file:
                file.write(content.as_buffer())
            os.replace(file.name, f"{root}/{path}")
        yield batch.select(["path"])


def _read_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            with open(f"{root}/{path}", "rb") as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                batch_slice = batch.slice(end - len(contents), len(contents))
                yield batch_slice.append_column(
                    "content", pa.array(contents, pa.string())
                )
                contents, buffered_bytes = [], 0
