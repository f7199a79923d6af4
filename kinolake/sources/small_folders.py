"""Writer for tables with many tiny partitions on a local or mounted file system.

On these file systems, Hadoop writes a checksum file per data file and, without its native library,
spawns a process to set permissions on every file and folder. This overhead dominates for tiny
partitions, so tasks write the files directly with PyArrow.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Hive-style encoding of partition values in folder names.
_CHARS_TO_ESCAPE = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_partition_files(df: DataFrame, path: str, partition_column: str) -> None:
    """Write one Parquet file per partition value from each task.

    Each task's rows must be sorted by ``partition_column``, which must be a string column. Files
    are renamed into place once complete, so a retried task overwrites its earlier output.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            encoded_keys = pc.run_end_encode(batch[partition_column].fill_null(""))
            data = batch.select(data_columns)
            run_ends = encoded_keys.run_ends.to_pylist()
            for value, start, end in zip(
                encoded_keys.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield value, data[start:end]

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        for index, (value, chunks) in enumerate(
            groupby(split_by_key(batches), lambda x: x[0])
        ):
            escaped_value = (
                _CHARS_TO_ESCAPE.sub(lambda match: f"%{ord(match[0]):02X}", value)
                or _HIVE_DEFAULT_PARTITION
            )
            folder = Path(path, f"{partition_column}={escaped_value}")
            folder.mkdir(parents=True, exist_ok=True)
            temp_path, (_, first_chunk) = (
                folder / f".pending-{task.taskAttemptId()}",
                next(chunks),
            )
            with (
                temp_path.open("wb") as file,
                pq.ParquetWriter(
                    file, first_chunk.schema, store_schema=False
                ) as writer,
            ):
                writer.write_batch(first_chunk)
                for _, chunk in chunks:
                    writer.write_batch(chunk)
            temp_path.replace(
                folder / f"part-{task.partitionId():05d}-{index}.snappy.parquet"
            )
        yield from ()

    data_columns = [name for name in df.columns if name != partition_column]
    df.mapInArrow(write_batches, df.schema).write.format("noop").mode("append").save()
