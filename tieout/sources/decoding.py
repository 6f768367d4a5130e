"""Decode uploaded files into one DataFrame of raw spreadsheet rows.

Only file metadata is shuffled. Each task opens the files in its partition, so superseded uploads
need not be read. The file formats are not splittable, so each file is decoded by a single task.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tieout.files import SharedFolder, TaskFolder
from tieout.operators.joins import repartition_across_cluster
from tieout.sources.spreadsheets import CORRUPT_FILE_ERRORS, sheet_rows
from tieout.sources.uploads import FILE_COLUMNS

_DECODED_SCHEMA = pa.schema(
    {
        "sheet_index": pa.int32(),
        "sheet_name": pa.string(),
        "src_row": pa.int32(),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)
_ROWS_PER_BATCH = 10_000
MAX_BUFFERED_ROWS_PER_FILE = 100_000


def decode_uploads(
    uploads: DataFrame, uploads_dir: str, rows_held: int = MAX_BUFFERED_ROWS_PER_FILE
) -> DataFrame:
    """Decode the listed uploads into raw spreadsheet rows.

    Materialize the result, then split it with :func:`raw_rows` and :func:`undecodable_files`.

    A file that cannot be decoded produces one row with ``problem`` set instead of failing the job.
    Each task buffers at most ``rows_held`` rows of a file in memory.
    """
    folder = SharedFolder(uploads.sparkSession, uploads_dir).for_tasks()

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_batch in batches:
            indexed_paths = enumerate(file_batch["path"].to_pylist())
            rows = (
                (i, *row)
                for i, path in indexed_paths
                for row in _decode_file(folder, path, rows_held)
            )
            for chunk in batched(rows, _ROWS_PER_BATCH):
                file_indices, *columns = zip(*chunk)
                batch = file_batch.select(FILE_COLUMNS).take(list(file_indices))
                for field, column in zip(_DECODED_SCHEMA, columns):
                    batch = batch.append_column(field, pa.array(column, field.type))
                yield batch

    schema = StructType(
        [*uploads.select(*FILE_COLUMNS).schema, *from_arrow_schema(_DECODED_SCHEMA)]
    )
    return repartition_across_cluster(
        uploads.select(*FILE_COLUMNS, "path"), "path"
    ).mapInArrow(decode_partition, schema)


def raw_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the successfully decoded rows.

    Each has the file columns, ``sheet_index``, ``sheet_name``, ``src_row`` and ``cells``.
    """
    return decoded_df.where("problem is null").drop("problem")


def undecodable_files(decoded_df: DataFrame) -> DataFrame:
    """Return the file columns and ``problem`` for each file that failed to decode."""
    return decoded_df.where("problem is not null").select(*FILE_COLUMNS, "problem")


def _decode_file(folder: TaskFolder, path: str, rows_held: int) -> Iterable[tuple]:
    """Return all rows of a file, or a single error row if any part of it is corrupt.

    Corruption near the end invalidates the earlier rows, so a file longer than ``rows_held`` is
    read twice: once to validate it and once to stream its rows. Storage errors are not caught, so
    that Spark retries the task.
    """

    def read_rows() -> Iterator[tuple]:
        with folder.open(path) as file:
            if not file.size():
                raise ValueError("the file is empty")
            for row in sheet_rows(file, path):
                yield *row, None

    try:
        rows = read_rows()
        buffered_rows = list(islice(rows, rows_held))
        exceeds_buffer = bool(deque(rows, maxlen=1))
    except CORRUPT_FILE_ERRORS as error:
        return [(None, None, None, None, str(error) or type(error).__name__)]
    return read_rows() if exceeds_buffer else buffered_rows
