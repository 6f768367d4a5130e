"""List and write files in the uploads directory.

An upload's path encodes its month, business and kind::

    <uploads_dir>/<yyyy-MM>/<business_id>/<kind>/gov.xlsx

The file name may be prefixed with the UTC receipt timestamp and a unique ID, as in
``20220514T093000.000000Z_1207_gov.xlsx``. Otherwise the modification time is used, and the ID is a
hash of the path, modification time and size. Files at any other path, or whose names start with a
dot, are not treated as uploads; jobs report them with the reason in ``misplaced_files``.
"""

import posixpath
from collections.abc import Iterable, Iterator
from datetime import date
from itertools import batched, chain
from shutil import copyfileobj
from zlib import crc32

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    expr,
    format_string,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    right,
    shiftrightunsigned,
    struct,
    to_csv,
    try_to_timestamp,
    url_encode,
    when,
    xxhash64,
)

from tieout.files import SharedFolder, foreach_partition_arrow
from tieout.operators.joins import get_parallelism
from tieout.rules import SCOPE
from tieout.scratch import materialize, new_scratch_path
from tieout.sinks.output import JobOutput
from tieout.sources.layouts import UPLOAD_KINDS
from tieout.sources.tables import table_exists, read_table

# File metadata columns included in every DataFrame of raw rows.
FILE_COLUMNS = ("file_id", *SCOPE, "kind", "received_at")

# A newer upload with the same values in these columns supersedes an older one.
UPLOAD_KEY_COLUMNS = (*SCOPE, "kind")

_FILE_NAME_PATTERN = r"(?:([0-9]{8}T[0-9]{6}\.[0-9]{6}Z)_(-?[0-9]+)_)?([^/]*)"
_UPLOAD_PATH_PATTERN = rf"^([^/]+)/([^/]+)/([^/]+)/{_FILE_NAME_PATTERN}\z"
_RECEIVED_AT_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"

# File systems limit names to 255 bytes. Only the extension matters, so truncate from the left.
_MAX_FILE_NAME_LENGTH = 200

_MAX_TASKS_PER_MONTH = 64
_MAX_FILES_PER_BATCH = 10_000


def resolve_uploads_dir(spark: SparkSession, data_dir: str) -> str:
    """Return the uploads directory for a job's input.

    This is ``data_dir`` itself, unless it contains uploads archived in a ``workbooks`` table. In
    that case they are unpacked into a new directory under ``spark.checkpoint.dir``.
    """
    if not table_exists(spark, data_dir, "workbooks"):
        return data_dir
    unpacked_dir = new_scratch_path(spark, "uploads")
    unpack_uploads(read_table(spark, data_dir, "workbooks"), unpacked_dir)
    return unpacked_dir


def list_uploads(
    spark: SparkSession, uploads_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Return one row per upload, with :data:`FILE_COLUMNS`, ``file_name``, ``path`` and ``size``.

    The directory is listed once, eagerly. If ``output`` is given, files that are not uploads are
    written to its ``misplaced_files`` table with their ``path`` and ``problem``.
    """
    files_df = materialize(
        _parse_upload_paths(_list_files_recursively(spark, uploads_dir))
    )
    if output is not None:
        misplaced_df = files_df.where("problem is not null").select("path", "problem")
        output.table("misplaced_files").overwrite(misplaced_df)
    return files_df.where("problem is null").drop("problem")


def _list_files_recursively(spark: SparkSession, uploads_dir: str) -> DataFrame:
    """Recursively list the ``path``, ``size`` and ``modified_at`` of every file in the directory.

    Listing runs on the executors, sharded by business. Spark's ``binaryFile`` source is not used
    because it skips empty files, and an empty upload must still supersede the previous one.
    """
    folder = SharedFolder(spark, uploads_dir).for_tasks()
    month_dirs = [entry.path for entry in folder.entries() if not entry.is_file]
    shards_per_month = min(get_parallelism(spark), _MAX_TASKS_PER_MONTH)
    num_shards = len(month_dirs) * shards_per_month

    def iter_task_entries(task_id: int) -> Iterator[fs.FileInfo]:
        if task_id == num_shards:
            yield from folder.entries()
            return
        month_dir = month_dirs[task_id % len(month_dirs)]
        shard = task_id // len(month_dirs)
        for entry in folder.entries(month_dir):
            if crc32(entry.base_name.encode()) % shards_per_month == shard:
                yield from (
                    [entry]
                    if entry.is_file
                    else folder.entries(entry.path, recursive=True)
                )

    def list_partition_files(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_ids = (task_id for batch in batches for task_id in batch["id"].to_pylist())
        entries = chain.from_iterable(map(iter_task_entries, task_ids))
        files = (
            (entry.path, entry.size, entry.mtime_ns)
            for entry in entries
            if entry.is_file
        )
        for file_batch in batched(files, _MAX_FILES_PER_BATCH):
            yield pa.record_batch(
                list(map(pa.array, zip(*file_batch))), ["path", "size", "nanos"]
            )

    tasks_df = spark.range(
        num_shards + 1, numPartitions=min(num_shards + 1, get_parallelism(spark))
    )
    files_df = tasks_df.mapInArrow(
        list_partition_files, "path string, size long, nanos long"
    )
    return files_df.selectExpr(
        "path", "size", "timestamp_millis(nanos div 1000000) as modified_at"
    )


def _parse_upload_paths(files_df: DataFrame) -> DataFrame:
    """Parse upload metadata from each file path, setting ``problem`` if the path is invalid."""
    regex_groups = enumerate(
        ("month", "business", "kind", "receipt", "given_id", "file_name"), start=1
    )
    parsed_df = files_df.withColumns(
        {
            name: regexp_extract("path", _UPLOAD_PATH_PATTERN, i)
            for i, name in regex_groups
        }
    )
    business_id = expr("try_cast(regexp_substr(business, '^-?[0-9]+$') as bigint)")
    tax_period = expr(
        "try_cast(regexp_substr(month, '^[0-9]{4}-[0-9]{2}$') || '-01' as date)"
    )
    received_at = try_to_timestamp(
        nullif("receipt", lit("")), lit(_RECEIVED_AT_FORMAT + "X")
    )
    derived_id = shiftrightunsigned(xxhash64("path", "modified_at", "size"), 1)
    problem = (
        when(expr("month = ''"), "its place is not <yyyy-MM>/<business_id>/<kind>/")
        .when(isnull(tax_period), format_string("'%s' is not a month", "month"))
        .when(
            isnull(business_id), format_string("'%s' is not a business id", "business")
        )
        .when(
            ~col("kind").isin(*UPLOAD_KINDS),
            format_string("'%s' is not a kind", "kind"),
        )
        .when(
            expr("startswith(file_name, '.') and receipt = ''"),
            "its name starts with a dot",
        )
    )
    return parsed_df.select(
        coalesce(expr("try_cast(given_id as bigint)"), derived_id).alias("file_id"),
        business_id.alias("business_id"),
        tax_period.alias("tax_period"),
        "kind",
        coalesce(received_at, "modified_at").alias("received_at"),
        "file_name",
        "path",
        "size",
        problem.alias("problem"),
    )


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload per business, month and kind, by ``received_at`` then ``file_id``.

    ``files_seen`` is the total number of uploads for that key.
    """
    order_columns = ["received_at", "file_id"]
    other_columns = [
        name
        for name in uploads_df.columns
        if name not in (*UPLOAD_KEY_COLUMNS, *order_columns)
    ]
    return (
        uploads_df.groupBy(*UPLOAD_KEY_COLUMNS)
        .agg(
            F.max(struct(*order_columns, *other_columns)).alias("newest"),
            count("*").alias("files_seen"),
        )
        .select(*UPLOAD_KEY_COLUMNS, "newest.*", "files_seen")
    )


def add_upload(
    spark: SparkSession,
    uploads_dir: str,
    source_path: str,
    business_id: int,
    month: date,
    kind: str,
) -> None:
    """Copy a file into the uploads directory under its month, business and kind."""
    source_dir, file_name = posixpath.split(source_path)
    target_path = f"{month:%Y-%m}/{business_id}/{kind}/{file_name.lstrip('.')}"
    with (
        SharedFolder(spark, source_dir or ".").for_tasks().open(file_name) as source,
        SharedFolder(spark, uploads_dir).for_tasks().replacing(target_path) as target,
    ):
        copyfileobj(source, target)


def unpack_uploads(archive_df: DataFrame, uploads_dir: str) -> None:
    """Write the ``content`` of each archived upload to its own file in the uploads directory."""
    folder = SharedFolder(archive_df.sparkSession, uploads_dir).for_tasks()
    folder.make()
    utc_csv_options = {"timestampFormat": _RECEIVED_AT_FORMAT + "X", "timeZone": "UTC"}
    path = format_string(
        "%s/%d/%s/%s_%d_%s",
        date_format("tax_period", "yyyy-MM"),
        "business_id",
        url_encode("kind"),
        to_csv(struct("received_at"), utc_csv_options),
        "file_id",
        right(
            regexp_replace("file_name", r"[^\w.-]+", "-"), lit(_MAX_FILE_NAME_LENGTH)
        ),
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> None:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                with folder.replacing(file_path.as_py()) as file:
                    file.write(content.as_buffer())

    foreach_partition_arrow(
        archive_df.select(path.alias("path"), "content"), write_partition
    )
