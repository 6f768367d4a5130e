"""Write text reports from the executors, one file per scope.

Each report has a deterministic path, such as ``<name>/business_id=7/tax_period=2022-04-01.txt``,
and is replaced atomically. Spark's text writer supports neither, and cannot write an empty file for
a scope without exceptions.

Large reports are sorted and written in parallel as part files under ``spark.checkpoint.dir``. Once
all parts exist, one task concatenates them and publishes the report with a single rename.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from shutil import copyfileobj
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat_ws,
    desc_nulls_last,
    expr,
    lit,
    url_encode,
    when,
)

from tieout.files import SharedFolder, TaskFolder, foreach_partition_arrow
from tieout.operators.joins import repartition_across_cluster, union_all
from tieout.scratch import new_scratch_path

LINES_PER_PART = 1_000_000


class _PartHeader(NamedTuple):
    """Metadata from the first row of a part. ``goes_on`` is true if another part follows."""

    stem: str
    part: int
    notice: str | None
    goes_on: bool | None


def write_reports(
    lines: DataFrame,
    scopes: DataFrame,
    out_dir: str,
    name: str,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Overwrite the report of every scope in ``scopes``.

    Args:
        lines: the scope columns, ``line_no`` (consecutive, starting at 1) and ``line``.
        scopes: the scopes that were processed; a scope without lines gets an empty file. If the
            optional ``notice`` column is not null, its text replaces the scope's existing report,
            and no file is created if there is no existing report.
    """
    spark = lines.sparkSession
    output_folder = SharedFolder(spark, out_dir).for_tasks()
    parts_folder = SharedFolder(
        spark, new_scratch_path(spark, "report-parts")
    ).for_tasks()

    def write_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write single-part reports directly; stage the rest and yield their part counts."""
        for (stem, part, notice, has_next_part), chunks in _iter_parts(batches):
            if notice is not None:
                if output_folder.has_file(f"{stem}.txt"):
                    _write_lines(output_folder, f"{stem}.txt", [[notice]])
            elif part == 1 and not has_next_part:
                _write_lines(output_folder, f"{stem}.txt", chunks)
            else:
                _write_lines(parts_folder, f"{stem}/{part}", chunks)
                if not has_next_part:
                    yield pa.record_batch({"stem": [stem], "parts": [part]})

    def concat_parts(batches: Iterable[pa.RecordBatch]) -> None:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with output_folder.replacing(f"{row['stem']}.txt") as report:
                for part in range(1, row["parts"] + 1):
                    with parts_folder.open(f"{row['stem']}/{part}") as part_file:
                        copyfileobj(part_file, report)

    parts_df = _build_part_rows(lines, scopes, name, lines_per_part)
    multipart_df = parts_df.mapInArrow(write_parts, "stem string, parts long")
    foreach_partition_arrow(multipart_df.repartition("stem"), concat_parts)


def _build_part_rows(
    lines: DataFrame, scopes: DataFrame, name: str, lines_per_part: int
) -> DataFrame:
    """Repartition lines by scope and part, and sort each part with its metadata rows first."""
    scope_cols = [
        column for column in lines.columns if column not in ("line_no", "line")
    ]
    notice = col("notice") if "notice" in scopes.columns else lit(None).cast("string")
    part = expr(f"(line_no - 1) div {lines_per_part} + 1")
    is_part_start = expr(f"line_no is null or (line_no - 1) % {lines_per_part} = 0")
    continuations_df = lines.where(is_part_start & (col("line_no") > lines_per_part))
    parts_df = union_all(
        [
            lines.withColumn("part", part),
            scopes.select(*scope_cols, lit(1).alias("part"), notice.alias("notice")),
            continuations_df.select(
                *scope_cols, (part - 1).alias("part"), lit(True).alias("goes_on")
            ),
        ]
    )
    parts_df = parts_df.withColumn(
        "stem", when(is_part_start, _report_stem(scope_cols, name))
    )
    sort_order = (
        *scope_cols,
        "part",
        desc_nulls_last("goes_on"),
        asc_nulls_first("line_no"),
    )
    sorted_df = repartition_across_cluster(
        parts_df, *scope_cols, "part"
    ).sortWithinPartitions(*sort_order)
    return sorted_df.select(*_PartHeader._fields, "line")


def _report_stem(scope_cols: Sequence[str], name: str) -> Column:
    """Return the report path without its extension, URL-encoding values to block path traversal."""
    segments = [
        concat_ws("=", lit(column), url_encode(col(column).cast("string")))
        for column in scope_cols
    ]
    return concat_ws("/", lit(name), *segments)


def _iter_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_PartHeader, Iterator[list[str]]]]:
    """Yield each part's first header and an iterator over its line chunks."""
    for _, group in groupby(
        _iter_line_chunks(batches), lambda item: (item[0].stem, item[0].part)
    ):
        header, first_chunk = next(group)
        yield header, chain([first_chunk], (chunk for _, chunk in group))


def _iter_line_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_PartHeader, list[str]]]:
    """Split batches at header rows and yield each chunk of lines with its most recent header."""
    header = None
    for batch in batches:
        lines = batch["line"].to_numpy(zero_copy_only=False).tolist()
        header_indices = pc.indices_nonzero(batch["stem"].is_valid())
        header_columns = (
            batch[name].take(header_indices).to_pylist() for name in _PartHeader._fields
        )
        headers_by_index = dict(
            zip(header_indices.to_pylist(), map(_PartHeader, *header_columns))
        )
        for start, end in pairwise(sorted({0, *headers_by_index, len(lines)})):
            header = headers_by_index.get(start, header)
            yield header, [line for line in lines[start:end] if line is not None]


def _write_lines(folder: TaskFolder, path: str, chunks: Iterable[list[str]]) -> None:
    with folder.replacing(path) as report:
        for chunk in filter(None, chunks):
            report.write("\n".join([*chunk, ""]).encode())
