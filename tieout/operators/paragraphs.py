"""Render text documents as DataFrames by exploding ordered paragraphs into numbered lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, posexplode, struct

from tieout.operators.groups import SkewSplitGroups


def paragraph(position: int, *lines: Column | str) -> Column:
    """Build a struct of ``part`` (the paragraph's ``position`` in its block) and its ``lines``.

    Plain strings are treated as literal text.
    """
    return struct(lit(position).alias("part"), array(*map(lit, lines)).alias("lines"))


def number_lines(
    documents: SkewSplitGroups, paragraphs: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the ``line_no`` and ``line`` of each document, where a document is one group of rows.

    ``paragraphs`` is the array of paragraphs for each row. ``order_by`` may reference ``part``.
    """

    def explode_lines(df: DataFrame) -> DataFrame:
        df = df.select("*", inline(paragraphs))
        return df.select("*", posexplode("lines").alias("below", "line")).drop("lines")

    lines = documents.transform(explode_lines).numbered(
        documents.keys, [*order_by, "below"], "line_no"
    )
    return lines.rows().select(*documents.keys, "line_no", "line")
