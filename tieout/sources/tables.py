"""Read Parquet tables from a data directory and validate their schemas.

A table NAME is stored as the file or directory ``NAME.parquet``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    AtomicType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tieout.files import SharedFolder

PURCHASE_TABLES = ("purchase_register", "portal_invoices", "portal_notes")
SALES_TABLES = ("sales_register", "portal_sales")

# Spark data types accepted for each logical column type.
_ACCEPTED_TYPES = {
    "key": (AtomicType,),
    "integer": (IntegralType,),
    "text": (StringType,),
    "amount": (NumericType,),
    "number or text": (NumericType, StringType),
    "date or text": (DateType, TimestampNTZType, TimestampType, StringType),
}

# Maximum input size per micro-batch, so that a backlog is processed incrementally.
MAX_BYTES_PER_BATCH = 256 * 2**30


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory."""
    return SharedFolder(spark, data_dir).has(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the data directory, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables as streaming DataFrames that pick up new Parquet files as they arrive."""
    # A literal streaming source path must be a directory; a glob can also match a single file.
    return [
        spark.readStream.schema(read_table(spark, data_dir, name).schema)
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
        for name in names
    ]


def require_columns(
    df: DataFrame,
    table_name: str,
    required_columns: Mapping[str, str],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Validate that ``required_columns`` exist with compatible types, ignoring order and case.

    Returns the DataFrame with lowercase column names and ``aliases`` mapped to canonical names.

    Raises:
        ValueError: If any columns are missing or have the wrong type. The message lists them all.
    """
    normalized_names = [
        (aliases or {}).get(name, name) for name in map(str.lower, df.columns)
    ]
    actual_types = {
        name: field.dataType for name, field in zip(normalized_names, df.schema)
    }
    errors = []
    for name, expected_type in required_columns.items():
        data_type = actual_types.get(name.lower())
        if data_type is None:
            errors.append(f"column {name} is missing")
        elif not isinstance(data_type, _ACCEPTED_TYPES[expected_type]):
            errors.append(
                f"column {name} is {data_type.simpleString()}, expected {expected_type}"
            )
    if errors:
        raise ValueError(f"{table_name}: {'; '.join(errors)}")
    return df if normalized_names == df.columns else df.toDF(*normalized_names)
