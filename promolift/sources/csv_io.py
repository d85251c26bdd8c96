"""CSV export and load with explicit schemas.

Lists are written as JSON text so that a CSV reader can carry them; the
writer keeps leading and trailing spaces, quotes fields holding a comma, quote
or line break, doubles embedded quotes, and writes dates as ``YYYY-MM-DD``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def lists_as_json(df: DataFrame) -> DataFrame:
    """Replace every array column by its JSON text (null elements stay ``null``)."""
    return df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def text_schema(schema: T.StructType) -> T.StructType:
    """The schema a CSV file carries: array columns become strings."""
    return T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType, True)
            for f in schema.fields
        ]
    )


def csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header into a new folder ``path``."""
    lists_as_json(df).write.options(**CSV_OPTIONS).csv(path)


def csv_load(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header using a fixed schema (no inference)."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def parse_json_lists(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Turn JSON-text list columns back into arrays of the original element type."""
    return df.select(
        *[
            F.from_json(F.col(f.name), f.dataType).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
            for f in schema.fields
        ]
    )
