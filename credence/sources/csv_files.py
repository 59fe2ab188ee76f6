"""CSV files with a header row, read and written with Spark's CSV source.

An empty field is null. Without a schema the column types are inferred
(an extra pass over the files); production reads should pass the schema
of the previous delivery instead. White space inside values is kept on
both read and write, since category values differ by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files under ``path``; infer types unless ``schema`` is given."""
    reader = (
        spark.read.option("header", True)
        .option("nullValue", "")
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header; nulls become empty fields."""
    (
        df.write.option("header", True)
        .option("nullValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .mode("errorifexists")
        .csv(path)
    )
