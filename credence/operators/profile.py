"""Table profiles: schema, nulls, cardinality, type alignment, unseen values.

Each profile is a single aggregation pass over the table (columns are
stacked into (column, value) pairs where a per-value count is needed), so
its cost grows with the data but its shuffle only with the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credence.functions.columns import is_lossy

# Trees hold at most this many bins; a category needs one more for unknowns.
TREE_BIN_LIMIT = 32


def schema_report(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """(position, name, type, nullable) of each column in stored order."""
    rows = [(i, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string, nullable boolean")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column, rows, nulls, null_share) for every column, one pass.

    Only null counts as missing: empty strings and blanks are values.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(df.columns)])
    return wide.select(F.col("_rows").alias("rows"), F.explode(pairs).alias("p")).select(
        F.lit(table_name).alias("table_name"),
        F.col("p.column").alias("column"),
        "rows",
        F.col("p.nulls").cast("bigint").alias("nulls"),
        F.when(F.col("rows") > 0, F.col("p.nulls") / F.col("rows")).cast("double").alias("null_share"),
    )


def string_value_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value) rows for the given columns, one per input row and column."""
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("p")
    ).select("p.column", "p.value")


def cardinality_check(df: DataFrame, columns: Sequence[str], bin_limit: int = TREE_BIN_LIMIT) -> DataFrame:
    """(column, distinct_values, too_many): exact non-null distinct counts.

    Distinct (column, value) pairs are found with a map-side partial
    aggregation, then counted per column. ``too_many`` flags columns whose
    values plus the unknown bucket exceed the tree bin limit.
    """
    # Long values are told apart by their hash, so that the text itself is not shuffled.
    short = F.when(F.length("value") > 64, F.sha2("value", 256)).otherwise(F.col("value"))
    pairs = string_value_pairs(df, columns).where(F.col("value").isNotNull()).select("column", short.alias("value")).distinct()
    counts = pairs.groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values"))
    cols = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return cols.join(counts, "column", "left").select(
        "column",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        (F.coalesce(F.col("distinct_values"), F.lit(0)) + 1 > bin_limit).alias("too_many"),
    )


def type_alignment(df: DataFrame, target: T.StructType, columns: Sequence[str]) -> DataFrame:
    """(column, train_type, score_type, lossy_rows) for columns in both schemas.

    ``lossy_rows`` counts non-null values with no exact equivalent in the
    target type (a double with a fraction bound for an integer code); one
    aggregation pass covers every column.
    """
    source = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wanted = {f.name: f.dataType.simpleString() for f in target.fields}
    names = [c for c in columns if c in source and c in wanted]
    aggs = [F.count_if(is_lossy(c, source[c], wanted[c])).alias(f"_l{i}") for i, c in enumerate(names)]
    wide = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit(wanted[c]).alias("train_type"),
                F.lit(source[c]).alias("score_type"),
                F.col(f"_l{i}").cast("bigint").alias("lossy_rows"),
            )
            for i, c in enumerate(names)
        ]
    )
    return wide.select(F.explode(pairs).alias("p")).select("p.*")


def unseen_values(df: DataFrame, dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, rows) of non-null values missing from the dictionaries.

    ``dictionary`` has (column, value) rows. Values are counted per
    (column, value) first, so the anti join sees each value once.
    """
    counts = string_value_pairs(df, columns).where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    known = dictionary.where(F.col("value").isNotNull()).select("column", "value")
    return counts.join(known, on=["column", "value"], how="left_anti")
