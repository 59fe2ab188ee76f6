"""Delivered CSV files, stored one row per line, parsed with Spark expressions.

Each file is the lines sharing a ``file_name``; line 1 is its header. A
leading byte-order mark and a trailing carriage return are removed from
every line. Fields are split on commas outside double quotes, quotes
around a field are removed, and an empty field is null. A data line is
quarantined, with a reason, when its file has no usable header, when it
is blank, when its field count differs from the header's, or when an
integer column holds anything but an optionally signed decimal integer.

Headers join back to their lines on ``file_name``: a bounded header table
is broadcast, a larger one takes a shuffled join (adaptive execution
splits a file that holds a large share of lines).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.operators.prepare import FORM_FIELDS, ID, STATUS
from credence.operators.joins import skew_safe_join
from credence.session import row_count_at_most

INTEGER_PATTERN = "^[+-]?[0-9]+$"
DECIMAL_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
BYTE_ORDER_MARK = "\ufeff"
# Columns a delivered file must have, and the columns parsed as integers.
REQUIRED_COLUMNS = [ID] + FORM_FIELDS
INTEGER_COLUMNS = ["ApplicantIncome", "CoapplicantIncome", "LoanAmount", "Loan_Amount_Term", "Credit_History"]
# Largest header table (one row per file) that is broadcast.
MAX_BROADCAST_FILES = 200_000


def clean_line(line: Column) -> Column:
    """Remove a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^" + BYTE_ORDER_MARK, ""), r"\r\z", "")


def split_fields(text: Column) -> Column:
    """Fields of a CSV line: split on commas outside quotes, quotes removed.

    Quotes are counted from the left: cut at quotes, every other piece lies
    outside them. A line holds no line feed, so one can stand for a separator.
    """
    outside = lambda piece, k: F.when(k % 2 == 0, F.translate(piece, ",", "\n")).otherwise(piece)
    marked = F.array_join(F.transform(F.split(text, '"', -1), outside), '"')
    return F.transform(F.split(marked, "\n", -1), lambda f: F.regexp_replace(f, r'(?s)^"(.*)"\z', "$1"))


def _cleaned(lines: DataFrame) -> DataFrame:
    text = clean_line(F.col("line"))
    return lines.select("file_name", "line_no", "line", text.alias("text"))


def file_headers(lines: DataFrame) -> DataFrame:
    """(file_name, header) from line 1 of every file."""
    return _cleaned(lines.where(F.col("line_no") == 1)).select("file_name", split_fields(F.col("text")).alias("header"))


def labelled_files(lines: DataFrame, status: str = STATUS) -> DataFrame:
    """(file_name) of the files whose header has the ``status`` column."""
    return file_headers(lines).where(F.array_contains("header", status)).select("file_name")


def in_files(rows: DataFrame, files: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of the given files, or with ``how='left_anti'`` of all others."""
    if row_count_at_most(files, MAX_BROADCAST_FILES):
        files = F.broadcast(files)
    return rows.join(files, "file_name", how)


def _with_headers(data: DataFrame, headers: DataFrame) -> DataFrame:
    """Each line with its file's header facts: broadcast when the file count is
    bounded, else a skew-safe join (a file holding many lines is not one task)."""
    if row_count_at_most(headers, MAX_BROADCAST_FILES):
        return data.join(F.broadcast(headers), on="file_name", how="left")
    return skew_safe_join(data, headers, "file_name", how="left")


def _header_facts(headers: DataFrame, required: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per file: header width, whether it has every required column, and each column's position.

    Computed once per file, so each line only indexes its fields.
    """
    ok = F.size(F.array_except(F.array(*[F.lit(c) for c in required]), F.col("header"))) == 0
    positions = [(F.array_position(F.col("header"), F.lit(c)) - 1).cast("int").alias(f"_pos{i}") for i, c in enumerate(columns)]
    return headers.select("file_name", F.size("header").alias("_width"), ok.alias("_header_ok"), *positions)


def parse_lines(
    lines: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    optional: Sequence[str] = (STATUS,),
    integers: Sequence[str] = INTEGER_COLUMNS,
) -> DataFrame:
    """Every data line (line_no > 1) with its typed fields and a ``reason``.

    ``reason`` is null for a good line, else one of 'missing_header',
    'bad_header', 'blank', 'field_count', 'not_integer:<column>'.
    Columns of ``optional`` are null in files whose header lacks them.
    """
    columns = list(required) + [o for o in optional if o not in required]
    data = _cleaned(lines.where(F.col("line_no") > 1)).withColumn("fields", split_fields(F.col("text")))
    joined = _with_headers(data, _header_facts(file_headers(lines), required, columns))
    # Each raw field and each integer parse is computed once per line.
    raw = joined.select(
        "file_name",
        "line_no",
        "line",
        "text",
        F.size("fields").alias("_n"),
        "_width",
        "_header_ok",
        *[F.nullif(F.get(F.col("fields"), F.col(f"_pos{i}")), F.lit("")).alias(f"_v{i}") for i in range(len(columns))],
    )
    raw = raw.select(
        "*",
        *[F.col(f"_v{i}").try_cast("int").alias(f"_i{i}") for i, c in enumerate(columns) if c in integers],
    )
    checks = [
        (F.col("_width").isNull(), "missing_header"),
        (~F.col("_header_ok"), "bad_header"),
        (F.trim(F.col("text")) == F.lit(""), "blank"),
        (F.col("_n") != F.col("_width"), "field_count"),
    ]
    for i, c in enumerate(columns):
        if c in integers:
            v = F.col(f"_v{i}")
            checks.append((v.isNotNull() & (F.col(f"_i{i}").isNull() | ~v.rlike(INTEGER_PATTERN)), f"not_integer:{c}"))
    reason = F.lit(None).cast("string")
    for cond, why in reversed(checks):
        reason = F.when(cond, F.lit(why)).otherwise(reason)
    typed = [(F.col(f"_i{i}") if c in integers else F.col(f"_v{i}")).alias(c) for i, c in enumerate(columns)]
    return raw.select("file_name", "line_no", "line", *typed, reason.alias("reason"))


def good_lines(parsed: DataFrame) -> DataFrame:
    """Typed rows of the good lines, without the raw line."""
    return parsed.where(F.col("reason").isNull()).drop("line", "reason")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: file_name, line_no, line and reason of each bad line."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """(position, name, type) inferred over the data lines of the given files.

    Only lines whose field count equals their header's are read, and blank
    lines are skipped. A column is 'int' when every non-empty value is a
    32-bit decimal integer, 'bigint' for 64 bits, 'double' for decimal
    numbers, else 'string' (also when it has no non-empty value). Names
    come from the header of the first file by name.
    """
    data = _cleaned(lines.where(F.col("line_no") > 1)).withColumn("fields", split_fields(F.col("text")))
    headers = file_headers(lines)
    joined = _with_headers(data, headers).where(
        (F.trim(F.col("text")) != F.lit("")) & (F.size("fields") == F.size("header"))
    )
    values = joined.select(F.posexplode("fields").alias("position", "v")).where(F.col("v") != F.lit(""))
    integral = F.col("v").rlike(INTEGER_PATTERN)
    stats = values.groupBy("position").agg(
        F.bool_and(integral & F.col("v").try_cast("int").isNotNull()).alias("all_int"),
        F.bool_and(integral & F.col("v").try_cast("bigint").isNotNull()).alias("all_long"),
        F.bool_and(F.col("v").rlike(DECIMAL_PATTERN)).alias("all_double"),
    )
    first = headers.orderBy("file_name").limit(1).select(F.posexplode("header").alias("position", "name"))
    kind = (
        F.when(F.col("all_int"), "int")
        .when(F.col("all_long"), "bigint")
        .when(F.col("all_double"), "double")
        .otherwise("string")
    )
    return first.join(stats, "position", "left").select(
        F.col("position").cast("int").alias("position"), "name", kind.alias("type")
    )
