"""Turn raw labelled rows into prepared model rows.

A prepared row is the id, the form fields (numeric codes that are really
categories cast to text) and a 0/1 label. Preparation projects before it
de-duplicates, so the whole-row ``distinct`` shuffles only the model's
columns, and its partial aggregation collapses repeated rows map-side
even when one group of copies is very large.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.functions.columns import encode_label
from credence.session import row_count_at_most

ID = "Loan_ID"
STATUS = "Loan_Status"
LABEL = "label"
# The application form's eleven fields, in the order of the form.
FORM_FIELDS = [
    "Gender",
    "Married",
    "Dependents",
    "Education",
    "Self_Employed",
    "ApplicantIncome",
    "CoapplicantIncome",
    "LoanAmount",
    "Loan_Amount_Term",
    "Credit_History",
    "Property_Area",
]
# Numeric codes that stand for categories and are modelled as text.
CODED_CATEGORIES = ["Credit_History"]
# Largest pin table that is broadcast; bigger ones take a shuffled join.
MAX_BROADCAST_PINS = 1_000_000


def cast_categorical(df: DataFrame, cols: Iterable[str] = CODED_CATEGORIES) -> DataFrame:
    """Cast numeric codes to text so they count as categories; null stays null.

    Integers are written without a decimal point (1 -> '1').
    """
    cols = set(cols)
    return df.select(*[F.col(c).cast("string").alias(c) if c in cols else F.col(c) for c in df.columns])


def with_label(df: DataFrame, status: str = STATUS, zero_value: str = "Y", label: str = LABEL) -> DataFrame:
    """Add the 0/1 label: ``zero_value`` is 0, anything else (null too) is 1."""
    return df.withColumn(label, encode_label(status, zero_value))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the named columns; names the table does not have are ignored."""
    return df.drop(*cols)


def project_model_columns(
    df: DataFrame,
    key: str = ID,
    fields: Sequence[str] = FORM_FIELDS,
    coded: Iterable[str] = CODED_CATEGORIES,
    status: str | None = STATUS,
    zero_value: str = "Y",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project rows to the model's columns: id, fields (codes as text), label.

    Every input row gives one output row; values are not trimmed or
    case-folded. With ``status=None`` (unlabelled rows) no label is added.
    Columns in ``keep`` follow as they are.
    """
    coded = set(coded)
    cols: list[Column] = [F.col(key)]
    cols += [F.col(c).cast("string").alias(c) if c in coded else F.col(c) for c in fields]
    if status is not None:
        cols.append(encode_label(status, zero_value).alias(LABEL))
    return df.select(*cols, *keep)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, comparing every column with null equal to null."""
    return df.distinct()


def prepare_rows(df: DataFrame, **kwargs) -> DataFrame:
    """Prepared rows: the distinct projected model rows (see ``project_model_columns``)."""
    return dedupe_rows(project_model_columns(df, **kwargs))


def pin_markers(pins: DataFrame, key: str = ID) -> DataFrame:
    """One row per pinned id with a map from column name to its marker.

    Two different markers for one (id, column) are an error rather than a
    silent pick.
    """
    return pins.groupBy(F.col(key)).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("column_name"), F.col("marker")))).alias("pin_markers")
    )


def fill_null_by_key(
    df: DataFrame, pins: DataFrame, key: str = ID, keep_flag: str | None = None
) -> DataFrame:
    """For pinned ids, replace a null in the pin's column with its marker.

    ``pins`` has (key, column_name, marker). Other values, other rows and
    other nulls stay as they are; ids match exactly. Only string columns
    can take a marker. A pin table of at most ``MAX_BROADCAST_PINS`` rows
    is broadcast; a larger one is joined by a shuffle. With ``keep_flag``
    the result carries a boolean column telling which rows were pinned.
    """
    markers = pin_markers(pins, key).withColumn("_pinned", F.lit(True))
    if row_count_at_most(pins, MAX_BROADCAST_PINS):
        markers = F.broadcast(markers)
    joined = df.join(markers, on=key, how="left")
    out = []
    for field in df.schema.fields:
        name = field.name
        if name != key and field.dataType.simpleString() == "string":
            out.append(F.coalesce(F.col(name), F.try_element_at(F.col("pin_markers"), F.lit(name))).alias(name))
        else:
            out.append(F.col(name))
    if keep_flag:
        out.append(F.coalesce(F.col("_pinned"), F.lit(False)).alias(keep_flag))
    return joined.select(*out)


def filter_keys(df: DataFrame, keys: DataFrame, key: str = ID) -> DataFrame:
    """Rows whose id appears in ``keys``; duplicates kept, columns unchanged.

    Expressed as a left semi join so the id list never passes through the
    driver; Spark broadcasts the id side when its size allows.
    """
    return df.join(keys.select(key).distinct(), on=key, how="left_semi")


def filter_class(df: DataFrame, value, label: str = LABEL) -> DataFrame:
    """Rows of one class; the value is a typed literal, never spliced into text."""
    return df.where(F.col(label) == F.lit(value))


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Append ``b`` to ``a`` by column position, keeping duplicates."""
    return a.union(b)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` equal to no row of ``b`` (null equals null)."""
    return a.subtract(b)
