"""Scalar column expressions: label encoding, split hashes, thresholds,
probability lookups and calendar buckets.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and needs no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^32: the split hash reads 8 hex digits (32 bits) of an md5 digest.
HASH_RANGE = 4294967296.0


def encode_label(status: Column | str, zero_value: str = "Y") -> Column:
    """0 when the status equals ``zero_value`` exactly, else 1 (null included).

    The comparison is typed and case- and space-sensitive: 'y', ' Y' and
    null all give 1.
    """
    status = F.col(status) if isinstance(status, str) else status
    return F.when(status == F.lit(zero_value), F.lit(0)).otherwise(F.lit(1)).cast("int")


def split_hash(key: Column | str, seed: int) -> Column:
    """u in [0, 1): the first 8 hex digits of md5('<seed>:' || key) over 2^32.

    The value depends only on the key and the seed, never on partitioning
    or row order, so a split built on it is repeatable and needs no
    shuffle. A null key is an error: it would drop out of every side.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    u = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(HASH_RANGE)
    return F.when(
        key.isNull(), F.raise_error(F.lit("split key is null; every row needs an id"))
    ).otherwise(u).cast("double")


def threshold_class(score: Column | str, threshold: float = 0.5) -> Column:
    """1 when the score is strictly above ``threshold``, else 0 (null gives 0)."""
    score = F.col(score) if isinstance(score, str) else score
    return F.when(score > F.lit(float(threshold)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def class_probability(probabilities: Column | str, class_name: str) -> Column:
    """The probability stored under ``class_name`` in a class-to-probability map.

    Looked up by name, so the order of map entries does not matter; a
    missing class or a null map gives null.
    """
    probabilities = F.col(probabilities) if isinstance(probabilities, str) else probabilities
    return F.try_element_at(probabilities, F.lit(class_name))


def utc_month(ts: Column | str) -> Column:
    """'yyyy-MM' of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM")


def utc_quarter(ts: Column | str) -> Column:
    """'yyyy-Qn' of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-'Q'q")


def lossless_cast(c: Column | str, source_type: str, target_type: str, name: str) -> Column:
    """Cast ``c`` from ``source_type`` to ``target_type``, failing on any loss.

    Equal types pass through. A double bound for an integer (or an
    integer-code string) must be finite and whole: 1.0 becomes 1 or '1',
    while 1.5 or NaN raise an error naming the column. Strings bound for
    integers must parse exactly.
    """
    c = F.col(c) if isinstance(c, str) else c
    if source_type == target_type:
        return c
    integral_targets = ("int", "bigint", "smallint", "tinyint")
    if source_type in ("double", "float") and (target_type in integral_targets or target_type == "string"):
        whole = c.try_cast("bigint")
        lossy = c.isNotNull() & (F.isnan(c) | (whole.isNull()) | (whole.cast("double") != c))
        converted = whole.cast(target_type)
        if target_type in integral_targets and target_type != "bigint":
            lossy = lossy | (c.isNotNull() & whole.try_cast(target_type).isNull())
        return F.when(
            lossy, F.raise_error(F.concat(F.lit(f"lossy cast of {name} to {target_type}: "), c.cast("string")))
        ).otherwise(converted)
    if source_type == "string" and target_type in integral_targets + ("double",):
        converted = c.try_cast(target_type)
        lossy = c.isNotNull() & converted.isNull()
        return F.when(
            lossy, F.raise_error(F.concat(F.lit(f"lossy cast of {name} to {target_type}: "), c))
        ).otherwise(converted)
    if target_type == "string" or (source_type in integral_targets and target_type in integral_targets + ("double",)):
        return c.cast(target_type)
    raise ValueError(f"no lossless cast of {name} from {source_type} to {target_type}")


def is_lossy(c: Column | str, source_type: str, target_type: str) -> Column:
    """True for a non-null value with no exact equivalent in ``target_type``."""
    c = F.col(c) if isinstance(c, str) else c
    integral_targets = ("int", "bigint", "smallint", "tinyint")
    if source_type == target_type:
        return F.lit(False)
    if source_type in ("double", "float") and (target_type in integral_targets or target_type == "string"):
        whole = c.try_cast("bigint")
        bad = F.isnan(c) | whole.isNull() | (whole.cast("double") != c)
        if target_type in integral_targets and target_type != "bigint":
            bad = bad | whole.try_cast(target_type).isNull()
        return c.isNotNull() & bad
    if source_type == "string":
        return c.isNotNull() & c.try_cast(target_type).isNull()
    return F.lit(False)
