"""Column expressions shared by the operators. All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_phone(c: str | Column) -> Column:
    """Digits only; ten digits are kept, eleven lose their first digit, any other length is null."""
    digits = F.regexp_replace(col_of(c), r"[^0-9]", "")
    return (F.when(F.length(digits) == 10, digits)
            .when(F.length(digits) == 11, F.substring(digits, 2, 10)))


def normalize_text(c: str | Column) -> Column:
    """Trimmed, lower-cased, inner white space collapsed to one space."""
    return F.lower(F.trim(F.regexp_replace(col_of(c), r"\s+", " ")))


def trim_upper(c: str | Column) -> Column:
    return F.upper(F.trim(col_of(c)))


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp; the session zone must be UTC."""
    return F.to_date(col_of(c))


def micros(c: str | Column) -> Column:
    """Microseconds since the epoch, for range frames over timestamps."""
    return F.unix_micros(col_of(c))


def week_start(c: str | Column) -> Column:
    """Monday of the week of a timestamp or date."""
    return F.to_date(F.date_trunc("week", col_of(c)))


def unit_hash(key: str | Column, seed: int) -> Column:
    """A uniform draw in [0, 1) that depends only on the key and the seed.

    The first eight hex digits of an MD5 digest give 32 bits, so the draw does not
    depend on partitioning, row order or the number of executors.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def unit_hash_below(key: str | Column, seed: int, limit: float) -> Column:
    """``unit_hash(key, seed) < limit``, compared as hex digits, which spares converting each draw to a number."""
    digits = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string"))), 1, 8)
    bound = math.ceil(limit * 4294967296)
    return digits < F.lit(f"{bound:08x}") if bound < 4294967296 else digits.isNotNull()


def mean_of_flag(c: str | Column) -> Column:
    """Mean of a 0/1 column over its non-null values, as a double."""
    return F.avg(col_of(c).cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (ANSI-safe)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def monotone_bucket(c: str | Column, per_unit: int = 64) -> Column:
    """A non-decreasing integer bucket of any double: floor(asinh(x) * per_unit).

    Used to split an ordered running total into value ranges that can be summed in
    parallel. asinh is monotone over all reals, so negatives and zero are ordered too.
    """
    return F.floor(F.asinh(col_of(c).cast("double")) * per_unit).cast("long")
