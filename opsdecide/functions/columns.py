"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's native functions, so
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appointment status ids of the mart's code table.
ATTENDED, CANCELLED, NO_SHOW = 1, 2, 3
# Billing status ids of the mart's code table.
ISSUED, PENDING, VOID, PAID = 1, 2, 3, 4

# Formats accepted for raw cancellation timestamps: a space or a 'T' between
# date and time.
CANCELLATION_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(num: str | Column, den: str | Column, places: int | None = None) -> Column:
    """num / den as a double, NULL on a zero or NULL denominator.

    With ``places`` the quotient is computed in decimal arithmetic and rounded
    half up before the cast, so the rounding does not depend on the binary
    representation of the double.
    """
    n, d = col(num), col(den)
    if places is None:
        return F.when(d != 0, n.cast("double") / d.cast("double"))
    q = n.cast("decimal(20,0)") / d.cast("decimal(20,0)")
    return F.when(d != 0, F.round(q, places).cast("double"))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def parse_text_timestamp(c: str | Column) -> Column:
    """Parse raw 'yyyy-MM-dd HH:mm:ss' text (or with a 'T') to TIMESTAMP_NTZ.

    Empty, NULL and unparsable text gives NULL.
    """
    s = F.regexp_replace(F.trim(col(c)), "T", " ")
    parsed = F.try_to_timestamp(F.when(s != "", s), F.lit(CANCELLATION_TS_FORMAT))
    return parsed.cast("timestamp_ntz")


def parse_int_code(c: str | Column) -> Column:
    """Integer from trimmed text that is all digits, else NULL."""
    s = F.trim(col(c))
    return F.when(s.rlike("^[0-9]{1,9}$"), s.cast("int"))


def date_key(c: str | Column) -> Column:
    """yyyyMMdd integer key of a date, NULL for a NULL date."""
    d = col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def week_start(c: str | Column) -> Column:
    """Monday on or before the date."""
    return F.date_sub(col(c), F.weekday(col(c)))


def lead_days(appointment_date: str = "appointment_date", booking_date: str = "booking_date",
              floor_zero: bool = True) -> Column:
    d = F.datediff(F.col(appointment_date), F.col(booking_date))
    return (F.greatest(d, F.lit(0)) if floor_zero else d).cast("int")


def hash_uniform(seed: int | str, salt: str, key: str | Column) -> Column:
    """Deterministic uniform number in [0, 1) from (seed, salt, key).

    u = first 13 hex digits of md5('seed:salt:key') / 2**52.  It depends only
    on the values, never on partitioning or task order, so reruns and
    recomputations after executor loss give the same draw.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), col(key).cast("string"))
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("bigint").cast("double") / F.lit(float(2 ** 52))


def hash_normal(seed: int | str, salt: str, key: str | Column) -> Column:
    """Standard normal draw by Box-Muller from two hash uniforms."""
    u1 = hash_uniform(seed, salt + ":n1", key)
    u2 = hash_uniform(seed, salt + ":n2", key)
    return F.sqrt(-2.0 * F.log(F.lit(1.0) - u1)) * F.cos(2.0 * 3.141592653589793 * u2)


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; NULL stays NULL."""
    x = col(c)
    return F.when(x.isNull(), None).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def logit(c: str | Column, eps: float = 1e-6) -> Column:
    p = clip(c, eps, 1.0 - eps)
    return F.log(p / (F.lit(1.0) - p))


def sigmoid(c: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(c)))
