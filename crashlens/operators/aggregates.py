"""Aggregate expressions from which reports and summaries are composed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_sum(flag: str, null_as_zero: bool = False) -> Column:
    """Rows where the flag is true.

    Export flags are three-valued: a group whose flag is NULL in every row
    sums to NULL unless ``null_as_zero``.
    """
    value = F.col(flag).cast("int")
    if null_as_zero:
        value = F.coalesce(value, F.lit(0))
    return F.sum(value).cast("long").alias(flag)


def flag_sums(flags: Sequence[str], null_as_zero: bool = False) -> list[Column]:
    return [flag_sum(f, null_as_zero) for f in flags]


def measure_stats(measure: str, prefix: str, with_max: bool = True) -> list[Column]:
    """Mean, sample standard deviation (NULL below two values) and maximum."""
    out = [
        F.avg(measure).alias(f"{prefix}_mean"),
        F.stddev_samp(measure).alias(f"{prefix}_stddev"),
    ]
    if with_max:
        out.append(F.max(measure).alias(f"{prefix}_max"))
    return out


def integer_mean(total: str, count: str) -> Column:
    """The mean from partial sums and their counts, truncated toward zero, as a long."""
    return F.expr(f"sum(`{total}`) div sum(`{count}`)")


def arg_max(value: str, order: str) -> Column:
    """``value`` of a row with the greatest ``order``; ties go to the greatest value.

    NULL ranks below every value, so it wins a tie only when alone.
    """
    return F.max_by(F.col(value), F.struct(F.col(order), F.col(value)))


def arg_min(value: str, order: str) -> Column:
    """``value`` of a row with the least ``order``; ties go to the least value.

    NULL ranks below every value, so it wins any tie it is part of.
    """
    return F.min_by(F.col(value), F.struct(F.col(order), F.col(value)))
