"""Joins used by the financial jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.windows import row_index

def attach_years(prices: DataFrame, income_years: DataFrame, on: list[str]) -> DataFrame:
    """Full outer join of price rows with distinct income ``(on..., year)`` rows.

    A price row repeats once per income year of its key; a price row with no
    income year appears once with a NULL year; an income year with no price row
    appears once with NULL price columns.

    Written as a left join plus the unmatched income years, so the large price
    side is joined once (broadcast when the income side is small enough for the
    optimizer) and only the small income side takes part in the anti join.
    """
    years = income_years.select(*on, "year").distinct()
    matched = prices.join(years, on=on, how="left")
    price_keys = prices.select(*on).distinct()
    orphans = years.join(price_keys, on=on, how="left_anti")
    return matched.unionByName(orphans, allowMissingColumns=True)


def join_prices(statements: DataFrame, prices: DataFrame, left_on: list[str], right_on: list[str]) -> DataFrame:
    """Left join of statements to yearly prices on ``left_on = right_on``.

    Unmatched statements, including those with a NULL key, keep NULL prices.
    The price side is one row per key, so no statement row is repeated.
    """
    renamed = prices.withColumnsRenamed(dict(zip(right_on, left_on)))
    return statements.join(renamed, on=left_on, how="left")


def zip_by_position(left: DataFrame, right: DataFrame, left_order: list[str], right_order: list[str]) -> DataFrame:
    """Pair the n-th row of ``left`` (in ``left_order``) with the n-th row of ``right``.

    Both sides get a consecutive 0-based ``row_idx`` from the distributed
    :func:`row_index`; rows beyond the shorter side are dropped (inner join).
    """
    li = row_index(left, left_order)
    ri = row_index(right, right_order)
    return li.join(ri, on="row_idx", how="inner")
