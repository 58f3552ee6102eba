"""Casts, predicates and derived columns for the silver layer."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column given either a Column or a column name."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def safe_cast(column: ColumnOrName, data_type: str) -> Column:
    """Cast a string column using ANSI rules, returning null where the cast fails."""
    return as_column(column).try_cast(data_type)


def parse_timestamp(column: ColumnOrName) -> Column:
    """Parse an ISO timestamp with minute, second or microsecond precision; null if malformed."""
    return safe_cast(column, "timestamp")


def is_unparseable(column: ColumnOrName, data_type: str) -> Column:
    """Return true for non-null strings that cannot be cast to ``data_type``."""
    return as_column(column).isNotNull() & safe_cast(column, data_type).isNull()


def is_finite(number: ColumnOrName) -> Column:
    """Return true for finite numbers and false for null, NaN and infinite values."""
    return F.coalesce(
        F.abs(as_column(number).cast("double")) < float("inf"), F.lit(False)
    )


def is_usable_price(price: ColumnOrName) -> Column:
    """Return true for finite, positive prices, which are safe to log-transform."""
    return is_finite(price) & (as_column(price) > 0)


def month_start(column: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(column, "month")


def rounded_product(
    left: ColumnOrName, right: ColumnOrName, precision: int = 2
) -> Column:
    """Multiply as doubles and round to ``precision`` decimal places, half away from zero."""
    return F.round(
        as_column(left).cast("double") * as_column(right).cast("double"), precision
    )


def price_tag(price: ColumnOrName) -> Column:
    """Bucket prices: ``low`` below 100, ``medium`` below 200, else ``high`` (including null)."""
    price = as_column(price)
    return F.when(price < 100, "low").when(price < 200, "medium").otherwise("high")


def response_rate_tag(rate: ColumnOrName) -> Column:
    """Bucket rates: ``very_good`` above 95, ``good`` above 80, ``fair`` above 60, else ``poor``."""
    rate = as_column(rate)
    tag = F.when(rate > 95, "very_good").when(rate > 80, "good").when(rate > 60, "fair")
    return tag.otherwise("poor")


def underscore_name(name: ColumnOrName) -> Column:
    """Replace ASCII spaces with underscores, preserving tabs and non-breaking spaces."""
    return F.replace(name, F.lit(" "), F.lit("_"))


def trim_upper(column: ColumnOrName) -> Column:
    """Trim ASCII spaces and uppercase using Unicode rules, regardless of the JVM locale."""
    return F.upper(F.collate(F.trim(column), "UNICODE")).cast("string")
