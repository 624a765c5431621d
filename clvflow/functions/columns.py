"""Column expressions shared by the operators.

Every helper returns a built-in Spark ``Column``, so the work stays inside
whole-stage code generation on the executors; nothing here runs Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# Time of day with an optional fraction of a second.
TIME_OF_DAY = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"

# ISO calendar date, optionally followed by one space or 'T' and a time of day.
# Only ASCII digits count.
# \A and \z anchor at the very ends: Java's $ would also accept a final line break.
ISO_DATE_TIME = rf"\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]{TIME_OF_DAY})?\z"

# Text made only of whitespace in the Unicode sense (the characters Python's
# str.isspace() accepts): separators, tab to carriage return, the four
# information separators and NEL. Java's \s alone misses most of them.
UNICODE_BLANK = r"\A[\p{Z}\x09-\x0D\x1C-\x1F\x85]*\z"

# Every character that is not a Unicode decimal digit (category Nd).
NON_DIGIT = r"\P{Nd}"

# Placeholder written for customers without a usable email address.
DEFAULT_EMAIL = "unknown@domain.com"

# Exact money arithmetic: each amount is taken to 8 decimal places before summing.
MONEY = "decimal(28,8)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_iso_timestamp(c: str | Column) -> Column:
    """Timestamp without zone for ISO date text; NULL for anything else."""
    c = col_of(c)
    return F.when(c.rlike(ISO_DATE_TIME), c.try_cast(TimestampNTZType()))


# Parts of a stated date layout, as patterns.
LAYOUT_PARTS = {"yyyy": "[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def try_parse_timestamp(c: str | Column, layout: str | None = None) -> Column:
    """Timestamp without zone for date text in ``layout``, such as dd/MM/yyyy, or ISO without one; NULL for anything else.

    A layout names yyyy, MM and dd once each. A space and a time of day may follow the day.
    """
    if layout is None:
        return try_parse_iso_timestamp(c)
    order = re.findall("yyyy|MM|dd", layout)
    if sorted(order) != sorted(LAYOUT_PARTS):
        raise ValueError(f"a date layout names yyyy, MM and dd once each, not {layout!r}")
    pattern = "".join(LAYOUT_PARTS.get(part, re.escape(part)) for part in re.split("(yyyy|MM|dd)", layout))
    text = col_of(c)
    # The parts have fixed places, so text that matched once is taken apart by position.
    year, month, day = (F.substring(text, layout.index(part) + 1, len(part)) for part in ("yyyy", "MM", "dd"))
    time = text.substr(F.lit(len(layout) + 1), F.length(text))
    iso = F.concat(year, F.lit("-"), month, F.lit("-"), day, time)
    return F.when(text.rlike(rf"\A{pattern}( {TIME_OF_DAY})?\z"), iso.try_cast(TimestampNTZType()))


def strict_timestamp(raw: str | Column, parsed: str | Column, what: str) -> Column:
    """The strict parse, given the lenient one already computed in an earlier
    projection: NULL and '' give NULL, unparseable text fails the job."""
    raw, parsed = col_of(raw), col_of(parsed)
    return (
        F.when(raw.isNull() | (raw == F.lit("")), F.lit(None).cast(TimestampNTZType()))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), raw, F.lit("'"))).cast(TimestampNTZType()))
    )


def is_bad_date_text(c: str | Column) -> Column:
    """True for non-empty date text that the strict parse would reject."""
    c = col_of(c)
    return c.isNotNull() & (c != F.lit("")) & try_parse_iso_timestamp(c).isNull()


def bare_code(c: str | Column) -> Column:
    """Upper case without outer Unicode whitespace, to compare codes however they were typed."""
    space = UNICODE_BLANK.removeprefix(r"\A").removesuffix(r"*\z")
    return F.upper(F.regexp_replace(col_of(c), rf"\A{space}+|{space}+\z", ""))


def digits_only(c: str | Column) -> Column:
    """Keep the Unicode decimal digits of any script, in order; NULL stays NULL."""
    return F.regexp_replace(col_of(c), NON_DIGIT, "")


def is_unicode_blank(c: str | Column) -> Column:
    """NULL, empty or only Unicode whitespace."""
    c = col_of(c)
    return c.isNull() | c.rlike(UNICODE_BLANK)


def is_sql_blank(c: str | Column) -> Column:
    """NULL, or empty after removing leading and trailing ASCII spaces only."""
    c = col_of(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def year_month(c: str | Column) -> Column:
    """'YYYY-MM' label of a timestamp; NULL stays NULL."""
    return F.date_format(col_of(c), "yyyy-MM")


def money_exact_sum(c: str | Column) -> Column:
    """Exact decimal total without rounding, for later re-aggregation."""
    return F.sum(col_of(c).try_cast(MONEY))


def money_beyond_sum(c: str | Column) -> Column:
    """Total of the amounts that no decimal can hold, such as infinite ones; NULL when there are none."""
    c = col_of(c)
    return F.sum(F.when(c.try_cast(MONEY).isNull() & ~F.isnan(c), c))


def cents(exact: str | Column, beyond: str | Column) -> Column:
    """Both parts of a total, 0 when empty, rounded half away from zero to cents, as a double."""
    total = F.round(F.coalesce(col_of(exact), F.lit(0).cast(MONEY)), 2).cast("double")
    return F.coalesce(col_of(beyond) + total, total)


def money_sum(c: str | Column) -> Column:
    """Total to the cent: amounts to 8 decimals, summed as decimals; infinite when one is infinite."""
    return cents(money_exact_sum(c), money_beyond_sum(c))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, 0 on empty input."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")
