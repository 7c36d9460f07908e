"""Scalar column expressions shared by every layer.

All functions return JVM-side ``Column`` expressions built from
``pyspark.sql.functions`` so they stay inside whole-stage code generation.
None of them depends on session settings: parsing and casting use
``try_cast`` and explicit patterns, so results are the same with ANSI mode on
or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A posting date: optional leading spaces, then year-month-day with a four-digit
# year and one- or two-digit month and day, not followed by another digit.
LENIENT_DATE_PATTERN = r"^ *([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?![0-9])"

# A plain decimal number with optional sign, fraction and exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?(?![\s\S])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_non_blank(c: Column | str) -> Column:
    """True when the value is not NULL and not empty once outer ASCII spaces go.

    Only U+0020 is stripped, so a tab or a non-breaking space counts as content.
    NULL input gives NULL, which ``where`` treats as false.
    """
    return F.trim(_col(c)) != F.lit("")


def normalize_key(c: Column | str) -> Column:
    """Join key of a place name: outer ASCII spaces removed, then upper-cased.

    Accents are kept, so ``'Réunion'`` becomes ``'RÉUNION'``.
    """
    return F.upper(F.trim(_col(c)))


def parse_lenient_date(c: Column | str) -> Column:
    """Parse a ``yyyy-M-d`` date leniently; NULL when it is not a real date.

    Leading spaces, one-digit month or day and trailing non-digit text (such as
    a time) are accepted; ``2023-02-30``, ``05/01/2023`` and ``20230105`` give
    NULL. The parts are re-padded and cast, so calendar validity comes from
    Spark's own date cast.
    """
    text = _col(c).cast("string")
    year = F.regexp_extract(text, LENIENT_DATE_PATTERN, 1)
    month = F.lpad(F.regexp_extract(text, LENIENT_DATE_PATTERN, 2), 2, "0")
    day = F.lpad(F.regexp_extract(text, LENIENT_DATE_PATTERN, 3), 2, "0")
    canonical = F.concat_ws("-", year, month, day)
    return F.when(year != F.lit(""), canonical.try_cast("date"))


def parse_lenient_date_typed(c: str, data_type: str) -> Column:
    """Like :func:`parse_lenient_date`, but passes dates and timestamps through.

    CSV inference can already yield a date column; ``data_type`` is the column's
    ``simpleString`` so callers can dispatch on the schema.
    """
    if data_type == "date":
        return F.col(c)
    if data_type.startswith("timestamp"):
        return F.to_date(F.col(c))
    return parse_lenient_date(c)


def quarter_name(c: Column | str) -> Column:
    """The calendar quarter of a date, as the statistics name it: ``2024-T2``."""
    return F.concat(F.date_format(_col(c), "yyyy"), F.lit("-T"), F.quarter(_col(c)).cast("string"))


def to_double_strict(c: Column | str) -> Column:
    """Text to double when, without outer ASCII spaces, it is a plain number.

    Thousands separators (``2 998 815``), decimal commas (``1,5``), codes such
    as ``n/a`` and special words such as ``NaN`` all give NULL.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round half away from zero on the shortest decimal form of the double."""
    return F.round(_col(c), scale)


def smoothed_ratio(count: Column | str, mean: Column | str, scale: int = 4) -> Column:
    """``count / (mean + 1)`` rounded to ``scale`` decimals; NULL when mean is -1."""
    return F.round(F.try_divide(_col(count).cast("double"), _col(mean) + F.lit(1.0)), scale)


def ceil_div(total: Column | str, size: Column | str | int) -> Column:
    """Integer ceiling division for non-negative totals: 0 rows give 0 pages."""
    size_col = F.lit(size) if isinstance(size, int) else _col(size)
    return F.floor((_col(total) + size_col - F.lit(1)) / size_col).cast("long")


def loose_equals(c: Column | str, value: str) -> Column:
    """Equality that ignores case and accents (``Réunion`` matches ``reunion``).

    Compares under Spark's ICU collation ``UNICODE_CI_AI``; spaces and tabs
    still count, so ``' France'`` does not match ``'france'``.
    """
    return F.collate(_col(c).cast("string"), "UNICODE_CI_AI") == F.lit(value)


def string_member(parsed: Column | str, name: str) -> Column:
    """A member of a parsed JSON object as it is when it is a string; else NULL."""
    member = F.try_variant_get(_col(parsed), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))
