"""Read-side operators over a published mart: filters, pages and page totals.

Pages are placed by a total order (the mart's grain as tie-breakers), so every
row has exactly one place and pages are disjoint and cover the mart. A single
page is a distributed count plus a top-k; :func:`all_pages` numbers every row
range by range, so no task holds the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labormart.functions.expressions import ceil_div, loose_equals
from labormart.operators.reuse import checkpointed
from labormart.operators.running import number_rows

DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100

# Total order of the top-jobs mart: country, rank, then the rest of its grain.
TOP_JOBS_ORDER = ("country", "rank_in_country", "job_title", "work_type")


def check_page_args(page: int, page_size: int) -> None:
    """Raise ``ValueError`` for a page below 1 or a size outside 1..100."""
    if not isinstance(page, int) or page < 1:
        raise ValueError(f"page must be an integer >= 1, got {page!r}")
    if not isinstance(page_size, int) or not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be an integer from 1 to {MAX_PAGE_SIZE}, got {page_size!r}")


def filter_optional(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Exact equality filter, skipped when ``value`` is ``None`` or ``''``."""
    if value is None or value == "":
        return df
    return df.where(F.col(column) == F.lit(value))


def filter_loose(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Filter ignoring case and accents; skipped when ``value`` is ``None`` or ``''``."""
    if value is None or value == "":
        return df
    return df.where(loose_equals(column, value))


def _ordering(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order]


def page_of(df: DataFrame, order: Sequence[Column | str], page: int = 1, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One ordered page with ``total`` and ``total_pages`` repeated on each row.

    Page ``p`` of size ``s`` holds places ``(p-1)*s+1`` to ``p*s``; a page past
    the end is empty. The input (a mart) is checkpointed once, then the total is
    a distributed count and the page is ``orderBy`` + ``offset`` + ``limit``,
    which plans as a top-k where each task keeps at most ``p*s`` rows, so no
    task ever holds the whole table and the mart's inputs are read once.
    """
    check_page_args(page, page_size)
    df = checkpointed(df)
    total = df.count()
    pages = (total + page_size - 1) // page_size
    rows = df.orderBy(*_ordering(order)).offset((page - 1) * page_size).limit(page_size)
    return rows.select(
        *df.columns, F.lit(total).cast("long").alias("total"), F.lit(pages).cast("long").alias("total_pages")
    )


def all_pages(df: DataFrame, order: Sequence[Column | str], page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Every row with its ``page`` and ``position`` under ``order``."""
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be from 1 to {MAX_PAGE_SIZE}, got {page_size!r}")
    cols = df.columns
    numbered = number_rows(df, _ordering(order), "_place")
    place0 = F.col("_place") - F.lit(1)
    return numbered.orderBy("_place").select(
        *cols,
        (F.floor(place0 / page_size) + 1).cast("int").alias("page"),
        (F.pmod(place0, F.lit(page_size)) + 1).cast("int").alias("position"),
    )


def page_totals(df: DataFrame, key: str, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Per ``key``: row count ``total`` and ``total_pages`` for ``page_size``."""
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be from 1 to {MAX_PAGE_SIZE}, got {page_size!r}")
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("total"))
    return counts.select(key, "total", ceil_div("total", page_size).alias("total_pages"))
