"""Strict parsing of the feed's ISO sale-date text and calendar parts of the result.

The feed's format is ``yyyy-MM-ddTHH:mm:ss.<1-9 fraction digits><offset>`` where the offset is
``Z``, ``+HH:MM`` or ``+HHMM``. Anything else (date-only text, no fraction, blanks,
``not-a-date``, day ``0000-00-00``, impossible dates) is not a sale instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape of a sale-date text.
SALE_TS_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,9}(Z|[+-]\d{2}:?\d{2})$"
# Same shape without the fraction: reported separately as a near miss.
NO_FRACTION_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})$"
DATE_ONLY_SHAPE = r"^\d{4}-\d{2}-\d{2}$"

_PARSE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSSSSXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_ts(text: Column | str) -> Column:
    """UTC instant of a strict ISO sale-date text, else null (never raises).

    The shape is checked first; offsets are rewritten to ``+HH:MM`` and the strict datetime
    parser rejects impossible calendar values. Fractions beyond microseconds are cut.
    """
    t = _col(text)
    offset_norm = F.regexp_replace(F.regexp_replace(t, r"Z$", "+00:00"), r"([+-]\d{2})(\d{2})$", "$1:$2")
    parsed = F.try_to_timestamp(offset_norm, F.lit(_PARSE_PATTERN))
    return F.when(t.rlike(SALE_TS_SHAPE), parsed)


def sale_date_reason(text: Column | str) -> Column:
    """Why a sale-date text gives no instant: missing, blank, date_only, no_fraction, invalid."""
    t = _col(text)
    return (F.when(t.isNull(), F.lit("missing"))
            .when(t.isin("", " "), F.lit("blank"))
            .when(t.rlike(DATE_ONLY_SHAPE), F.lit("date_only"))
            .when(t.rlike(NO_FRACTION_SHAPE), F.lit("no_fraction"))
            .otherwise(F.lit("invalid")))


def month_name(date_col: Column | str) -> Column:
    """Full English month name (``August``)."""
    return F.date_format(_col(date_col), "MMMM")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """UTC date, year, month, month name and quarter of an instant (session zone is UTC)."""
    d = F.to_date(_col(ts))
    return {
        "lastSaleDate": d,
        "year": F.year(d),
        "month": F.month(d),
        "monthName": month_name(d),
        "quarter": F.quarter(d),
    }
