"""Access to the nested fields of a property record without ever raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_owner(owner: Column | str = "owner") -> Column:
    """First element of ``owner.names``; null for a null owner, null or empty list."""
    o = F.col(owner) if isinstance(owner, str) else owner
    return F.get(o.getField("names"), 0)


def year_field(year_map: Column | str, year: str | Column, field: str) -> Column:
    """``map[year].field``; null when the map, the year or the field is missing."""
    m = F.col(year_map) if isinstance(year_map, str) else year_map
    key = F.lit(year) if isinstance(year, str) else year
    return F.try_element_at(m, key).getField(field)
