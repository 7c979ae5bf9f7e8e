"""Column expressions used by the jobs; all are built-in Spark expressions (no Python UDFs)."""

from parcelstar.functions.features import canonical_features
from parcelstar.functions.ids import md5_key
from parcelstar.functions.nested import first_owner, year_field
from parcelstar.functions.timestamps import (
    calendar_parts,
    month_name,
    parse_sale_ts,
    sale_date_reason,
)

__all__ = [
    "calendar_parts",
    "canonical_features",
    "first_owner",
    "md5_key",
    "month_name",
    "parse_sale_ts",
    "sale_date_reason",
    "year_field",
]
