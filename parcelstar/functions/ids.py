"""Stable 64-bit integer keys from provider ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_key(text: Column | str) -> Column:
    """First 15 hex digits of the MD5 of the UTF-8 text, read as a non-negative bigint.

    Sixty bits keep the value positive and identical across runs and engines.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.conv(F.substring(F.md5(t.cast("binary")), 1, 15), 16, 10).cast("bigint")
