"""Numeric vertex ids derived from string keys.

Some graph tools need numeric vertex ids and derive them from a station id
with the Java string hash: h = 31 * h + c over the UTF-16 code units c,
taken as an unsigned 32-bit value. Distinct ids can collide under it, which is
why the graph operators here key vertices by their natural string id instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MOD = 4294967296  # 2^32


def java_string_hash_unsigned(text) -> Column:
    """Unsigned 32-bit Java ``String.hashCode`` of a string column, as bigint."""
    text = F.col(text) if isinstance(text, str) else text
    units = F.hex(F.encode(text, "UTF-16BE"))
    n = F.length(units) / 4
    idx = F.sequence(F.lit(0), (n - 1).cast("int"))
    return F.when(F.length(units) == 0, F.lit(0).cast("bigint")).otherwise(
        F.aggregate(
            idx,
            F.lit(0).cast("bigint"),
            lambda h, i: (h * 31 + F.conv(F.substring(units, i * 4 + 1, 4), 16, 10).cast("bigint")) % _MOD,
        )
    )
