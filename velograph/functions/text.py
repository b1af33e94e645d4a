"""Splitting raw text lines into fields with built-in expressions.

The rules follow the export formats: trip exports are comma-separated with
optional double-quoted fields; user files are comma-separated without quoting;
edge files separate two ids with single spaces. In every format, trailing empty
fields are dropped, so ``a,b,,`` has two fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a comma: a double-quoted run and what follows it, or anything up to the next comma.
CSV_FIELD_PATTERN = r',("[^"]*"[^,]*|[^,]*)'
# A decimal long with no sign, as user ids are written.
UNSIGNED_DECIMAL = r"^[0-9]+\z"
# A decimal long with an optional sign, as edge ids are read.
SIGNED_DECIMAL = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_empty(fields) -> Column:
    """Remove empty strings at the end of an array of fields."""
    fields = _col(fields)
    last_filled = F.array_position(F.reverse(F.transform(fields, lambda f: f != "")), True)
    keep = F.when(last_filled == 0, F.lit(0)).otherwise(F.size(fields) - last_filled + 1)
    return F.slice(fields, 1, keep)


def strip_carriage_return(line) -> Column:
    return F.regexp_replace(_col(line), r"\r\z", "")


def csv_fields(line) -> Column:
    """Fields of a trip export line: one trailing CR removed, quotes honoured and stripped."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), strip_carriage_return(line)), F.lit(CSV_FIELD_PATTERN), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2), F.substring(f, F.lit(2), F.length(f) - 2)
        ).otherwise(f),
    )
    return drop_trailing_empty(unquoted)


def comma_fields(line) -> Column:
    """Fields of a user line: plain comma split, trailing empty fields dropped."""
    return drop_trailing_empty(F.split(_col(line), ",", -1))


def space_fields(line) -> Column:
    """Fields of an edge line: split on single spaces, trailing empty fields dropped."""
    return drop_trailing_empty(F.split(_col(line), " ", -1))


def field(fields, i: int) -> Column:
    """1-based field ``i``, or null when the line has fewer fields."""
    return F.get(_col(fields), i - 1)


def decimal_long(text, *, signed: bool) -> Column:
    """The text as a bigint if it is a plain decimal that fits; null otherwise."""
    text = _col(text)
    return F.when(text.rlike(SIGNED_DECIMAL if signed else UNSIGNED_DECIMAL), text.try_cast("bigint"))
