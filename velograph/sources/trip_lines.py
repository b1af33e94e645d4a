"""Parsing raw trip export lines into the 13-column trip schema.

The schema is declared, never inferred: fields are bound by position. A line
is one trailing carriage return removed, split on commas with double-quoted
fields kept whole, trailing empty fields dropped. Instants must be zero-padded
real ``yyyy-MM-dd HH:mm:ss`` values (a fractional second is dropped) and
coordinates finite doubles; anything else parses to null. Validation then
names the first rule a line breaks, so every line is either a trip or a
quarantined line with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from velograph.functions.instants import parse_instant, parse_instant_millis
from velograph.functions.text import csv_fields, field
from velograph.operators.trips import TRIP_COLUMNS

INSTANT_COLUMNS = ("started_at", "ended_at")
COORDINATE_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")

# The typed trip table produced from export lines.
TRIP_SCHEMA = StructType(
    [
        StructField(c, TimestampNTZType() if c in INSTANT_COLUMNS else DoubleType() if c in COORDINATE_COLUMNS else StringType())
        for c in TRIP_COLUMNS
    ]
    + [StructField("file_name", StringType()), StructField("line_no", LongType())]
)

# Validation rules in the order they are checked.
TOO_FEW_FIELDS = "too_few_fields"
BAD_INSTANT = "bad_instant"
BAD_COORDINATE = "bad_coordinate"


def finite_double(text) -> Column:
    value = text.try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def with_fields(lines: DataFrame) -> DataFrame:
    """Adds ``_fields``, the line split by the export rules."""
    return lines.withColumn("_fields", csv_fields("line"))


def typed_columns(fields: str = "_fields") -> list[Column]:
    cols = []
    for i, name in enumerate(TRIP_COLUMNS, start=1):
        raw = field(fields, i)
        if name in INSTANT_COLUMNS:
            cols.append(parse_instant(raw).alias(name))
        elif name in COORDINATE_COLUMNS:
            cols.append(finite_double(raw).alias(name))
        else:
            cols.append(raw.alias(name))
    return cols


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Every line as the 13 typed trip columns plus file_name and line_no; bad fields are null."""
    return with_fields(lines).select(*typed_columns(), "file_name", "line_no")


def rejection_reason() -> Column:
    """The first validation rule a parsed line breaks, or null if it is a valid trip."""
    n = F.size("_fields")
    bad_instant = F.col("started_at").isNull() | F.col("ended_at").isNull()
    bad_coord = F.lit(False)
    for c in COORDINATE_COLUMNS:
        bad_coord = bad_coord | F.col(c).isNull()
    return (
        F.when(n < len(TRIP_COLUMNS), F.lit(TOO_FEW_FIELDS))
        .when(bad_instant, F.lit(BAD_INSTANT))
        .when(bad_coord, F.lit(BAD_COORDINATE))
    )


def judged_lines(lines: DataFrame) -> DataFrame:
    """Each line with its typed fields, its raw text and ``reason`` (null when valid)."""
    parsed = with_fields(lines).select("file_name", "line_no", "line", "_fields", *typed_columns())
    return parsed.withColumn("reason", rejection_reason()).drop("_fields")


def valid_trips(lines: DataFrame) -> DataFrame:
    return judged_lines(lines).where(F.col("reason").isNull()).select(*TRIP_SCHEMA.fieldNames())


def rejected_lines(lines: DataFrame) -> DataFrame:
    return judged_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def instant_texts(lines: DataFrame) -> DataFrame:
    """Lines with at least four fields: the raw start and end text, parsed instants and epoch millis."""
    df = with_fields(lines).where(F.size("_fields") >= 4)
    start, end = field("_fields", 3), field("_fields", 4)
    return df.select(
        "file_name",
        "line_no",
        start.alias("started_text"),
        end.alias("ended_text"),
        parse_instant(start).alias("started_at"),
        parse_instant(end).alias("ended_at"),
        parse_instant_millis(start).alias("started_ms"),
        parse_instant_millis(end).alias("ended_ms"),
    )
