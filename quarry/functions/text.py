"""Text, key and date helpers returning Columns (JVM-side, inside codegen)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(value: str | Column, sep: str = " ") -> Column:
    """Split on a single separator character the way ``String.split`` does.

    Trailing empty pieces are dropped while leading and inner ones are kept:
    ``''`` gives ``['']``, a value of only separators gives ``[]`` and
    ``'u  v '`` gives ``['u', '', 'v']``.
    """
    v = _col(value)
    q = re.escape(sep)
    stripped = F.regexp_replace(v, f"(?:{q})+\\z", "")
    return (
        F.when(v == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, q, -1))
    )


def split_whitespace(value: str | Column) -> Column:
    """Split on each single white-space character (space, \\t, \\n, \\x0B, \\f, \\r),
    keeping leading and inner empty tokens and dropping trailing ones."""
    v = _col(value)
    ws = "[ \\t\\n\\x0B\\f\\r]"
    stripped = F.regexp_replace(v, f"{ws}+\\z", "")
    return (
        F.when(v == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ws, -1))
    )


def java_trim(value: str | Column) -> Column:
    """Strip leading and trailing characters up to U+0020, as ``String.trim`` does.

    Spark's ``trim`` strips only spaces; this also strips tabs and other
    control characters, and keeps U+3000.
    """
    return F.regexp_replace(_col(value), "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


def composite_key(*cols: str | Column, sep: str = "_") -> Column:
    """Join key parts into one text key; integers are written in decimal.

    Null parts make the key null (``concat_ws`` would silently skip them and
    let different keys collide), so callers drop null parts first.
    """
    parts = [_col(c).cast("string") for c in cols]
    joined = F.concat_ws(sep, *parts)
    any_null = None
    for p in parts:
        any_null = p.isNull() if any_null is None else (any_null | p.isNull())
    return F.when(any_null, F.lit(None).cast("string")).otherwise(joined)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_yyyymmdd(ts: str | Column) -> Column:
    """The UTC date of a timestamp as the integer ``yyyymmdd``."""
    d = utc_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def interval_start(ts: str | Column, seconds: int) -> Column:
    """Start of the ``seconds``-long interval, aligned to the epoch, holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def format_row(template: str, *cols: str | Column) -> Column:
    """Render fields into a labelled line with a printf-style template."""
    return F.format_string(template, *[_col(c) for c in cols])


def join_array(col: str | Column, sep: str = ",") -> Column:
    """Sorted array elements joined into one delimited string."""
    return F.concat_ws(sep, F.transform(F.array_sort(_col(col)), lambda x: x.cast("string")))


def intersect_arrays(a: str | Column, b: str | Column) -> Column:
    """Sorted common elements of two set-valued arrays."""
    return F.array_sort(F.array_intersect(_col(a), _col(b)))


def point_struct(srid: int, x: str | Column, y: str | Column, z: str | Column) -> Column:
    """A 3-D point struct with a type tag and SRID; no spatial maths."""
    return F.struct(
        F.lit("point-3d").alias("type"),
        F.lit(srid).alias("srid"),
        _col(x).cast("double").alias("x"),
        _col(y).cast("double").alias("y"),
        _col(z).cast("double").alias("z"),
    )


def decode_utf8(col: str | Column) -> Column:
    """Binary UTF-8 payload to text; ``F.encode(col, 'UTF-8')`` goes back."""
    return _col(col).cast("string")
