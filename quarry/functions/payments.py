"""Parsing of raw payment messages.

A message is accepted when its value is a JSON object whose ``orderCode`` is
a JSON string, whose ``fee`` is a JSON number or a string holding a decimal
number, and whose ``sendTime`` is a JSON integer or a string holding an
integer.  Key order, spacing and extra fields do not matter.  The JSON is
parsed once into Spark's VARIANT type, which keeps each field's JSON type and
the full decimal text of numbers, so the checks stay JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEE_TYPE = "decimal(28,6)"

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def payment_fields(value: str | Column, fee_type: str = FEE_TYPE) -> Column:
    """Struct ``(order_code, fee, send_time, ok)`` parsed from a payment message value.

    ``fee`` is rounded half up to the scale of ``fee_type``; a fee too large
    for it is a parse failure, and so is a time out of range.  ``send_time`` reads ``sendTime`` as epoch
    milliseconds.  For a message that is not ok the three fields are null.
    """
    raw = F.col(value) if isinstance(value, str) else value
    v = F.try_parse_json(raw)
    root_type = F.schema_of_variant(v)
    code = F.try_variant_get(v, "$.orderCode", "variant")
    fee = F.try_variant_get(v, "$.fee", "variant")
    send = F.try_variant_get(v, "$.sendTime", "variant")
    code_t = F.schema_of_variant(code)
    fee_t = F.schema_of_variant(fee)
    send_t = F.schema_of_variant(send)
    fee_text = F.try_variant_get(fee, "$", "string")
    send_text = F.try_variant_get(send, "$", "string")

    fee_is_number = fee_t.startswith("DECIMAL") | fee_t.isin(*_INT_TYPES, "DOUBLE", "FLOAT")
    fee_is_text = (fee_t == "STRING") & fee_text.rlike("^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$")
    fee_val = F.when(fee_is_number | fee_is_text, fee_text.try_cast(fee_type))

    send_is_int = send_t.isin(*_INT_TYPES) | ((send_t == "STRING") & send_text.rlike("^[+-]?[0-9]+$"))
    send_ms = F.when(send_is_int, send_text.try_cast("bigint"))

    # the parser stops at the end of the first value, so a whole value must also fit inside others
    whole = (
        F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"v":'), raw, F.lit("}"))).isNotNull()
        & (F.size(F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]"))), "$", "array<variant>")) == 1)
    )
    send_time = F.timestamp_micros(F.call_function("try_multiply", send_ms, F.lit(1000)))

    ok = (
        root_type.startswith("OBJECT")
        & whole
        & (code_t == "STRING")
        & fee_val.isNotNull()
        & send_time.isNotNull()
    )
    ok = F.coalesce(ok, F.lit(False))
    order_code = F.try_variant_get(code, "$", "string")
    return F.struct(
        F.when(ok, order_code).alias("order_code"),
        F.when(ok, fee_val).alias("fee"),
        F.when(ok, send_time).alias("send_time"),
        F.when(ok, send_ms).alias("send_ms"),
        ok.alias("ok"),
    )


def parse_payments(messages: DataFrame, fee_type: str = FEE_TYPE) -> DataFrame:
    """Add ``order_code``, ``fee``, ``send_time``, ``send_ms`` and ``status`` to raw messages."""
    p = payment_fields("value", fee_type)
    return (
        messages.withColumn("__p", p)
        .select(
            "*",
            F.col("__p.order_code").alias("order_code"),
            F.col("__p.fee").alias("fee"),
            F.col("__p.send_time").alias("send_time"),
            F.col("__p.send_ms").alias("send_ms"),
            F.when(F.col("__p.ok"), "ok").otherwise("quarantined").alias("status"),
        )
        .drop("__p")
    )
