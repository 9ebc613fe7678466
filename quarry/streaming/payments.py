"""Streaming jobs over the payment topic ``(topic_partition, msg_offset, msg_key, value, msg_timestamp)``.

A message delivered twice (same partition and offset) counts once; the
de-duplication is a streaming operator, bounded by a watermark on arrival
time when one is given.  Arrival time stands for processing time, so batch
and window boundaries are intervals of ``msg_timestamp``.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from decimal import Decimal, localcontext
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from quarry.functions.payments import parse_payments
from quarry.functions.text import interval_start

MESSAGE_KEY = ["topic_partition", "msg_offset"]


def dedupe_messages(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """One row per (partition, offset).

    Without ``watermark`` every key ever seen is kept in state (exact for any
    redelivery delay); with one, e.g. ``'2 hours'``, keys older than the
    watermark are evicted and state stays bounded.
    """
    if watermark:
        return messages.withWatermark("msg_timestamp", watermark).dropDuplicatesWithinWatermark(MESSAGE_KEY)
    return messages.dropDuplicates(MESSAGE_KEY)


def parsed_messages(messages: DataFrame, watermark: str | None = None, parse_first: bool = False) -> DataFrame:
    """De-duplicated messages with ``order_code``, ``fee``, ``send_time``, ``send_ms`` and ``status``.

    With ``parse_first`` the fields are worked out before the de-duplication, for jobs that filter by them.
    Filters stay above it and read the finished fields; they would otherwise repeat the parsing for every use.
    """
    if parse_first:
        return dedupe_messages(parse_payments(messages), watermark)
    return parse_payments(dedupe_messages(messages, watermark))


def ok_payments(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    return parsed_messages(messages, watermark, parse_first=True).where(F.col("status") == "ok")


def batch_totals(ok: DataFrame, seconds: int = 5) -> DataFrame:
    """Fee total and count of the ok payments of a micro-batch per ``seconds``-long arrival batch.

    A batch without ok payments has no row; one that is cut across micro-batches has a row from each.
    """
    return ok.groupBy(F.window("msg_timestamp", f"{seconds} seconds").alias("w")).agg(
        F.sum("fee").alias("fee_total"), F.count(F.lit(1)).alias("n_payments")
    ).select(F.col("w.start").alias("batch_start"), "fee_total", "n_payments")


def sliding_totals(messages: DataFrame, size: str = "12 seconds", slide: str = "3 seconds", watermark: str | None = None) -> DataFrame:
    """Fee total and count of ok payments per sliding arrival window; each payment
    lies in size/slide windows and late payments count in their own windows."""
    ok = ok_payments(messages, watermark)
    return ok.groupBy(F.window("msg_timestamp", size, slide).alias("w")).agg(
        F.sum("fee").alias("fee_total"), F.count(F.lit(1)).alias("n_payments")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "fee_total", "n_payments")


def latest_by_order(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """Per order code, the fee and send time of its last message in (arrival, partition, offset) order."""
    ok = ok_payments(messages, watermark)
    return ok.groupBy("order_code").agg(
        F.max_by(F.struct("fee", "send_ms"), F.struct("msg_timestamp", "topic_partition", "msg_offset")).alias("last")
    ).select("order_code", F.col("last.fee").alias("fee"), F.col("last.send_ms").alias("send_ms"))


def order_cells(latest: DataFrame) -> DataFrame:
    """Cells ``cf:fee`` (six decimals) and ``cf:sendTime`` (epoch ms) under each order code."""
    return latest.select(
        F.col("order_code").alias("row_key"),
        F.explode(
            F.array(
                F.struct(F.lit("fee").alias("qualifier"), F.col("fee").cast("string").alias("value")),
                F.struct(F.lit("sendTime").alias("qualifier"), F.col("send_ms").cast("string").alias("value")),
            )
        ).alias("c"),
    ).select("row_key", F.lit("cf").alias("family"), "c.qualifier", "c.value")


ALERT_SCHEMA = (
    "batch_start timestamp, topic_partition int, msg_offset bigint, order_code string, refund decimal(28,6), refund_total decimal(38,6)"
)
_Alert = Row("batch_start", "topic_partition", "msg_offset", "order_code", "refund", "refund_total")


class RefundTotals(StatefulProcessor):
    """Keeps the refunds of an order code by arrival interval and reports each large one with the total so far.

    A refund that arrives after later intervals were reported raises their totals, so their alerts are
    reported again; the last report of a message counts.
    """

    def __init__(self, threshold: Decimal):
        self.threshold = threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "batch_start timestamp, total decimal(38,6)")
        self.refunds = handle.getMapState("refunds", "batch_start timestamp", "amount decimal(38,6)")
        self.alerts = handle.getMapState("alerts", "topic_partition int, msg_offset bigint", "batch_start timestamp, refund decimal(28,6)")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        with localcontext(prec=60):
            new: dict[datetime, Decimal] = {}
            alerts: list[tuple[datetime, int, int, Decimal]] = []
            for row in rows:
                new[row.batch_start] = new.get(row.batch_start, Decimal(0)) + row.refund
                if row.refund > self.threshold:
                    alerts.append((row.batch_start, row.topic_partition, row.msg_offset, row.refund))
                    self.alerts.updateValue((row.topic_partition, row.msg_offset), (row.batch_start, row.refund))
            for start, amount in new.items():
                known = self.refunds.getValue((start,)) if self.refunds.containsKey((start,)) else (Decimal(0),)
                self.refunds.updateValue((start,), (known[0] + amount,))
            first = min(new)
            reported, total = self.last.get() if self.last.exists() else (None, Decimal(0))
            if reported is not None and first <= reported:
                # totals from the first changed interval on are worked out again
                amounts = {start: amount for (start,), (amount,) in self.refunds.iterator()}
                total = sum((amount for start, amount in amounts.items() if start < first), Decimal(0))
                new = {start: amount for start, amount in amounts.items() if start >= first}
                alerts = [(start, *message, refund) for message, (start, refund) in self.alerts.iterator() if start >= first]
            totals = {}
            for start in sorted(new):
                total = totals[start] = total + new[start]
            self.last.update((max(new), total))
            for start, partition, offset, refund in alerts:
                yield _Alert(start, partition, offset, key[0], refund, totals[start])

    def close(self) -> None:
        pass


def refund_alerts(messages: DataFrame, threshold: Decimal, seconds: int = 5, watermark: str | None = None) -> DataFrame:
    """Refunds above ``threshold`` with the order code's refund total up to the end of their interval."""
    refunds = ok_payments(messages, watermark).where(F.col("fee") < 0).select(
        "order_code", interval_start("msg_timestamp", seconds).alias("batch_start"), "topic_partition", "msg_offset", (-F.col("fee")).cast("decimal(28,6)").alias("refund")
    )
    return refunds.groupBy("order_code").transformWithState(RefundTotals(threshold), ALERT_SCHEMA, "Append", "None")
