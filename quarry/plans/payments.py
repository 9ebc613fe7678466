"""Payment feed jobs: parsing with quarantine, batch and sliding totals, per-order cells,
a raw archive, republishing and a daily summary.

The streaming jobs replay ``payment_messages`` as a stream unless ``source``
gives another stream of the same columns (for example
``streaming.io.stream_kafka_source``); ``out`` fixes the job's folder so a
later call resumes from its checkpoint.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.payments import parse_payments
from quarry.functions.text import utc_date
from quarry.session import run_dir
from quarry.sources.tables import read_table, table_path
from quarry.streaming import io
from quarry.streaming import payments as P


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return io.table_stream(spark, table_path(spark, root, "payment_messages"))


def payment_parse_quarantine(
    spark: SparkSession, root: str, *, source: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Parse the payment stream into order code, fee and send time; set aside unparsable messages.

    Parsed payments and quarantined raw messages go to two folders, one
    batch folder per micro-batch; both are read back with their status.
    """
    out = out or run_dir(spark, "payment-parse")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.persist()
        io.write_batch(
            parsed.where(F.col("status") == "ok").select(
                "topic_partition", "msg_offset", "order_code", "fee", "send_time"
            ),
            f"{out}/parsed",
            batch_id,
        )
        io.write_batch(
            parsed.where(F.col("status") != "ok").select(*io.PAYMENT_COLUMNS), f"{out}/quarantine", batch_id
        )
        parsed.unpersist()

    io.run_available(P.parsed_messages((source if source is not None else _messages(spark, root))).writeStream.foreachBatch(per_batch), f"{out}/checkpoint")
    ok = io.read_batches(
        spark, f"{out}/parsed",
        StructType.fromDDL("topic_partition int, msg_offset bigint, order_code string, fee decimal(28,6), send_time timestamp"),
    ).select("topic_partition", "msg_offset", "order_code", "fee", "send_time", F.lit("ok").alias("status"))
    bad = io.read_batches(
        spark, f"{out}/quarantine",
        StructType.fromDDL("topic_partition int, msg_offset bigint, msg_key string, value string, msg_timestamp timestamp"),
    ).select(
        "topic_partition", "msg_offset", F.lit(None).cast("string").alias("order_code"),
        F.lit(None).cast("decimal(28,6)").alias("fee"), F.lit(None).cast("timestamp").alias("send_time"),
        F.lit("quarantined").alias("status"),
    )
    return ok.unionByName(bad)


def payment_batch_totals(
    spark: SparkSession, root: str, *, source: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Fee total and count of ok payments per five-second arrival batch.

    Totals are written with each micro-batch and not kept as state; what several micro-batches wrote for
    one batch is added when it is read.
    """
    out = out or run_dir(spark, "payment-batches")
    ok = P.ok_payments(source if source is not None else _messages(spark, root))
    io.stream_transform(ok, lambda batch, _: P.batch_totals(batch), f"{out}/sink", f"{out}/checkpoint")
    parts = io.read_batches(
        spark, f"{out}/sink", StructType.fromDDL("batch_start timestamp, fee_total decimal(38,6), n_payments bigint")
    )
    return parts.groupBy("batch_start").agg(F.sum("fee_total").alias("fee_total"), F.sum("n_payments").alias("n_payments"))


def stream_payment_refund_alerts(
    spark: SparkSession, root: str, threshold: int = 50, *, source: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Every refund above ``threshold`` with its order code's refund total at the end of its five-second batch.

    Totals are kept as state, so a later call with the same ``out`` goes on from them.
    """
    out = out or run_dir(spark, "refund-alerts")
    alerts = P.refund_alerts(source if source is not None else _messages(spark, root), Decimal(threshold))
    with io.state_in_rocksdb(spark):
        io.run_available(alerts.writeStream.foreachBatch(io.batch_writer(f"{out}/alerts")), f"{out}/checkpoint")
    return io.read_latest(spark, f"{out}/alerts", StructType.fromDDL(P.ALERT_SCHEMA), ["topic_partition", "msg_offset"]).select(
        *StructType.fromDDL(P.ALERT_SCHEMA).names
    )


def payment_sliding_totals(
    spark: SparkSession, root: str, *, source: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Fee total of the last twelve seconds of payments, every three seconds."""
    out = out or run_dir(spark, "payment-sliding")
    io.update_to_batches(P.sliding_totals((source if source is not None else _messages(spark, root))), f"{out}/sink", f"{out}/checkpoint")
    return io.read_latest(
        spark, f"{out}/sink",
        StructType.fromDDL("window_start timestamp, window_end timestamp, fee_total decimal(38,6), n_payments bigint"),
        ["window_start", "window_end"],
    )


def payment_order_cells(
    spark: SparkSession, root: str, *, source: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Latest fee and send time of every order code, kept as ``cf`` cells fed by the stream."""
    out = out or run_dir(spark, "payment-cells")
    latest = P.latest_by_order((source if source is not None else _messages(spark, root)))
    writer = latest.writeStream.outputMode("update").foreachBatch(
        io.batch_writer(f"{out}/cells", lambda batch, _: P.order_cells(batch))
    )
    io.run_available(writer, f"{out}/checkpoint")
    return io.read_latest(
        spark, f"{out}/cells", StructType.fromDDL("row_key string, family string, qualifier string, value string"),
        ["row_key", "family", "qualifier"],
    )


def payment_raw_archive(
    spark: SparkSession, root: str, *, source: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Every raw message archived once to Parquet, exactly once across restarts."""
    out = out or run_dir(spark, "payment-archive")
    io.stream_sink_parquet(P.dedupe_messages((source if source is not None else _messages(spark, root))), f"{out}/archive", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/archive").select(*io.PAYMENT_COLUMNS)


def payment_republish(
    spark: SparkSession, root: str, *, source: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Ok payments forwarded to a downstream topic keyed by order code, value unchanged.

    The downstream topic here is a Parquet folder written exactly once per
    record; ``io.stream_sink_kafka`` publishes the same records to Kafka.
    """
    out = out or run_dir(spark, "payment-republish")
    records = P.ok_payments((source if source is not None else _messages(spark, root))).select(F.col("order_code").alias("key"), "value")
    io.stream_sink_parquet(records, f"{out}/topic", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/topic").select("key", "value")


def payment_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: messages, ok and quarantined counts, distinct ok orders and fee total."""
    msgs = read_table(spark, root, "payment_messages").dropDuplicates(P.MESSAGE_KEY)
    parsed = parse_payments(msgs).withColumn("day", utc_date("msg_timestamp"))
    ok = F.col("status") == "ok"
    return parsed.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(ok).alias("n_ok"),
        F.count_if(~ok).alias("n_quarantined"),
        F.count_distinct(F.when(ok, F.col("order_code"))).alias("n_orders"),
        F.sum(F.when(ok, F.col("fee"))).cast("decimal(38,6)").alias("fee_total"),
    )


def payment_refunds_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, ok payments split into charges (fee >= 0) and refunds (fee < 0): counts and totals.

    Messages are parsed and de-duplicated as in the other payment jobs; a
    total is null when its side has no payment.
    """
    msgs = read_table(spark, root, "payment_messages").dropDuplicates(P.MESSAGE_KEY)
    ok = parse_payments(msgs).where(F.col("status") == "ok").withColumn("day", utc_date("msg_timestamp"))
    refund = F.col("fee") < 0
    return ok.groupBy("day").agg(
        F.count_if(~refund).alias("n_charges"),
        F.sum(F.when(~refund, F.col("fee"))).cast("decimal(38,6)").alias("charge_total"),
        F.count_if(refund).alias("n_refunds"),
        F.sum(F.when(refund, F.col("fee"))).cast("decimal(38,6)").alias("refund_total"),
    )


PAYMENT_RAW_ARCHIVE_SQL = """
SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset, msg_key, value, msg_timestamp
FROM payment_messages
"""


def payment_order_settlement(spark: SparkSession, root: str) -> DataFrame:
    """What every order code was charged and refunded, with payments that were sent twice counted once.

    Ok messages with the same text are one payment; the others are replays, whatever their offset.
    """
    ok = parse_payments(read_table(spark, root, "payment_messages").dropDuplicates(P.MESSAGE_KEY)).where(F.col("status") == "ok")
    payments = ok.groupBy("value", "order_code", "fee", "send_time").agg((F.count(F.lit(1)) - 1).alias("replays"))
    refund = F.col("fee") < 0

    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,6)")

    settled = payments.groupBy("order_code").agg(
        F.count_if(~refund).alias("n_charges"),
        total(F.when(~refund, F.col("fee"))).alias("charged"),
        F.count_if(refund).alias("n_refunds"),
        total(F.when(refund, -F.col("fee"))).alias("refunded"),
        F.sum("replays").alias("n_replays"),
        F.max("send_time").alias("last_send_time"),
    )
    balance = (F.col("charged") - F.col("refunded")).cast("decimal(38,6)").alias("balance")
    return settled.select("order_code", "n_charges", "charged", "n_refunds", "refunded", balance, "n_replays", "last_send_time")
