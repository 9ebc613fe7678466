"""Payment jobs against a plain-Python parse of the same messages."""

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from quarry.plans import payments
from quarry.streaming.payments import ok_payments, parsed_messages

FEE_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
INT_TEXT = re.compile(r"^[+-]?[0-9]+$")


def parse(value):
    try:
        obj = json.loads(value, parse_float=Decimal)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    code, fee, send = obj.get("orderCode"), obj.get("fee"), obj.get("sendTime")
    if not isinstance(code, str):
        return None
    if isinstance(fee, bool) or fee is None:
        return None
    if isinstance(fee, str):
        if not FEE_TEXT.match(fee):
            return None
        fee = Decimal(fee)
    elif not isinstance(fee, (int, Decimal)):
        return None
    fee = Decimal(fee).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    if abs(fee) >= Decimal(10) ** 22:
        return None
    if isinstance(send, bool):
        return None
    if isinstance(send, str) and INT_TEXT.match(send):
        send = int(send)
    if not isinstance(send, int):
        return None
    return code, fee, send


@pytest.fixture(scope="module")
def messages(odd):
    rows = pq.read_table(os.path.join(odd, "payment_messages.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic_partition"], r["msg_offset"]), r)
    return [dict(r, parsed=parse(r["value"])) for r in seen.values()]


def test_parse_quarantine(spark, odd, messages):
    got = {(r.topic_partition, r.msg_offset): r for r in payments.payment_parse_quarantine(spark, odd).collect()}
    assert len(got) == len(messages)
    for m in messages:
        g = got[(m["topic_partition"], m["msg_offset"])]
        if m["parsed"] is None:
            assert g.status == "quarantined" and g.fee is None and g.order_code is None
        else:
            code, fee, send = m["parsed"]
            assert (g.status, g.order_code, g.fee) == ("ok", code, fee)
            assert int(g.send_time.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) == send


def _epoch(ts):
    return ts.replace(tzinfo=dt.timezone.utc).timestamp() if ts.tzinfo is None else ts.timestamp()


def test_batch_totals(spark, odd, messages):
    exp = defaultdict(lambda: [Decimal(0), 0])
    for m in messages:
        if m["parsed"]:
            b = int(_epoch(m["msg_timestamp"])) // 5 * 5
            exp[b][0] += m["parsed"][1]
            exp[b][1] += 1
    got = {int(_epoch(r.batch_start)): [r.fee_total, r.n_payments] for r in payments.payment_batch_totals(spark, odd).collect()}
    assert got == dict(exp)


def test_sliding_totals(spark, odd, messages):
    exp = defaultdict(lambda: [Decimal(0), 0])
    for m in messages:
        if m["parsed"]:
            t = _epoch(m["msg_timestamp"])
            last = int(t // 3 * 3)
            for s in range(last - 9, last + 1, 3):
                exp[s][0] += m["parsed"][1]
                exp[s][1] += 1
    got = {int(_epoch(r.window_start)): [r.fee_total, r.n_payments] for r in payments.payment_sliding_totals(spark, odd).collect()}
    assert got == dict(exp)


def test_order_cells(spark, odd, messages):
    last = {}
    for m in sorted(messages, key=lambda m: (m["msg_timestamp"], m["topic_partition"], m["msg_offset"])):
        if m["parsed"]:
            last[m["parsed"][0]] = m["parsed"]
    exp = {}
    for code, (_, fee, send) in last.items():
        exp[(code, "fee")] = f"{fee:.6f}"
        exp[(code, "sendTime")] = str(send)
    got = {(r.row_key, r.qualifier): r.value for r in payments.payment_order_cells(spark, odd).collect()}
    assert got == exp


def test_archive_and_republish(spark, odd, messages):
    arch = payments.payment_raw_archive(spark, odd).collect()
    assert sorted((r.topic_partition, r.msg_offset, r.value) for r in arch) == sorted(
        (m["topic_partition"], m["msg_offset"], m["value"]) for m in messages
    )
    pub = Counter((r.key, r.value) for r in payments.payment_republish(spark, odd).collect())
    assert pub == Counter((m["parsed"][0], m["value"]) for m in messages if m["parsed"])


def test_daily_summary(spark, odd, messages):
    days = defaultdict(list)
    for m in messages:
        days[dt.datetime.fromtimestamp(_epoch(m["msg_timestamp"]), dt.timezone.utc).date()].append(m)
    got = {r.day: r for r in payments.payment_daily_summary(spark, odd).collect()}
    assert set(got) == set(days)
    for d, ms in days.items():
        ok = [m for m in ms if m["parsed"]]
        r = got[d]
        assert (r.n_messages, r.n_ok, r.n_quarantined) == (len(ms), len(ok), len(ms) - len(ok))
        assert r.n_orders == len({m["parsed"][0] for m in ok})
        assert r.fee_total == (sum(m["parsed"][1] for m in ok) if ok else None)


def test_refunds_by_day(spark, odd, messages):
    days = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    for m in messages:
        if not m["parsed"]:
            continue
        d = days[dt.datetime.fromtimestamp(_epoch(m["msg_timestamp"]), dt.timezone.utc).date()]
        fee = m["parsed"][1]
        if fee < 0:
            d[2] += 1
            d[3] += fee
        else:
            d[0] += 1
            d[1] += fee
    got = {r.day: [r.n_charges, r.charge_total, r.n_refunds, r.refund_total] for r in payments.payment_refunds_by_day(spark, odd).collect()}
    exp = {k: [v[0], v[1] if v[0] else None, v[2], v[3] if v[2] else None] for k, v in days.items()}
    assert got == exp


def test_filters_on_payments_do_not_parse_again(spark):
    """Messages made up for the test: without a text or an offset, and one sent again with another text."""
    paid = '{"orderCode": "A", "fee": %s, "sendTime": 1}'
    rows = [(1, 1, paid % -60), (1, 1, paid % 5), (1, 2, None), (1, 2, paid % -7), (1, None, paid % 8), (1, None, paid % -9), (2, 1, "{"), (2, 2, "")]
    messages = spark.createDataFrame(rows, "topic_partition int, msg_offset long, value string").coalesce(1)
    refunds = ok_payments(messages).where("fee < 0")
    assert [(r.topic_partition, r.msg_offset, r.fee) for r in refunds.collect()] == [(1, 1, -60)]
    assert sorted(map(str, parsed_messages(messages, parse_first=True).collect())) == sorted(map(str, parsed_messages(messages).collect()))
    filters = [line for line in refunds._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("parseJson" in line for line in filters)
