"""Jobs whose results are compared with plain Python over the same tables."""

import os
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from quarry.plans import exams, models, payments, social


def table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def test_question_discrimination(spark, odd):
    answers = {tuple(r.items()) for r in table(odd, "topic_scores") if r["mode"] == 0 and r["student_id"] is not None}
    answers = [dict(r) for r in answers]
    by_student, by_topic = defaultdict(list), defaultdict(list)
    for a in answers:
        by_student[a["student_id"]].append(a["score"])
    for a in answers:
        scores = by_student[a["student_id"]]
        if len(scores) > 1:
            by_topic[a["topic_id"]].append((Fraction(a["score"]), Fraction(sum(scores) - a["score"]) / (len(scores) - 1)))
    found = {r.topic_id: r for r in exams.question_discrimination(spark, odd).collect()}
    assert found.keys() == by_topic.keys()
    for topic, pairs in by_topic.items():
        r, (x, y) = found[topic], zip(*pairs)
        assert r.n_answers == len(pairs) and r.avg_rest_score == pytest.approx(float(sum(y) / len(y)))
        if len(set(x)) == 1 or len(set(y)) == 1:
            assert r.discrimination is None
        else:
            expected = np.corrcoef(np.array(x, float), np.array(y, float))[0, 1]
            assert r.discrimination == pytest.approx(expected, abs=1e-6)


def test_influence_ranks(spark, odd):
    edges = {(r["src_id"], r["dst_id"]) for r in table(odd, "follow_edges")}
    ids = sorted({v for e in edges for v in e})
    at, n = {v: i for i, v in enumerate(ids)}, len(ids)
    links = np.zeros((n, n))
    for u, v in edges:
        links[at[v], at[u]] = u != v
    out = links.sum(axis=0)
    links = np.where(out > 0, links / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * links, np.full(n, 0.15))
    found = {r.vertex_id: r.rank for r in social.follow_influence_ranks(spark, odd).collect()}
    assert found.keys() == at.keys()
    assert np.allclose([found[v] for v in ids], exact, rtol=5e-3)


def test_order_settlement(spark, odd):
    ok = [r for r in payments.payment_parse_quarantine(spark, odd).collect() if r.status == "ok"]
    texts = {(r["topic_partition"], r["msg_offset"]): r["value"] for r in table(odd, "payment_messages")}
    paid = {texts[r.topic_partition, r.msg_offset]: r for r in ok}
    charged, refunded = defaultdict(Decimal), defaultdict(Decimal)
    for r in paid.values():
        (refunded if r.fee < 0 else charged)[r.order_code] += abs(r.fee)
    found = payments.payment_order_settlement(spark, odd).collect()
    assert {r.order_code for r in found} == {r.order_code for r in ok}
    assert sum(r.n_charges + r.n_refunds + r.n_replays for r in found) == len(ok)
    for r in found:
        assert (r.charged, r.refunded) == (charged[r.order_code], refunded[r.order_code])
        assert r.balance == r.charged - r.refunded


def test_logistic_settings(spark, odd):
    found = {r.fit_name: r for r in models.logistic_parameter_comparison(spark, odd).collect()}
    settings = {k: (r.max_iter, r.reg_param, r.threshold) for k, r in found.items()}
    assert settings == {"plain": (100, 0.0, 0.5), "base": (10, 0.01, 0.5), "override": (30, 0.1, 0.55)}
    assert found["plain"].train_log_loss <= min(r.train_log_loss for r in found.values()) + 0.01
    assert all(float(r.accuracy * r.n_test).is_integer() or abs(r.accuracy * r.n_test % 1 - 1) < 1e-9 for r in found.values())
