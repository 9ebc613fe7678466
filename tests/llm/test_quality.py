import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import jobs, quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_stored_documents(spark, sf001, stored_documents):
    found = {r.doc_id: r for r in jobs.document_quality(spark, sf001).collect()}
    assert {i: tuple(r)[1:7] for i, r in found.items()} == {i: plain_counts(t) for i, t in stored_documents}
    assert not any(r.kept and r.base_failed for r in found.values())
    good, bad = [], []
    for r in spark.read.parquet(f"{sf001}/labels.parquet").collect():
        if r.doc_id in found and not found[r.doc_id].base_failed:
            (good if r.quality else bad).append(found[r.doc_id].kept)
    assert np.mean(good) > 0.99 and np.mean(bad) < 0.05


def test_chi_squared():
    assert quality._chi_squared(0.95, 4) == pytest.approx(9.488, rel=0.01)
    assert quality._chi_squared_share(9.488, 4) == pytest.approx(0.95, abs=0.002)


def made_up_text(seed, noise=""):
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeinorst", k=draw.randint(2, 9))) + noise for _ in range(draw.randint(80, 400))]
    return "A" + " ".join(words) + "."


def test_outliers_go_though_a_third_of_a_group_is_junk(spark, documents):
    rows = [(i, made_up_text(i, "$#" if i % 3 == 0 else ""), "hot" if i % 2 else "b") for i in range(400)]
    rows += [(1000, made_up_text(7), None), (1001, None), (1002, ""), (None, made_up_text(8), "hot"), (1, rows[1][1], "hot")]
    found = quality.keep_good_documents(documents(rows))
    assert found.columns == documents(rows).columns
    kept = Counter((r.doc_id, r.text) for r in found.collect())
    assert kept == Counter((i, t) for i, t, *_ in rows if t and "$#" not in t)


def test_few_rows_and_empty_table(spark, documents):
    assert quality.keep_good_documents(documents([])).count() == 0
    assert quality.keep_good_documents(documents([(1, "too short")])).count() == 0
    clash = spark.createDataFrame([(1, made_up_text(1), "en", "a", 5, 6)], "doc_id long, text string, lang string, source string, n_words int, x int")
    assert quality.keep_good_documents(clash).collect()[0].n_words == 5
