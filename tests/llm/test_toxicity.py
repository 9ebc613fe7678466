import zlib

import numpy as np
import pytest

from quarry.llm import jobs, toxicity


def test_held_out_accuracy(spark, sf01):
    rows = {r.doc_id: r for r in jobs.toxicity_scores(spark, sf01).collect()}
    assert len(rows) == spark.read.parquet(f"{sf01}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in rows.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows.values())
    labels = [(r.toxic, rows[r.doc_id]) for r in spark.read.parquet(f"{sf01}/labels.parquet").collect() if r.doc_id in rows]
    toxic, called = (np.array(x) == 1 for x in zip(*[(t, r.predicted) for t, r in labels if r.held_out]))
    assert (toxic & called).sum() / toxic.sum() > 0.65
    assert (toxic & called).sum() / called.sum() > 0.6


def made_up_texts(n, word=None):
    draw = np.random.default_rng(n + bool(word))
    texts = []
    for _ in range(n):
        words = ["".join(draw.choice(list("aeilmnorst"), 6)) for _ in range(60)]
        if word:
            words[int(draw.integers(60))] = word
        texts.append(" ".join(words).encode())
    return texts


def test_gaps_and_inserted_characters_are_tolerated():
    # "blockhead" stands for an insult in these made-up texts
    model = toxicity.train(made_up_texts(80, "blockhead"), made_up_texts(160), 0.3)
    assert model.scores(made_up_texts(50)).max() < 0.3 < 0.9 < model.scores(made_up_texts(50, "Blockhead!")).min()
    clean, gapped = (model.worst_words(made_up_texts(50, w))[:, 0] for w in ("notable", "bl.ockhe_ad"))
    assert gapped.min() > 2 * clean.max()


def test_kernel_counts_gapped_subsequences():
    codes = {}
    for weight, found in toxicity._subsequences(toxicity._classes(b"abcxd")):
        for c in found.tolist():
            codes[c] = codes.get(c, 0) + weight
    code = sum(v << s for v, s in zip((1, 2, 3, 4), (15, 10, 5, 0)))
    assert codes[code] == pytest.approx(toxicity.GAP_WEIGHT)


def test_odd_rows(spark, documents):
    rows = documents([(1, None), (None, ""), (2, "word " * 100_000), (2, "\0 \n"), (3, "Ж漢字 é")])
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (None, 1), (9, None)], "doc_id long, toxic int")
    model = toxicity.train_on_labels(rows, labels)
    scored = toxicity.score_documents(rows.withColumnRenamed("n_chars", "score_"), model, ["doc_id", "score_"]).collect()
    assert len(scored) == 5 and all(0 <= r.score <= 1 for r in scored)
    unlabelled = toxicity.train_on_labels(rows, labels.limit(0))
    assert {round(r.score, 4) for r in toxicity.score_documents(rows, unlabelled, ["doc_id"]).collect()} == {0.0}
    assert toxicity.score_documents(rows.limit(0), model, ["doc_id"]).count() == 0
