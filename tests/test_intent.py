"""Intent jobs against a plain-Python greedy segmenter and naive Bayes."""

import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from quarry.operators import intent as I
from quarry.plans import intent

NUM = re.compile(r"[0-9]+(\.[0-9]+)?")


def load(root):
    q = pq.read_table(os.path.join(root, "film_questions.parquet")).to_pylist()
    lex = pq.read_table(os.path.join(root, "film_lexicon.parquet")).to_pylist()
    best = {}
    for r in lex:
        tag = "nr" if r["tag"].startswith("nr") else r["tag"]
        if tag not in ("nm", "nr", "ng") or not r["term"]:
            continue
        rank = {"nm": 0, "nr": 1, "ng": 2}[tag]
        if r["term"] not in best or rank < best[r["term"]][0]:
            best[r["term"]] = (rank, tag)
    return q, {k: v[1] for k, v in best.items()}


def segment(text, lex, maxlen):
    out, p = [], 0
    while p < len(text):
        c = text[p]
        if c.isspace() or c == "　":
            p += 1
            continue
        hit = None
        for n in range(min(maxlen, len(text) - p), 0, -1):
            if text[p:p + n] in lex:
                hit = (text[p:p + n], lex[text[p:p + n]])
                break
        if hit is None:
            m = NUM.match(text, p)
            hit = (m.group(0), "x") if m else (c, None)
        out.append(hit)
        p += len(hit[0])
    return out


def abstract(terms):
    toks, slots, persons = [], dict.fromkeys(I.SLOTS), 0
    for w, t in terms:
        if t in ("nm", "x", "ng"):
            toks.append(t)
            slots[t] = w
        elif t == "nr":
            if persons < 2:
                s = "nnt" if persons == 0 else "nnr"
                toks.append(s)
                slots[s] = w
            else:
                toks.append(w)
            persons += 1
        else:
            toks.append(w)
    return " ".join(toks), slots


@pytest.fixture(scope="module")
def truth(sf001):
    q, lex = load(sf001)
    maxlen = max(len(t) for t in lex)
    seg = {r["question_id"]: segment(r["text"], lex, maxlen) for r in q}
    ab = {k: abstract(v) for k, v in seg.items()}
    return q, seg, ab


def test_tags(spark, sf001, truth):
    _, seg, _ = truth
    got = {}
    for r in intent.tag_question_entities(spark, sf001).collect():
        got.setdefault(r.question_id, []).append((r.pos, r.word, r.tag))
    exp = {k: [(i, w, t) for i, (w, t) in enumerate(v)] for k, v in seg.items() if v}
    assert {k: sorted(v) for k, v in got.items()} == exp


def test_abstract(spark, sf001, truth):
    _, _, ab = truth
    got = {r.question_id: (r.abstract, {s: r[s] for s in I.SLOTS}) for r in intent.abstract_questions(spark, sf001).collect()}
    assert got == ab


def _nb_truth(q, ab, train_ids, test_ids):
    labelled = {r["question_id"]: r["label"] for r in q if r["label"] is not None}
    vocab = sorted({t for k in labelled for t in ab[k][0].split(" ")})
    index = {t: i for i, t in enumerate(vocab)}
    vec = {k: sorted({index[t] for t in ab[k][0].split(" ") if t in index}) for k in ab}
    classes = sorted({labelled[k] for k in train_ids})
    n = len(train_ids)
    V = len(vocab)
    prior, theta = {}, {}
    for c in classes:
        members = [k for k in train_ids if labelled[k] == c]
        prior[c] = math.log((len(members) + 1) / (n + len(classes)))
        T = Counter(j for k in members for j in vec[k])
        tot = sum(T.values())
        theta[c] = (T, tot)
    def predict(k):
        best = None
        for c in classes:
            T, tot = theta[c]
            s = prior[c] + sum(math.log((T[j] + 1) / (tot + V)) for j in vec[k])
            if best is None or s > best[0] + 1e-12:
                best = (s, c)
        return best[1]
    return vocab, vec, {k: predict(k) for k in test_ids}, labelled


def test_vectors(spark, sf001, truth):
    q, _, ab = truth
    vocab, vec, _, _ = _nb_truth(q, ab, [], [])
    got = {r.question_id: list(r.indices) for r in intent.question_vocabulary_vectors(spark, sf001).collect()}
    assert got == vec


def test_accuracy(spark, sf001, truth):
    q, _, ab = truth
    labelled = [r["question_id"] for r in q if r["label"] is not None]
    train = [k for k in labelled if k % 5 != 0]
    test = [k for k in labelled if k % 5 == 0]
    _, _, pred, lab = _nb_truth(q, ab, train, test)
    r = intent.intent_model_accuracy(spark, sf001).first()
    assert r.n_test == len(test)
    assert r.n_correct == sum(pred[k] == lab[k] for k in test)


def test_fill(spark, sf001, truth):
    # made-up templates for two intents, to exercise slot filling
    templates = spark.createDataFrame([(0.0, ["nm", "rating"]), (11.0, ["nnt", "nnr", "films", "x"])], "label double, template array<string>")
    q, _, ab = truth
    got = {r.question_id: r.filled for r in intent.fill_question_templates(spark, sf001, templates).collect()}
    tmap = {0.0: ["nm", "rating"], 11.0: ["nnt", "nnr", "films", "x"]}
    for r in q:
        if r["label"] is None:
            continue
        t = tmap.get(r["label"])
        slots = ab[r["question_id"]][1]
        exp = None if t is None else [slots[x] if x in slots and slots[x] is not None else x for x in t]
        assert got[r["question_id"]] == exp


def test_tagging_long_numbers_and_spaces(spark):
    # made-up lexicon and questions: a long number across the scan window, spaces, overlaps
    lexicon = spark.createDataFrame(
        [("功夫", "nm", 5), ("功夫熊猫", "nm", 3), ("成龙", "nr", 9), ("成龙", "ng", 1), ("喜剧", "ng", 2), ("张三", "nrf", 1)],
        "term string, tag string, frequency int",
    )
    texts = {
        1: "功夫熊猫的评分是8.5吗？",
        2: "成龙　和 张三演过喜剧",
        3: "9" * 2000 + ".25分",
        4: "1" * 1021 + ".7x",
        5: "   ",
    }
    q = spark.createDataFrame(list(texts.items()), "question_id long, text string")
    got = {r.question_id: [(t.word, t.tag) for t in r.terms] for r in I.tag_terms(q, lexicon).collect()}
    lex = {"功夫": "nm", "功夫熊猫": "nm", "成龙": "nr", "喜剧": "ng", "张三": "nr"}
    assert got == {k: segment(v, lex, 4) for k, v in texts.items()}
