import random

from quarry.llm.periodic import collapse_runs


def plain_runs(words, least=12):
    """All runs, by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_text(rng):
    """Words made up for the test, most of them with a passage that repeats, some with a flaw in it."""
    letters = rng.choice(["a", "ab", "abc", "abcdefghijklmnopqrst"])
    words = [rng.choice(letters) for _ in range(rng.choice([0, 1, 11, 30, 200]))]
    if len(words) > 5 and rng.random() < 0.7:
        start = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - start) // 2))
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        if rng.random() < 0.4:
            words[rng.randrange(len(words))] = "flaw"
    return words


def check(rows, texts):
    assert len(rows) == len(texts)
    for row in rows:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.n_words == len(words)
        assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_same_runs_as_plain_search(spark):
    rng = random.Random(3)
    texts = {i: rng.choice([" ", "\n", " \t"]).join(made_text(rng)) for i in range(400)}
    texts |= {400: None, 401: "", 402: " \n ", 403: "é 中 " * 9, 404: "\u00a0x y  " * 6, 405: "  a" * 12, 406: "a " * 11}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    check(collapse_runs(rows, ["doc_id"]).collect(), texts)


def test_long_texts_copies_and_clashing_columns(spark):
    rng = random.Random(4)
    passage = " ".join(str(rng.randrange(5000)) for _ in range(50_000))
    rows = [(1, passage, "x", 1)] * 2 + [(2, f"{passage} {passage} end", "x", 1), (None, "w " * 100_000, None, None)]
    found = collapse_runs(spark.createDataFrame(rows, "runs long, body string, n_words string, text long"), ["runs"], "body")
    rows = found.toDF("key", "n_words", "runs", "collapsed_text").collect()
    assert [(r.key, r.n_words, len(r.collapsed_text.split())) for r in rows if r.key != 2] == [(1, 50_000, 50_000)] * 2 + [(None, 100_000, 1)]
    assert [tuple(run) for r in rows if r.key == 2 for run in r.runs] == [(0, 100_000, 50_000)]


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert collapse_runs(rows, ["doc_id"]).collect() == []
