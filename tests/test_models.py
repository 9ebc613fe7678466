"""Model and rating jobs: laws from their definitions and brute-force checks."""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from quarry.plans import models, ratings
from tests.oracle import assert_same


def vectors(root, labelled=False):
    rows = pq.read_table(os.path.join(root, "embeddings.parquet")).to_pylist()
    out = []
    for r in rows:
        e = r["embedding"]
        if e is None or len(e) != 64 or any(x is None or math.isnan(x) for x in e):
            continue
        if labelled and r["label"] is None:
            continue
        out.append(r)
    return out


def test_kmeans(spark, odd):
    rows = models.kmeans_embeddings(spark, odd).collect()
    vs = {r["vec_id"]: np.array(r["embedding"], dtype=float) for r in vectors(odd)}
    assert {r.vec_id for r in rows} == set(vs)
    centres = {r.cluster: np.array(r.centre) for r in rows}
    assert len(centres) == 2
    for r in rows:
        d = {c: float(((vs[r.vec_id] - m) ** 2).sum()) for c, m in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9


def test_label_silhouette(spark, odd):
    data = vectors(odd, labelled=True)
    X = np.array([r["embedding"] for r in data], dtype=float)
    y = np.array([r["label"] for r in data])
    D = ((X[:, None, :] - X[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(X)):
        own = y == y[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = D[i, own].sum() / (own.sum() - 1)
        b = min(D[i, y == c].mean() for c in set(y) if c != y[i])
        s.append((b - a) / max(a, b))
    r = models.label_silhouette(spark, odd).first()
    assert r.n_vectors == len(X)
    assert math.isclose(r.silhouette, float(np.mean(s)), rel_tol=1e-6, abs_tol=1e-9)


def test_correlation(spark, odd):
    X = np.array([r["embedding"] for r in vectors(odd)], dtype=float)
    exp = np.corrcoef(X, rowvar=False)
    got = {(r.i, r.j): r.r for r in models.embedding_correlation(spark, odd).collect()}
    assert len(got) == 64 * 64
    for (i, j), v in got.items():
        assert math.isclose(v, exp[i, j], rel_tol=1e-6, abs_tol=1e-9)


def test_logistic(spark, odd):
    rows = models.logistic_elastic_net(spark, odd).collect()
    classes = {r["label"] for r in vectors(odd, labelled=True)}
    assert {(r["class"], r.feature) for r in rows} == {(c, f) for c in classes for f in range(-1, 64)}
    assert all(math.isfinite(r.coefficient) for r in rows)
    assert sum(r.coefficient == 0 for r in rows if r.feature >= 0) > len(rows) / 2


@pytest.mark.parametrize("job", [models.random_forest_embeddings, models.decision_tree_embeddings])
def test_trees(spark, odd, job):
    rows = job(spark, odd).collect()
    data = {r["vec_id"]: r["label"] for r in vectors(odd, labelled=True)}
    ids = [r.vec_id for r in rows]
    assert len(ids) == len(set(ids)) and set(ids) <= set(data)
    assert 0.15 * len(data) <= len(ids) <= 0.45 * len(data)
    assert all(r.label == data[r.vec_id] and r.predicted_label in set(data.values()) for r in rows)


def test_quality(spark, odd):
    rows = models.document_quality_classifier(spark, odd).collect()
    assert rows
    assert all(0 <= r.probability <= 1 and r.prediction == int(r.probability > 0.5) for r in rows)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_subject_one_hot(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(models.subject_index_one_hot(spark, root), root, models.SUBJECT_INDEX_ONE_HOT_SQL)


def test_split(spark, odd):
    rows = ratings.rating_train_test_split(spark, odd).collect()
    n = pq.read_metadata(os.path.join(odd, "movie_ratings.parquet")).num_rows
    assert len(rows) == n
    t = sum(r.part == "test" for r in rows)
    assert abs(t - 0.2 * n) <= 5 * math.sqrt(0.16 * n) + 1


def test_als_and_recs(spark, sf0001):
    r = ratings.als_rating_rmse(spark, sf0001).first()
    assert r.n_train > 0 and 0 <= r.rmse < 4.5
    users = ratings.recommend_movies_for_users(spark, sf0001).collect()
    assert len({u.user_id for u in users}) == len(users)
    for u in users:
        scores = [x.rating for x in u.recommendations]
        assert scores == sorted(scores, reverse=True) and len(scores) <= 10
    movies = ratings.recommend_users_for_movies(spark, sf0001).collect()
    assert len({m.movie_id for m in movies}) == len(movies)
    sub = ratings.recommend_for_user_subset(spark, sf0001).collect()
    ids = sorted(u.user_id for u in users)
    assert all(s.user_id in ids[:3] or s.user_id < ids[0] for s in sub) and len(sub) <= 3
    assert len(ratings.recommend_for_movie_subset(spark, sf0001).collect()) <= 3


def test_als_scores_are_factor_dot_products(spark, sf0001):
    model = ratings.rating_model(spark, sf0001)
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    recs = ratings.recommend_movies_for_users(spark, sf0001).collect()
    for r in recs[:20]:
        for e in r.recommendations:
            assert math.isclose(e.rating, float(users[r.user_id] @ items[e.movie_id]), rel_tol=1e-4, abs_tol=1e-4)
        others = sorted((float(users[r.user_id] @ v) for v in items.values()), reverse=True)
        assert math.isclose(r.recommendations[-1].rating, others[len(r.recommendations) - 1], rel_tol=1e-4, abs_tol=1e-4)


def test_reloaded_pipeline_predicts_the_same(spark):
    import tempfile

    from quarry.operators import learning as L

    # made-up short texts with a clear quality signal
    rows = [(i, ("good clear text " * (1 + i % 3)) if i % 2 else ("spam spam buy now " * (1 + i % 3)), float(i % 2)) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, text string, label double")
    df = L.hashed_terms(df, "text", num_features=64)
    model = L.text_classifier(df, "label", max_iter=20, reg=0.01)
    direct = {r.id: (r.prediction, tuple(r.probability)) for r in model.transform(df).collect()}
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    reloaded = {r.id: (r.prediction, tuple(r.probability)) for r in L.score_saved_model(model, path, df).collect()}
    assert direct == reloaded
    assert all(abs(sum(p) - 1) < 1e-9 for _, p in direct.values())
    assert all(pred == float(i % 2) for i, (pred, _) in direct.items())


def test_naive_bayes_learns_separable_fixture(spark):
    from quarry.operators import intent as I

    # made-up abstracted questions: two intents with disjoint words, one question left unlabelled
    rows = [(i, "nm 评分 多少" if i % 2 == 0 else "nnt 生日 哪天", float(i % 2)) for i in range(1, 21)]
    rows.append((99, "nm 评分", None))
    df = spark.createDataFrame(rows, "question_id long, abstract string, label double")
    vocab = I.vocabulary(df)
    model = I.train_intent(df, vocab, df.where("label IS NOT NULL"))
    got = {r.question_id: r.predicted for r in I.predict_intent(model, df).collect()}
    assert all(got[i] == float(i % 2) for i in range(1, 21)) and got[99] == 0.0
