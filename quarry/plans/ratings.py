"""Film-rating jobs: a seeded train/test split, matrix factorisation and recommendations.

The factorisation is fitted once per ratings folder on the training part of
the non-null ratings and saved in a model store under the shared folder;
the recommendation jobs load that model instead of refitting it.
"""

from __future__ import annotations

import hashlib

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators import learning as L
from quarry.session import materialize, stable_dir
from quarry.sources.catalog import replace_rows
from quarry.sources.tables import read_table, table_path

SEED = 42
TEST_FRACTION = 0.2
RANK, MAX_ITER, REG = 10, 5, 0.01


def rating_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Every rating row, unchanged, labelled 'train' or 'test' (test with probability 0.2)."""
    return L.split_part(read_table(spark, root, "movie_ratings"), TEST_FRACTION, SEED)


def _split(spark: SparkSession, root: str) -> DataFrame:
    rated = read_table(spark, root, "movie_ratings").where(F.col("rating").isNotNull())
    return materialize(L.split_part(rated, TEST_FRACTION, SEED))


def _store_key(spark: SparkSession, root: str) -> str:
    path = table_path(spark, root, "movie_ratings")
    files = spark.read.parquet(path).inputFiles()
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [path, f"{RANK}-{MAX_ITER}-{REG}-{SEED}-{TEST_FRACTION}"]
    for f in sorted(files):
        p = jvm.org.apache.hadoop.fs.Path(f)
        st = p.getFileSystem(conf).getFileStatus(p)
        parts.append(f"{f}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:20]


def rating_model(spark: SparkSession, root: str) -> ALSModel:
    """The fitted factorisation of the training ratings, from the model store or fitted now."""
    path = stable_dir(spark, "models", f"als-{_store_key(spark, root)}")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path, "metadata")
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return ALSModel.load(path)
    train = _split(spark, root).where(F.col("part") == "train")
    model = L.als(train, "user_id", "movie_id", "rating", RANK, MAX_ITER, REG, SEED)
    model.write().overwrite().save(path)
    return model


def als_rating_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Root-mean-square error of the factorisation on the 20% test ratings it can score."""
    split = _split(spark, root)
    n_train = split.where(F.col("part") == "train").count()
    model = L.als(split.where(F.col("part") == "train"), "user_id", "movie_id", "rating", RANK, MAX_ITER, REG, SEED)
    path = stable_dir(spark, "models", f"als-{_store_key(spark, root)}")
    model.write().overwrite().save(path)
    scored = model.transform(split.where(F.col("part") == "test"))
    return scored.agg(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.count(F.lit(1)).alias("n_test_scored"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
    )


_USER_RECS = "user_id int, recommendations array<struct<movie_id:int,rating:float>>"
_MOVIE_RECS = "movie_id int, recommendations array<struct<user_id:int,rating:float>>"


def _published(spark: SparkSession, df: DataFrame, name: str, schema: str) -> DataFrame:
    """Replace the rows of a standing table of JSON lines and read it back."""
    return replace_rows(df.to(StructType.fromDDL(schema)), name, "json")


def recommend_movies_for_users(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top ten predicted movies for every training user, written as JSON lines and read back."""
    recs = rating_model(spark, root).recommendForAllUsers(n)
    return _published(spark, recs, "movie_recommendations", _USER_RECS)


def recommend_users_for_movies(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top ten predicted raters for every training movie, written as JSON lines and read back."""
    recs = rating_model(spark, root).recommendForAllItems(n)
    return _published(spark, recs, "rater_recommendations", _MOVIE_RECS)


def _smallest(spark: SparkSession, root: str, col: str, k: int) -> DataFrame:
    rated = read_table(spark, root, "movie_ratings").where(F.col("rating").isNotNull())
    return rated.select(col).distinct().orderBy(col).limit(k)


def recommend_for_user_subset(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top ten movies for the three smallest user ids among the ratings."""
    recs = rating_model(spark, root).recommendForUserSubset(_smallest(spark, root, "user_id", 3), n)
    return _published(spark, recs, "user_subset_recommendations", _USER_RECS)


def recommend_for_movie_subset(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top ten likely raters for the three smallest movie ids among the ratings."""
    recs = rating_model(spark, root).recommendForItemSubset(_smallest(spark, root, "movie_id", 3), n)
    return _published(spark, recs, "movie_subset_recommendations", _MOVIE_RECS)
