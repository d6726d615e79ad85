"""Matrix factorization with both factor tables partitioned, and top-k recommendation.

Users differ in how they rate and items in how they are liked, so these biases are
taken out first, damped for those with few ratings; MLlib's ALS explains the rest.
Both parts fit in one vector per user and item,

    user [mean + bias, 1, p...]    item [1, bias, q...]

whose dot product is the prediction. The vectors are published as a model version,
and recommendations are made from what was published.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import key_uniform
from ..operators.cleaning import clean_ratings
from ..operators.ranking import global_row_number
from ..session import run_folder
from ..sources.model_store import ModelStore
from ..sources.tables import read_table

#: Ratings of average that each user and item starts with.
DAMPING = 8
#: Items whose vectors are broadcast at a time.
ITEM_BLOCK = 1 << 18
#: Scores that a task holds at a time.
SCORES = 1 << 22


def heldout_column() -> F.Column:
    key = F.concat(F.col("user_id").cast("string"), F.lit(":"), F.col("item_id").cast("string"))
    return key_uniform("split", key) >= F.lit(0.8)


def _indexed(biases: DataFrame, col: str) -> DataFrame:
    """Number the ids from 0, since ALS takes 32-bit numbers."""
    ranked = global_row_number(biases, [F.asc(col)], f"{col}_ix")
    return ranked.withColumn(f"{col}_ix", (F.col(f"{col}_ix") - 1).cast("int"))


def fit_factorization(ratings: DataFrame, store: ModelStore, rank: int = 4, rounds: int = 10, l2: float = 0.15, seed: int = 0) -> int:
    """Fit and publish user and item vectors of ``rank`` numbers, two of them for the biases.

    A hash of user and item holds out a fifth of the ratings (user_id, item_id,
    rating); the error on them is stored with the factors.
    """
    rated = ratings.select("user_id", "item_id", F.col("rating").cast("double").alias("rating"), heldout_column().alias("heldout"))
    rated = rated.persist(StorageLevel.MEMORY_AND_DISK)
    train = rated.where(~F.col("heldout"))
    mean = train.agg(F.avg("rating")).first()[0]
    if mean is None:
        rated.unpersist()
        raise ValueError("no ratings to train on")
    items = _indexed(train.groupBy("item_id").agg(
        (F.sum(F.col("rating") - mean) / (F.count("*") + DAMPING)).alias("item_bias")), "item_id")
    users = _indexed(train.join(items, "item_id").groupBy("user_id").agg(
        (F.sum(F.col("rating") - mean - F.col("item_bias")) / (F.count("*") + DAMPING)).alias("user_bias")), "user_id")
    rest = F.col("rating") - F.lit(mean) - F.col("item_bias") - F.col("user_bias")
    known = rated.join(items, "item_id").join(users, "user_id").withColumn("rest", rest).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = ALS(rank=rank - 2, maxIter=rounds, regParam=l2, seed=seed, userCol="user_id_ix", itemCol="item_id_ix",
                    ratingCol="rest").fit(known.where(~F.col("heldout")))
        zero = F.array(*[F.lit(0.0)] * (rank - 2))

        def side(name, ids, factors, *bias):
            vector = F.coalesce(F.col("features").cast("array<double>"), zero)
            return ids.join(factors, F.col("id") == F.col(f"{name}_id_ix"), "left").select(
                F.lit(name).alias("name"), F.col(f"{name}_id").alias("row_id"), F.concat(F.array(*bias), vector).alias("vector"))

        factors = side("user", users, model.userFactors, F.lit(mean) + F.col("user_bias"), F.lit(1.0)).unionByName(
            side("item", items, model.itemFactors, F.lit(1.0), F.col("item_bias")))
        version = store.next_version()
        store.write("factors", factors, version)
        error = (F.col("rest") - F.col("prediction")) ** 2
        errors = model.transform(known.where("heldout")).agg(
            F.sqrt(F.avg(error)).alias("heldout_rmse"), F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2)).alias("baseline_rmse"))
        return store.publish(version, history=errors.withColumn("round", F.lit(rounds)),
                             settings={"rank": rank, "rounds": rounds, "l2": l2, "damping": DAMPING})
    finally:
        known.unpersist()
        rated.unpersist()


def train_factorization_als(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """User and item vectors of four numbers, with the error on held-out ratings recorded."""
    store = ModelStore(spark, store_dir or run_folder(spark, "factorization_als"))
    version = fit_factorization(clean_ratings(read_table(spark, tables_dir, "ratings")), store)
    return store.read_version("factors", version).select(F.col("name").alias("side"), F.col("row_id").alias("id"), "vector")


# --- recommendations -------------------------------------------------------------------------------

def _best_items(ids: np.ndarray, vectors: np.ndarray, k: int):
    """The k best of a block of items (ascending ids) for each user, without those that the user has rated."""
    def run(batches):
        for batch in batches:
            users = batch.column("user_id").to_numpy()
            own = batch.column("vector").flatten().to_numpy().reshape(len(users), -1)
            rated, offsets = batch.column("rated").values.to_numpy(), batch.column("rated").offsets.to_numpy()
            step = max(SCORES // len(ids), 1)
            for start in range(0, len(users), step):
                found = []
                for i, scores in enumerate(own[start:start + step] @ vectors.T, start):
                    seen = np.searchsorted(ids, rated[offsets[i]:offsets[i + 1]])
                    seen = seen[seen < len(ids)]
                    scores[seen[np.isin(ids[seen], rated[offsets[i]:offsets[i + 1]])]] = -np.inf
                    least = np.partition(scores, -k)[-k] if k < len(scores) else -np.inf
                    best = np.flatnonzero((scores >= least) & (scores > -np.inf))
                    best = best[np.argsort(-scores[best], kind="stable")][:k]  # smaller ids first where scores are equal
                    found.append((np.full(len(best), users[i]), ids[best], scores[best]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                     names=["user_id", "item_id", "score"])
    return run


def recommend(factors: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best unrated items of every user with a vector: user_id, rank, item_id, score.

    Item vectors are broadcast in blocks of at most ``ITEM_BLOCK``, so the memory of
    a task does not depend on their number. Each block gives a user at most ``k``
    candidates, of which the best remain.
    """
    spark = factors.sparkSession
    rated = ratings.groupBy("user_id").agg(F.collect_set("item_id").alias("rated"))
    users = factors.where("name = 'user'").select(F.col("row_id").alias("user_id"), "vector").join(rated, "user_id", "left").select(
        "user_id", "vector", F.coalesce("rated", F.array().cast("array<long>")).alias("rated"))
    items = global_row_number(factors.where("name = 'item'").select(F.col("row_id").alias("item_id"), "vector"), [F.asc("item_id")], "place")
    found = None
    for first in range(0, items.count(), ITEM_BLOCK):
        block = items.where((F.col("place") > first) & (F.col("place") <= first + ITEM_BLOCK)).orderBy("place").toArrow()
        ids, vectors = block["item_id"].to_numpy(), np.array(block["vector"].to_pylist())
        best = users.mapInArrow(_best_items(ids, vectors, k), "user_id long, item_id long, score double")
        found = best if found is None else found.unionByName(best)
    if found is None:
        return spark.createDataFrame([], "user_id long, rank int, item_id long, score double")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("item_id"))  # k rows per block
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "item_id", "score")


def recommend_top_items(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ten unrated items per user from the stored factors; a model is trained only if ``store_dir`` has none."""
    store = ModelStore(spark, store_dir or run_folder(spark, "recommendations"))
    ratings = clean_ratings(read_table(spark, tables_dir, "ratings"))
    if store.latest_version() is None:
        fit_factorization(ratings, store)
    return recommend(store.read_version("factors", store.latest_version()), ratings)
