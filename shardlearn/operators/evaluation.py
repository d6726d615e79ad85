"""Model quality metrics as distributed aggregations.

The exact AUC counts, for each distinct score, the negatives with a lower
score; the running count comes from a range-partitioned sort (see
``ranking.totals_before``), never from a window over all rows in one task.
The approximate AUC needs no sort: scores fall into quantile buckets found by
a sketch, and only pairs inside one bucket are counted as half.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.losses import logistic_loss
from .ranking import grouped_totals_before, totals_before


def auc(scored: DataFrame, score: str = "margin", label: str = "label") -> DataFrame:
    """One row: n, n_positive, auc (ties count one half; null if a class is absent)."""
    per_score = scored.groupBy(F.col(score).alias("_s")).agg(
        F.count("*").alias("n"),
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
    ).withColumn("neg", F.col("n") - F.col("pos"))
    ranked = totals_before(per_score, "_s", ["neg"])
    tot = ranked.agg(
        F.sum("n").alias("n"), F.sum("pos").alias("n_positive"), F.sum("neg").alias("n_negative"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_before") + F.col("neg") / F.lit(2.0))).alias("_w"),
    )
    pairs = F.col("n_positive").cast("double") * F.col("n_negative").cast("double")
    return tot.select(
        F.coalesce("n", F.lit(0).cast("long")).alias("n"),
        F.coalesce("n_positive", F.lit(0).cast("long")).alias("n_positive"),
        F.when(pairs > 0, F.col("_w") / pairs).alias("auc"),
    )


def approx_auc(scored: DataFrame, score: str = "margin", label: str = "label", buckets: int = 1000) -> DataFrame:
    """AUC from equal-mass score buckets; within-bucket pairs count one half.

    The error is at most sum_b pos_b*neg_b / (2*P*N), about n^2/(8*buckets*P*N).
    """
    probs = [i / buckets for i in range(1, buckets)]
    q = scored.agg(F.percentile_approx(score, probs, buckets * 10).alias("q")).first().q or [0.0]  # no rows, no quantiles
    splits = [float("-inf")] + sorted(set(float(v) for v in q)) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=score, outputCol="_b").transform(
        scored.select(F.col(score).cast("double").alias(score), label))
    per = bucketed.groupBy("_b").agg(
        F.count("*").alias("n"),
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
    ).withColumn("neg", F.col("n") - F.col("pos"))
    # At most `buckets` rows, so one ordered window is small.
    w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("neg_before", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    tot = per.agg(
        F.sum("n").alias("n"), F.sum("pos").alias("n_positive"), F.sum("neg").alias("n_negative"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_before") + F.col("neg") / F.lit(2.0))).alias("_w"),
    )
    pairs = F.col("n_positive").cast("double") * F.col("n_negative").cast("double")
    return tot.select(
        F.coalesce("n", F.lit(0).cast("long")).alias("n"),
        F.coalesce("n_positive", F.lit(0).cast("long")).alias("n_positive"),
        F.when(pairs > 0, F.col("_w") / pairs).alias("auc_est"),
    )


def auc_by_group(margins: DataFrame, group: str) -> DataFrame:
    """AUC per group with ties one half, from per-group counts below each distinct score."""
    per_score = margins.groupBy(group, "margin").agg(
        F.count(F.when(F.col("label") == 1.0, 1)).alias("pos"),
        F.count(F.when(F.col("label") != 1.0, 1)).alias("neg"))
    ranked = grouped_totals_before(per_score, group, "margin", "neg")
    tot = ranked.groupBy(group).agg(
        F.sum("pos").alias("p"), F.sum("neg").alias("q"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / F.lit(2.0))).alias("_w"))
    pairs = F.col("p").cast("double") * F.col("q").cast("double")
    return tot.select(group, F.when(pairs > 0, F.col("_w") / pairs).alias("auc"))


def classification_summary(margins: DataFrame, label: str = "label") -> DataFrame:
    """One row: n, n_positive, accuracy (prediction 1 when margin > 0), log_loss."""
    m, y = F.col("margin"), F.col(label)
    pred = F.when(m > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return margins.agg(
        F.count("*").alias("n"),
        F.sum(F.when(y == 1, 1).otherwise(0)).cast("long").alias("n_positive"),
        F.avg(F.when(pred == y, 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(logistic_loss(m, y)).alias("log_loss"),
    )


def classification_report(margins: DataFrame, label: str = "label") -> DataFrame:
    """n, n_positive, auc, accuracy, log_loss in one row."""
    a = auc(margins, "margin", label).select(F.lit(1).alias("_one"), "auc")
    s = classification_summary(margins, label).withColumn("_one", F.lit(1))
    return s.join(a, "_one").select("n", "n_positive", "auc", "accuracy", "log_loss")


def regression_report(predicted: DataFrame, target: str = "target", prediction: str = "margin") -> DataFrame:
    """One row: n, rmse, mae, r2 (null when the targets have no spread)."""
    e = F.col(target) - F.col(prediction)
    agg = predicted.agg(
        F.count("*").alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("sse"), (F.var_pop(target) * F.count("*")).alias("sst"),
    )
    return agg.select(
        "n", F.sqrt("mse").alias("rmse"), "mae",
        F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"),
    )
