"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times whose mean is the repetition
rate of its source. The number comes from a hash of the document's id, put
through the inverse of the Poisson distribution, so a run can be repeated and
needs no state. The copies are then shuffled globally by another hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rates of at most this many sources are broadcast, so that the texts need not be shuffled to meet them.
BROADCAST_SOURCES = 10_000
#: Sources are weighted by their size to this power: 1 keeps the proportions, 0 makes all sources equal.
SIZE_POWER = 0.7


def source_rates(documents: DataFrame, weights: dict[str | None, float] | None = None, size_power: float = SIZE_POWER,
                 total_rate: float = 1.0, source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Mean repetitions per document of each source, one row per source (mix_source, mix_rate).

    The mixture has ``total_rate`` times the bytes of the input, of which each
    source gets its weight's share. Sources that ``weights`` doesn't name get 0.
    """
    sizes = documents.groupBy(F.col(f"`{source_column}`").alias("mix_source")).agg(
        F.sum(F.coalesce(F.octet_length(F.col(f"`{text_column}`").cast("string")), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(size_power))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("mix_source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    sizes = sizes.withColumn("weight", weight)
    total = sizes.agg(F.sum("size"), F.sum("weight"), F.count("*")).first()
    scale = total_rate * (total[0] or 0.0) / (total[1] or 1.0)
    rates = sizes.select("mix_source", (F.col("weight") / F.col("size") * F.lit(scale)).alias("mix_rate"))
    return F.broadcast(rates) if total[2] <= BROADCAST_SOURCES else rates


def poisson_steps(rate: str) -> Column:
    """The Poisson distribution function at 0, 1, 2 ... until what is left is below double precision."""
    return F.expr(f"""
        CASE WHEN {rate} > 0 THEN aggregate(
            sequence(1, CAST(ceil({rate} + 12 * sqrt({rate}) + 20) AS INT)),
            named_struct('log_p', -{rate}, 'upto', exp(-{rate}), 'steps', array(exp(-{rate}))),
            (s, k) -> named_struct(
                'log_p', s.log_p + ln({rate}) - ln(k),
                'upto', s.upto + exp(s.log_p + ln({rate}) - ln(k)),
                'steps', array_append(s.steps, s.upto + exp(s.log_p + ln({rate}) - ln(k)))),
            s -> s.steps) END""")


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None, size_power: float = SIZE_POWER,
                total_rate: float = 1.0, seed: int = 0, copy_column: str = "copy", id_column: str = "doc_id",
                source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights, in random order.

    Returns the columns of ``documents`` and ``copy_column``, which numbers a
    document's copies from 1 and replaces a column of that name. Without
    ``weights``, a source weighs its size in bytes to the power ``size_power``.

    A null source is a source of its own. A null or empty text counts one byte. A
    null id draws by its text instead. Rows that share an id are repeated equally
    often. An empty table gives an empty one.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != copy_column])  # apart from the columns made here
    own = F.coalesce(F.col(f"`{id_column}`").cast("long"), F.xxhash64(F.col(f"`{text_column}`")))
    drawn = documents.select(kept.alias("document"), F.col(f"`{source_column}`").alias("source"), own.alias("own"))
    rates = source_rates(documents, weights, size_power, total_rate, source_column, text_column)
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "own"), 11) / F.lit(float(1 << 53))
    repeats = F.size(F.filter("mix_steps", lambda step: step <= F.col("uniform")))
    mixed = (drawn.withColumn("uniform", uniform).join(rates, F.col("source").eqNullSafe(F.col("mix_source")))
             .withColumn("mix_steps", poisson_steps("mix_rate")).where("mix_steps IS NOT NULL")
             .select("document", "own", repeats.alias("repeats")).where("repeats > 0")
             .select("document", "own", F.explode(F.sequence(F.lit(1), "repeats")).alias("copy"))
             .withColumn("order", F.xxhash64(F.lit(seed + 1), "own", "copy")))
    return mixed.repartition("order").sortWithinPartitions("order").select("document.*", F.col("copy").alias(copy_column))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, mixed so that small sources weigh more than by their size."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
