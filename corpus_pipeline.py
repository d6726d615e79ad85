"""From raw documents to token files: the stages that prepare a training corpus.

``run(spark, tables_dir)`` applies ``STAGES`` to the documents table. Each stage
takes (spark, documents, tables_dir) and returns a DataFrame, which is written as
Parquet and read again before the next one. All but the last return the columns
of documents.

Documents are told apart by id and text together. Those without an id are treated
like all others, and different texts that share an id each stay or go on their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.llm import benchmark_leaks, language_tagging, near_duplicates, source_mixing, token_files
from shardlearn.session import run_folder

#: Documents whose best language holds less of their words than this are rejected.
MIN_LANGUAGE_SHARE = 0.3


def with_row_key(documents: DataFrame) -> tuple[DataFrame, str]:
    """Add a hash of id and text that is never null, under a name that no other column has."""
    name = new_name("row_key", documents)
    return documents.withColumn(name, F.xxhash64("doc_id", "text")), name


def new_name(name: str, documents: DataFrame) -> str:
    while name in documents.columns:
        name += "_"
    return name


def identify_language(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or without a clear language."""
    model = language_tagging.fit_language_model(documents)
    keyed, key = with_row_key(documents)
    tagged = language_tagging.tag_languages(keyed, model, id_column=key)
    unclear = tagged.where(F.col("score") < MIN_LANGUAGE_SHARE).select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(unclear, key, "left_anti").select(*documents.columns)


def remove_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with 80 % of five-word shingles in common."""
    keyed, key = with_row_key(documents)
    groups = near_duplicates.near_duplicate_groups(keyed, id_column=key)
    kept = groups.where("kept").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*documents.columns)


def remove_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    keyed, key = with_row_key(documents)
    leaks = benchmark_leaks.find_benchmark_leaks(keyed, benchmark, id_column=key).select(F.col("doc_id").alias(key))
    return keyed.join(leaks.distinct(), key, "left_anti").select(*documents.columns)


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that small sources weigh more than by their size."""
    return source_mixing.mix_sources(documents).select(*documents.columns)


def write_tokens(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files in the order of ``documents``, in which copies lie apart, and return their index."""
    path = run_folder(spark, "token-files")
    place = new_name("place", documents)
    token_files.write_token_files(documents.withColumn(place, F.monotonically_increasing_id()), path,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), order_column=place)
    return token_files.token_file_index(spark, path, order_column=place)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is kept in the run's folder."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, documents, tables_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
