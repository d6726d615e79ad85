"""shardlearn: distributed machine learning on Spark DataFrames.

Training data, model parameters, gradient pushes and model versions are all
DataFrames. Data-parallel trainers aggregate per-round sufficient statistics
over partitioned examples; model-parallel trainers keep the weight table
distributed and read or update it with joins; asynchronous updates arrive
through Structured Streaming and are published as versions of a parameter log.

Layout:
    sources/    declared table schemas, batch and stream readers, the model store
    functions/  column expressions: key hashing, losses, dense algebra
    operators/  DataFrame -> DataFrame building blocks
    plans/      table-level jobs: read tables, compose operators, train, publish
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
