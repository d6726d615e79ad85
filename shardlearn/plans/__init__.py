"""Table-level jobs. Each takes (spark, tables_dir, ...) and returns a DataFrame.

``tables_dir`` is the folder holding the training tables as ``{name}.parquet``.
Jobs that publish results take an output folder; when none is given they use a
new run folder under the session's ``spark.checkpoint.dir``.
"""
