"""Structured Streaming jobs: asynchronous updates, ingest, scoring and online learning.

Every job writes through ``foreachBatch`` into folders keyed by the batch id,
so a replayed micro-batch overwrites exactly what it wrote before, and it
records a batch as complete only after its data is written. Progress lives in
a checkpoint folder, so a stopped job resumes where it left off.
"""
