"""Restartable Structured Streaming versions of the counting and ingest jobs.

Each stream keeps its progress in a checkpoint folder, so a stopped query
resumes where it left off without losing or recounting input. Aggregating
streams run in update mode and upsert the changed keys' running values into
a catalog table per micro-batch; a replayed batch writes the same values
again, so the tables stay exact. The ingest stream deduplicates with Spark's
state store and writes through the exactly-once file sink.
"""
