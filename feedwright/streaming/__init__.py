"""Structured Streaming versions of the ingest and spend jobs.

Sources are folders that files land in.  Every query keeps its progress and
state in a checkpoint folder, and every sink is either Spark's file sink
(exactly-once through its commit log) or a ``foreachBatch`` writer that
replaces its own batch's output when a batch is replayed after a restart.
"""
