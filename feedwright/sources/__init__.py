"""Readers.  Feeds arrive as text lines (one row per line with its file name and
line number); the readers here turn lines into typed rows with native Spark
expressions, and also wrap Spark's file, JSON, ORC, Parquet and JDBC sources."""
