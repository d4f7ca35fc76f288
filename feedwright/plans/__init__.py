"""Whole jobs.  Each public job takes ``(spark, root)``, where ``root`` is the
folder holding the input tables (one ``<name>.parquet`` per table), and returns
a DataFrame.  Jobs that publish files or tables do so before returning and
return what they published, read back."""
