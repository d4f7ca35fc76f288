"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and a job
``(spark, root) -> DataFrame`` that applies it to the tables below ``root``.
"""
