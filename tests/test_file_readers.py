"""Spark file readers and writers on real files in a temporary folder."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from feedwright.sources.files import read_csv

HEADER = "name,lname,age"
SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("lname", T.StringType()),
                       T.StructField("age", T.IntegerType())])


def write_files(root, folder, count, header=HEADER, rows=499):
    os.makedirs(os.path.join(root, folder), exist_ok=True)
    for i in range(count):
        with open(os.path.join(root, folder, f"part{i}.csv"), "w") as fh:
            fh.write(header + "\n")
            for r in range(rows):
                fh.write(f"n{r},l{r},{20 + r % 50}\n")


def test_many_folders_read_as_one_table(spark, tmp_path):
    root = str(tmp_path)
    write_files(root, "north", 2)
    write_files(root, "south", 2)
    df = read_csv(spark, [f"{root}/north/*.csv", f"{root}/south/*.csv"], schema=SCHEMA, header=True)
    assert df.count() == 1996
    assert df.where(F.col("name") == "name").count() == 0


def test_reordered_header_raises_instead_of_misreading(spark, tmp_path):
    root = str(tmp_path)
    write_files(root, "a", 1)
    write_files(root, "b", 1, header="lname,name,age")
    with pytest.raises(Exception):
        read_csv(spark, [f"{root}/a/*.csv", f"{root}/b/*.csv"], schema=SCHEMA, header=True).collect()


def test_inferred_types_without_schema(spark, tmp_path):
    root = str(tmp_path)
    write_files(root, "a", 1, rows=5)
    df = read_csv(spark, f"{root}/a", header=True)
    assert dict(df.dtypes) == {"name": "string", "lname": "string", "age": "int"}
