"""JDBC option wiring, checked with a stand-in reader (no database needed)."""

from feedwright.sources import jdbc


class FakeRow(dict):
    def __getitem__(self, k):
        return dict.__getitem__(self, k)


class FakeFrame:
    def __init__(self, opts):
        self.opts = opts

    def first(self):
        return FakeRow(lo=3, hi=14999)


class FakeReader:
    def __init__(self, log):
        self.log, self.opts = log, {}

    def format(self, fmt):
        self.opts["format"] = fmt
        return self

    def options(self, **kw):
        self.opts.update(kw)
        return self

    def load(self):
        self.log.append(dict(self.opts))
        return FakeFrame(self.opts)


class FakeSession:
    def __init__(self):
        self.log = []

    @property
    def read(self):
        return FakeReader(self.log)


def test_partitioned_read_takes_bounds_from_the_table_when_not_given():
    spark = FakeSession()
    jdbc.read_jdbc_partitioned(spark, "jdbc:x", "custs", "custid", 3, properties={"user": "u"})
    bounds, read = spark.log
    assert bounds["query"] == "SELECT MIN(custid) AS lo, MAX(custid) AS hi FROM custs"
    assert (read["lowerBound"], read["upperBound"], read["numPartitions"], read["partitionColumn"]) == ("3", "15000", "3", "custid")
    assert read["dbtable"] == "custs" and read["user"] == "u" and read["format"] == "jdbc"


def test_partitioned_read_uses_given_bounds_and_query_read_pushes_sql():
    spark = FakeSession()
    jdbc.read_jdbc_partitioned(spark, "jdbc:x", "custs", "custid", 3, lower=1, upper=15000)
    (read,) = spark.log
    assert (read["lowerBound"], read["upperBound"]) == ("1", "15000")
    jdbc.read_jdbc_query(spark, "jdbc:x", "SELECT * FROM (SELECT * FROM custs WHERE transactamt > 10000) t WHERE custid > 3")
    assert "transactamt > 10000" in spark.log[-1]["query"]
