"""Property tests over generated feed lines: each example is one Spark job
over a batch of generated lines."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwright.functions.text import normalize_name
from feedwright.plans import customers as C
from feedwright.sources.delimited import reject_lines, split_lines

FIELD = st.one_of(
    st.sampled_from(["", " ", "7", "-3", "+12", "007", "4O", "45.5", "2147483648", "Pilot", "Actor", "a b", "\t"]),
    st.text(alphabet=string.ascii_letters + string.digits + " -\t", max_size=6),
)
LINE = st.one_of(
    st.lists(FIELD, min_size=0, max_size=8).map(",".join),
    st.sampled_from(["trailer:3", "", "custid,custfname,custlname,custage,custprofession"]),
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=40))
def test_accepted_plus_rejected_is_every_line(make_lines, lines):
    df = make_lines(lines)
    assert split_lines(df).count() + reject_lines(df).count() == len(lines)


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=40))
def test_cleansing_is_idempotent_and_keyed(make_lines, lines):
    rows = C.cleansed_customers(make_lines(lines))
    got = rows.collect()
    assert len(got) == len(set(got))
    assert all(r.custid is not None and r.custprofession is not None for r in got)
    again = rows.distinct().count()
    assert again == len(got)


@SETTINGS
@given(st.lists(st.text(max_size=12), min_size=1, max_size=30))
def test_normalize_twice_equals_once(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "s string")
    once = df.select(normalize_name("s").alias("s"))
    twice = once.select(normalize_name("s").alias("s"))
    assert once.collect() == twice.collect()


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5)), min_size=1, max_size=60), st.integers(1, 7))
def test_ranks_run_one_to_n_under_any_partitioning(spark, pairs, parts):
    from feedwright.operators.ranking import rank_within, rank_within_split

    df = spark.createDataFrame(pairs, "k int, v int").repartition(parts)
    order = [F.col("v").desc()]
    for ranked in (rank_within(df, ["k"], order, "rn"), rank_within_split(df, ["k"], order, "rn", max_group_rows=3)):
        by = {}
        for r in ranked.collect():
            by.setdefault(r.k, []).append(r.rn)
        for k, ranks in by.items():
            assert sorted(ranks) == list(range(1, len(ranks) + 1))


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=40), st.integers(1, 9))
def test_partitioning_changes_no_result(make_lines, lines, parts):
    df = make_lines(lines)
    for job in (C.cleansed_customers, C.curated_customers):
        a = sorted(map(repr, job(df).collect()))
        b = sorted(map(repr, job(df.repartition(parts)).collect()))
        assert a == b
