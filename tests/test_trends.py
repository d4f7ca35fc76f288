"""Star schema keys, restated months, cohorts, product pairs, running totals and
export checks on small tables that the tests build."""

import datetime as dt
import itertools
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedwright.operators.aggregate import totals_before
from feedwright.plans import customers, exports, transactions, trends
from feedwright.sources.delimited import reject_lines, split_lines

TXN = (
    "txnid long, dt string, cid long, amt double, category string, product string, city string, state string, "
    "transtype string, ingest_ts timestamp_ntz"
)


def txn(i, day="03-05-2025", cid=1, amt=1.0, category="c", product="p", city="Oslo", state=None, at=dt.datetime(2025, 3, 6)):
    return (i, day, cid, amt, category, product, city, state, "cash", at)


def test_keys_outlast_new_transactions(spark, tmp_path):
    def publish(rows):
        spark.createDataFrame(rows, TXN).write.mode("overwrite").parquet(f"{tmp_path}/txns.parquet")
        found = transactions.publish_txn_star_schema(spark, str(tmp_path)).collect()
        assert len(found) == len({r[0] for r in rows})
        keys = {(r.city, r.state): r.place_key for r in found}, {(r.category, r.product): r.article_key for r in found}
        for k, columns in enumerate([("city", "state", "place_key"), ("category", "product", "article_key")]):
            assert len({tuple(r[c] for c in columns) for r in found}) == len(keys[k]) == len(set(keys[k].values()))
        return keys

    first = [txn(1), txn(2, city=" oslo\t"), txn(3, city=None), txn(4, city="", state="x"), txn(5, product=None), txn(5, product=None)]
    places, articles = publish(first)
    assert set(places) == {("OSLO", None), (None, None), ("", "X")}
    more_places, more_articles = publish([txn(9, city="Aa", category="aa"), *first, txn(10, city="straße")])
    assert places.items() <= more_places.items() and articles.items() <= more_articles.items()
    assert set(more_places) - set(places) == {("AA", None), ("STRASSE", None)}
    assert publish(first) == (places, articles)


def test_restated_months_equal_a_replay(spark):
    def month(day):
        try:
            return dt.datetime.strptime(day or "", "%m-%d-%Y").date().replace(day=1)
        except ValueError:
            return None

    days = ["01-31-2025", "02-01-2025", "03-15-2025", "02-30-2025", None]
    rows = []
    for i in range(300):
        at = dt.datetime(2025, 1, 20) + dt.timedelta(hours=(i * 37) % 2400)
        rows.append(txn(i % 70, days[i * i % 5], amt=None if i % 11 == 0 else float(i), category=[None, "a", "b"][i % 3], at=at))
    rows += [txn(500, "02-01-2025", at=dt.datetime(2025, 3, 4)), txn(501, "02-01-2025", at=dt.datetime(2025, 3, 3, 23, 59, 59))] * 2
    expected = defaultdict(lambda: [0, 0.0, 0, 0.0])
    for m in {month(r[1]) for r in rows} - {None}:
        close = dt.datetime(m.year, m.month + 1, 4)
        for k, moment in ((0, close), (2, dt.datetime.max)):
            states = {r[0]: r for r in sorted((r for r in rows if r[9] < moment), key=lambda r: r[9])}
            for r in states.values():
                if month(r[1]) == m:
                    expected[m, r[4]][k] += 1
                    expected[m, r[4]][k + 1] += r[3] or 0
    found = trends.restated_months(spark.createDataFrame(rows, TXN)).collect()
    assert {(r[0], r[1]): list(r[2:]) for r in found} == dict(expected)


def test_cohort_laws(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = trends.customer_retention_cohorts(spark, root).collect()
    assert all(r.retained_share == 1 for r in rows if r.months_after == 0) and all(r.months_after >= 0 for r in rows)
    latest = transactions.latest_versions(transactions.txns(spark, root))
    dated = latest.where(transactions.event_date().isNotNull() & F.col("cid").isNotNull())
    assert sum(r.cohort_size for r in rows if r.months_after == 0) == dated.select("cid").distinct().count()


@pytest.mark.parametrize("at_once", [1, 3, 200])
def test_product_pairs_equal_brute_force(spark, at_once):
    """Customer 0 buys everything, and its list is split between tasks."""
    rows = [txn(i, cid=i % 13, product=f"p{i * i % 23}", amt=[None, 2.0, -1.0][i % 3]) for i in range(200)]
    rows += [txn(900 + i, cid=0, product=f"p{i}") for i in range(30)] + [txn(990, cid=None), txn(991, product=None)]
    bought = defaultdict(set)
    for r in rows:
        if r[2] is not None and r[5] is not None and (r[3] is None or r[3] >= 0):
            bought[r[2]].add(r[5])
    n, one = len(bought), Counter(p for ps in bought.values() for p in ps)
    both = Counter(pair for ps in bought.values() for pair in itertools.combinations(sorted(ps), 2))
    expected = {(a, b): (one[a], one[b], c, c * n / (one[a] * one[b])) for (a, b), c in both.items() if 5 * c >= n}
    found = trends.bought_together(spark.createDataFrame(rows, TXN), min_support=5, at_once=at_once).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == {k: pytest.approx(v) for k, v in expected.items()} and len(found) > 3


def test_totals_before_each_row(spark):
    df = spark.createDataFrame([(f"f{i:03}", i % 7) for i in range(100)], "f string, n long").repartition(5)
    found = totals_before(df, "f", ["n"]).orderBy("f").collect()
    assert [r.prior_n for r in found] == [None, *itertools.accumulate(r.n for r in found)][:-1]
    assert totals_before(df.limit(0), "f", ["n"]).count() == 0


def test_later_files_change_no_earlier_verdict(spark, feed_root, tmp_path):
    lines = lambda f, bad: [(f, i + 1, "x" if i < bad else "1,a,b,30,d") for i in range(10)]
    rows = lines("a", 2) + lines("b", 2) + lines("c", 3)
    write = lambda rows: spark.createDataFrame(rows, "feed_file string, line_no int, line string").write.mode("overwrite").parquet(f"{tmp_path}/customer_feed.parquet")
    write(rows)
    first = sorted(map(tuple, customers.customer_feed_drift(spark, str(tmp_path)).collect()))
    assert [r[-1] for r in first] == [False, False, True] and [r[4] for r in first] == [None, 0.2, 0.2]
    write(rows + lines("d", 9))
    assert sorted(map(tuple, customers.customer_feed_drift(spark, str(tmp_path)).collect()))[:3] == first


def test_exports_hold_what_they_were_written_from(spark, data_dir):
    rows = exports.verify_file_exports(spark, os.path.join(data_dir, "odd")).collect()
    assert {r.copy for r in rows} == {"customers_parquet", "customers_orc", "sales_csv", "sales_json"}
    assert all(r.source_rows == r.copy_rows > 0 and r.missing_rows == r.extra_rows == 0 for r in rows)


def test_a_line_end_is_a_field(make_lines):
    lines = make_lines(["1,Ann,Lee,30,\r", "1,Ann,Lee,30,\n", "1,Ann,Lee,30,,"])
    assert split_lines(lines).count() == 2 and [r.line_no for r in reject_lines(lines).collect()] == [3]


def test_batches_continue_in_the_same_table(spark, feed_root):
    root = feed_root(txns=spark.createDataFrame([txn(i, at=dt.datetime(2025, 3, 1 + i % 3)) for i in range(9)], TXN))
    tables = lambda: {t.name for t in spark.catalog.listTables()}
    first = sorted(map(repr, transactions.append_txn_batches(spark, root).collect()))
    known = tables()
    assert sorted(map(repr, transactions.append_txn_batches(spark, root).collect())) == first and len(first) == 9
    assert tables() == known
