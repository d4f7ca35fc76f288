"""Joins, ranking and reports over small made-up customers and transactions."""

import datetime as dt

from pyspark.sql import functions as F

from feedwright.plans import transactions as T

CUSTOMERS = [
    "1,Ada,Stone,31,Judge",
    "2,Ben,Reed,52,Pilot",
    "3,Cy,Marsh,44,Doctor",
    "3,Cy,Marsh,44,Doctor",
    "7000000,House,Account,50,Judge",
]


def txns_df(spark, rows):
    schema = ("txnid bigint, dt string, cid bigint, amt double, category string, product string, "
              "city string, state string, transtype string, ingest_ts timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def ts(day):
    return dt.datetime(2024, 1, day, 12, 0, 0)


def make_txns(spark):
    return txns_df(spark, [
        (1, "12-30-2023", 2, 250.0, "Games", "Chess", "Avon", "OH", "cash", ts(1)),
        (2, "01-05-2024", 2, 250.0, "Games", "Darts", "Avon", "OH", "cash", ts(5)),
        (3, "01-05-2024", 2, 500.01, "Sports", "Kayak", "Troy", "NY", "credit", ts(5)),
        (4, "01-06-2024", 3, 10.0, "Games", "Dice", "Troy", "NY", None, ts(6)),
        (5, "01-07-2024", 99, 900.0, "Sports", "Tent", "Troy", "NY", "credit", ts(7)),
        (6, "1-8-2024", 2, 5.0, "Games", "Cards", "Troy", "NY", "cash", ts(8)),
        (7, None, None, None, None, None, None, None, None, ts(9)),
        (8, "01-09-2024", 7000000, 1.0, "Games", "Dice", "Avon", "OH", "cash", ts(9)),
        (8, "01-09-2024", 7000000, 2.0, "Games", "Dice", "Avon", "OH", "cash", ts(10)),
    ])


def test_recency_orders_by_parsed_date_then_txnid(spark, make_lines):
    cur = T.curated_customers(make_lines(CUSTOMERS))
    feed = T.recency_feed(T.wide_table(cur, make_txns(spark)))
    ben = [(r.transorder, r.product) for r in feed.where("custid = 2").orderBy("transorder").collect()]
    # 01-05 (txn 3 before 2), then 12-30-2023, then the undated 1-8-2024 last.
    assert ben == [(1, "Kayak"), (2, "Darts"), (3, "Chess"), (4, "Cards")]
    cy = feed.where("custid = 3").collect()
    assert sorted(r.transorder for r in cy) == [1]


def test_spend_report_matches_direct_aggregation(spark, make_lines):
    cur = T.curated_customers(make_lines(CUSTOMERS + ["4,Di,Frost,38,Doctor"]))
    t = make_txns(spark)
    got = {(r.city, r.cat, r.profession, r.transtype): (r.total_amt, r.avg_amt) for r in T.spend_report(cur, t, 0.0).collect()}
    pairs = T.wide_table(cur, t).groupBy("city", "cat", "profession", "transtype").agg(F.sum("amt").alias("s"), F.avg("amt").alias("a"))
    want = {(r.city, r.cat, r.profession, r.transtype): (r.s, r.a) for r in pairs.where("s > 0").collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k][0] - want[k][0]) < 1e-9 and abs(got[k][1] - want[k][1]) < 1e-9
    strict = T.spend_report(cur, t, 500.0).collect()
    assert [(r.city, r.total_amt) for r in strict] == [("Troy", 500.01)]


def test_activity_lookup_labels(spark, make_lines):
    cur = T.curated_customers(make_lines(CUSTOMERS + ["4,Di,Frost,38,Doctor"]))
    from feedwright.operators.joins import flag_activity, lookup_left

    rows = flag_activity(lookup_left(cur, make_txns(spark), "custid", "cid", ["custid"], ["amt", "transtype"]),
                         "_matched", "label", "repeating customer", "inactive").collect()
    by = {}
    for r in rows:
        by.setdefault(r.custid, []).append(r)
    assert [r.label for r in by[4]] == ["inactive"] and by[4][0].amt is None
    # Customer 3 appears twice in the curated rows only once (deduplicated); a
    # transaction with a NULL payment type still counts as a match.
    assert [r.label for r in by[3]] == ["repeating customer"] and by[3][0].transtype is None
    assert len(by[2]) == 4


def test_latest_versions_and_merge_batches(spark):
    from feedwright.operators.merge import merge_into_table
    from feedwright.workspace import unique_name

    t = make_txns(spark)
    order = [F.col("ingest_ts")] + [F.col(c) for c in T.VERSION_FIELDS]
    name = unique_name("merge_test")
    merge_into_table(spark, t.where("ingest_ts < '2024-01-06'"), name, "txnid", order)
    merge_into_table(spark, t.where("ingest_ts >= '2024-01-06'"), name, "txnid", order)
    merge_into_table(spark, t, name, "txnid", order)
    got = sorted(tuple(r) for r in spark.table(name).collect())
    want = sorted(tuple(r) for r in T.latest_versions(t).collect())
    assert got == want
    assert [r.amt for r in spark.table(name).where("txnid = 8").collect()] == [2.0]


def test_validation_rules_in_order(spark):
    t = txns_df(spark, [
        (1, "02-30-2025", None, float("nan"), None, "p", "c", "s", " cash", ts(1)),
        (2, "01-05-2024", 2, -5.0, "Games", "p", "c", "s", "credit", ts(1)),
    ])
    rows = {r.txnid: r for r in T.validate(t).collect()}
    assert rows[1].errors == ["bad_date", "null_cid", "bad_amount", "bad_transtype", "null_category"] and not rows[1].valid
    assert rows[2].errors == [] and rows[2].valid


def test_nth_recent_uses_group_limit(spark, make_lines):
    cur = T.curated_customers(make_lines(CUSTOMERS))
    wide = T.wide_table(cur, make_txns(spark))
    from feedwright.operators.ranking import nth_within

    df = nth_within(wide, ["custid"], T.recency_order(), 2, "transorder")
    assert {r.custid: r.product for r in df.collect()} == {2: "Darts", 7000000: "Dice"}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_spend_segments_cover_every_customer_once(spark):
    t = make_txns(spark)
    seg = T.spend_segments(t).collect()
    cids = [r.cid for r in seg]
    assert sorted(cids) == sorted({r.cid for r in t.where("cid IS NOT NULL").collect()})
    names = {n for n, _ in T.SEGMENT_RULES} | {T.DEFAULT_SEGMENT}
    for r in seg:
        assert 1 <= r.r_score <= 5 and 1 <= r.f_score <= 5 and 1 <= r.m_score <= 5
        assert r.segment in names
    house = [r for r in seg if r.cid == 7000000][0]
    assert house.frequency == 1 and house.recency_days == 0


def test_split_ranking_equals_plain_window(spark):
    from feedwright.operators.ranking import rank_within, rank_within_split

    rows = [(k, i, f"p{i % 7}") for k, n in ((1, 900), (2, 40), (None, 30), (3, 5)) for i in range(n)]
    rows += [(1, 5, "p5")] * 3
    df = spark.createDataFrame(rows, "k int, v int, s string").repartition(6)
    order = [F.col("v").desc(), F.col("s").asc_nulls_first()]
    plain = sorted((tuple(r) for r in rank_within(df, ["k"], order, "rn").collect()), key=repr)
    split = sorted((tuple(r) for r in rank_within_split(df, ["k"], order, "rn", max_group_rows=100).collect()), key=repr)
    assert split == plain
    hot = [r for r in split if r[0] == 1]
    assert sorted(r[3] for r in hot) == list(range(1, 904))


def test_recency_feed_with_split_customers(spark, make_lines):
    cur = T.curated_customers(make_lines(CUSTOMERS))
    wide = T.wide_table(cur, make_txns(spark))
    a = sorted((tuple(r) for r in T.recency_feed(wide).collect()), key=repr)
    b = sorted((tuple(r) for r in T.recency_feed(wide, max_group_rows=1).collect()), key=repr)
    assert a == b


def test_large_customers_are_counted_once_and_joined_alone(spark, make_lines, tmp_path):
    cur = T.curated_customers(make_lines(CUSTOMERS + ["2,Ben,Reed,52,Pilot 2"]))
    t = make_txns(spark)
    t = t.unionByName(t.limit(3)).unionByName(t.limit(2).withColumn("cid", F.lit(None).cast("long")))
    wide = T.wide_table(cur, t)
    T.pair_counts(cur, t).write.parquet(f"{tmp_path}/counts")
    counts = spark.read.parquet(f"{tmp_path}/counts")
    asked = []

    def rows_of(ids):
        asked.extend(r.custid for r in ids.collect())
        return T.wide_rows_of(cur, t)(ids)

    split = T.recency_feed(wide, max_group_rows=2, key_counts=counts, rows_of=rows_of)
    assert asked and sorted(asked) == sorted(r.custid for r in counts.where("_n > 2").collect())
    assert split.inputFiles() == []  # numbering does not read what the counts came from
    assert sorted(map(repr, split.collect())) == sorted(map(repr, T.recency_feed(wide).collect()))


def test_batch_load_restarts_without_loss_or_doubles(spark):
    from feedwright.operators.batches import finished_batches, load_in_batches
    from feedwright.workspace import run_dir, unique_name

    t = make_txns(spark).withColumn("ingest_date", F.to_date("ingest_ts"))
    name, base = unique_name("batches"), run_dir(spark, "batches")
    assert load_in_batches(spark, t, name, "ingest_date", base, max_commits=1) == 1
    first = t.agg(F.min("ingest_date")).first()[0]
    assert {r.ingest_date for r in spark.table(name).collect()} == {first}
    assert load_in_batches(spark, t, name, "ingest_date", base, max_commits=2) == 2  # the first again, and one more
    assert len(finished_batches(spark, name)) == 2
    load_in_batches(spark, t, name, "ingest_date", base)
    assert len(finished_batches(spark, name)) == 7
    assert load_in_batches(spark, t, name, "ingest_date", base) == 1
    got = sorted(map(repr, spark.table(name).select(*T.TXN_COLUMNS).collect()))
    assert got == sorted(map(repr, make_txns(spark).collect()))


def test_pair_counts_equal_join_counts(spark, make_lines):
    cur = T.curated_customers(make_lines(CUSTOMERS + ["2,Ben,Reed,52,Pilot 2"]))
    t = make_txns(spark)
    want = {r.custid: r["count"] for r in T.wide_table(cur, t).groupBy("custid").count().collect()}
    got = {r.custid: r._n for r in T.pair_counts(cur, t).collect()}
    assert got == want
    a = sorted(map(repr, T.recency_feed(T.wide_table(cur, t), max_group_rows=2, key_counts=T.pair_counts(cur, t)).collect()))
    b = sorted(map(repr, T.recency_feed(T.wide_table(cur, t)).collect()))
    assert a == b


def test_a_merge_rewrites_only_the_buckets_it_touches(spark):
    from feedwright.operators.merge import merge_into_table
    from feedwright.workspace import unique_name

    name = unique_name("bucket_test")
    rows = spark.range(200).select("id", F.lit(1).alias("v"))
    files = lambda: {r[0] for r in spark.table(f"{name}_buckets").select(F.input_file_name()).distinct().collect()}
    assert merge_into_table(spark, rows, name, "id", [F.col("v")], buckets=8) == list(range(8))
    before = files()
    (bucket,) = merge_into_table(spark, rows.where("id = 7").withColumn("v", F.lit(2)), name, "id", [F.col("v")], buckets=99)
    kept = {f for f in before if f"_bucket={bucket}/" not in f}
    assert len(kept) >= 7 and files() & before == kept
    assert {(r.id, r.v) for r in spark.table(name).collect()} == {(i, 2 if i == 7 else 1) for i in range(200)}
    assert merge_into_table(spark, rows.limit(0), name, "id", [F.col("v")]) == []


def test_newest_transactions_hold_the_newest_joined_rows(spark):
    from feedwright.operators.ranking import nth_within

    people = [(1, p, "", "", 30, "", c) for p, c in (("Judge", "b"), ("Pilot", "a"), ("Pilot", "a"))] + [(2, "Judge", "", "", 30, "", "b")]
    curated = spark.createDataFrame(
        people, "custid int, profession string, isapilot string, typeofdata string, age int, mailid string, cat string")
    # Versions of one transaction that tie in date and id, an impossible date and a missing customer.
    rows = [(i, d, c, 1.0, "g", p, t, "s", "cash", None) for i, d, c, p, t in (
        (1, "01-05-2025", 1, "x", "B"), (1, "01-05-2025", 1, "x", "A"), (1, "01-05-2025", 1, None, "A"), (2, "01-04-2025", 1, "x", None),
        (9, "02-30-2025", 1, "x", "A"), (3, "01-01-2025", 2, "x", "A"), (4, "01-01-2025", 2, "x", "A"), (5, "01-01-2025", None, "x", "A"))]
    txns = spark.createDataFrame(rows, "txnid long, dt string, cid long, amt double, category string, product string, city string, "
                                       "state string, transtype string, ingest_ts timestamp_ntz")
    for n in range(1, 9):
        whole, cut = (
            nth_within(T.wide_table(curated, t), ["custid"], T.recency_order(), n, "transorder").select(*T.RECENCY_COLS)
            for t in (txns, T.recent_txns(txns, n))
        )
        assert sorted(map(repr, cut.collect())) == sorted(map(repr, whole.collect()))
