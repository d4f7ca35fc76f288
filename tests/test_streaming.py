"""Streaming jobs over small made-up arrivals written to a landing folder."""

import datetime as dt

from feedwright.streaming import txns as S
from feedwright.streaming.enrichment import enriched_txn_stream, read_enriched
from feedwright.workspace import run_dir

SCHEMA = ("txnid bigint, dt string, cid bigint, amt double, category string, product string, "
          "city string, state string, transtype string, ingest_ts timestamp_ntz")


def arrive(spark, landing, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(landing)


def row(txnid, day, amt, city="Avon", arrived=None, cid=1):
    d = dt.date(2025, 1, day)
    ts = arrived or dt.datetime(2025, 1, day, 12)
    return (txnid, d.strftime("%m-%d-%Y"), cid, amt, "Games", "Dice", city, "OH", "cash", ts)


def test_watermark_drops_rows_for_days_already_final(spark):
    base = run_dir(spark, "watermark-test")
    landing, out, chk = f"{base}/landing", f"{base}/out", f"{base}/chk"
    arrive(spark, landing, [row(1, 1, 10.0), row(2, 2, 20.0)])
    S.spend_watermark_stream(spark, landing, out, chk, delay="1 day")
    # Jan 10 moves the watermark to Jan 9; the late Jan 1 row is dropped.
    arrive(spark, landing, [row(3, 10, 5.0)])
    S.spend_watermark_stream(spark, landing, out, chk, delay="1 day")
    arrive(spark, landing, [row(4, 1, 99.0, arrived=dt.datetime(2025, 1, 11)), row(5, 20, 1.0)])
    S.spend_watermark_stream(spark, landing, out, chk, delay="1 day")
    got = {(r.city, r.event_date): (r.txn_count, r.total_amt) for r in S.read_spend_watermark(spark, out).collect()}
    assert got[("Avon", dt.date(2025, 1, 1))] == (1, 10.0)
    assert got[("Avon", dt.date(2025, 1, 2))] == (1, 20.0)


def test_running_spend_survives_restarts(spark):
    base = run_dir(spark, "running-test")
    landing, out, chk = f"{base}/landing", f"{base}/out", f"{base}/chk"
    arrive(spark, landing, [row(1, 1, 10.0, cid=1), row(2, 1, None, cid=2)])
    S.running_spend_stream(spark, landing, out, chk)
    first = {r.cid: (r.txn_count, r.total_amt) for r in S.read_running_spend(spark, out).collect()}
    assert first == {1: (1, 10.0), 2: (1, None)}
    arrive(spark, landing, [row(3, 2, 5.0, cid=1), row(4, 2, 7.0, cid=2)])
    S.running_spend_stream(spark, landing, out, chk)
    S.running_spend_stream(spark, landing, out, chk)
    got = {r.cid: (r.txn_count, r.total_amt) for r in S.read_running_spend(spark, out).collect()}
    assert got == {1: (2, 15.0), 2: (2, 7.0)}


def test_first_versions_across_arrivals(spark):
    base = run_dir(spark, "first-test")
    landing, out, chk = f"{base}/landing", f"{base}/out", f"{base}/chk"
    arrive(spark, landing, [row(1, 1, 10.0), row(1, 1, 9.0), row(2, 1, 3.0)])
    S.dedup_first_versions(spark, landing, out, chk)
    arrive(spark, landing, [row(1, 1, 11.0, arrived=dt.datetime(2025, 1, 3)), row(3, 2, 4.0)])
    S.dedup_first_versions(spark, landing, out, chk)
    got = sorted((r.txnid, r.amt) for r in S.read_first_versions(spark, out).collect())
    assert got == [(1, 9.0), (2, 3.0), (3, 4.0)]


def test_seen_transactions_are_not_kept_in_memory(spark, tmp_path):
    landing, out, log = f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/log"
    arrive(spark, landing, [row(1, 1, 10.0)])
    spark.createDataFrame([("f", 1, "1,Ann,Lee,30,Judge")], "feed_file string, line_no int, line string").write.parquet(f"{tmp_path}/lines")
    S.dedup_first_versions(spark, landing, out, f"{tmp_path}/dedup")
    enriched_txn_stream(spark, landing, f"{tmp_path}/lines", f"{tmp_path}/joined", log, f"{tmp_path}/join")
    for checkpoint in ("dedup", "join"):
        assert (tmp_path / checkpoint / "offsets").exists() and not (tmp_path / checkpoint / "state").exists()


def test_watermarked_days_follow_the_session_time_zone(spark):
    base = run_dir(spark, "zone-test")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for day in (1, 10):
            arrive(spark, f"{base}/in", [row(day, day, 10.0)])
            S.spend_watermark_stream(spark, f"{base}/in", f"{base}/out", f"{base}/chk", delay="1 day")
        days = {r.event_date for r in S.read_spend_watermark(spark, f"{base}/out").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert days == {dt.date(2025, 1, 1)}


def test_transactions_wait_for_their_customer(spark):
    base = run_dir(spark, "enrichment-test")

    def step(transactions, lines):
        arrive(spark, f"{base}/txns", transactions)
        feed = [("f", n, line) for n, line in lines]
        spark.createDataFrame(feed, "feed_file string, line_no int, line string").write.mode("append").parquet(f"{base}/lines")
        for _ in range(2):  # the second run finds nothing new
            enriched_txn_stream(spark, f"{base}/txns", f"{base}/lines", f"{base}/out", f"{base}/log", f"{base}/chk")
        return sorted((r.txnid, r.cid, r.amt, r.profession, r.cat) for r in read_enriched(spark, f"{base}/out").collect())

    judge, stars = ("Judge", "Government"), ("Stars", "Others")
    # Made-up customers: 1 is known from the start, 2 comes last, 3 never.
    first = [row(1, 1, 5.0, cid=1), row(2, 1, 6.0, cid=2), row(3, 1, 7.0, cid=3), row(4, 1, 8.0, cid=None)]
    assert step([], []) == []
    assert step(first, [(1, "1,Ann,Lee,30,Judge"), (2, "1,Ann,Lee,30,Pilot"), (3, "x,Bad,Id,1,Judge")]) == [(1, 1, 5.0, *judge)]
    late = row(1, 1, 99.0, cid=1, arrived=dt.datetime(2025, 1, 9))
    assert step([late, row(5, 2, 1.0, cid=2)], [(4, "1,Ann,Lee,30,Doctor")]) == [(1, 1, 5.0, *judge)]
    everything = [(1, 1, 5.0, *judge), (2, 2, 6.0, *stars), (5, 2, 1.0, *stars), (6, 1, 2.0, *judge)]
    assert step([row(6, 3, 2.0, cid=1)], [(5, "2,Bo,Ek,40,Actor")]) == everything
    assert step([first[1]], [(6, "2,Bo,Ek,40,Pilot")]) == everything


def test_new_transactions_meet_their_customers_once(spark):
    base = run_dir(spark, "enrichment-log-test")

    def step(transactions, *lines):
        arrive(spark, f"{base}/txns", transactions)
        feed = [("f", n, line) for n, line in lines]
        spark.createDataFrame(feed, "feed_file string, line_no int, line string").write.mode("append").parquet(f"{base}/lines")
        enriched_txn_stream(spark, f"{base}/txns", f"{base}/lines", f"{base}/out", f"{base}/log", f"{base}/chk")
        return pairs(read_enriched(spark, f"{base}/out"))

    def pairs(df):
        return sorted(((r.txnid, r.profession) for r in df.collect()), key=str)

    # Made-up customers; the first has no profession in the feed.
    first = [row(1, 1, 5.0, cid=1), row(2, 1, 6.0, cid=2), row(3, 1, 7.0, cid=None), row(None, 1, 8.0, cid=1)]
    known = [(1, "UNKNOWN"), (None, "UNKNOWN")]
    assert step(first, (1, "1,Ann,Lee,30,")) == known
    log = spark.read.parquet(f"{base}/log/txns/batch_id=0")
    assert pairs(log) == sorted([*known, (2, None), (3, None)], key=str)
    assert [r.txnid for r in spark.read.parquet(f"{base}/log/waiting").collect()] == [2]
    # A log that was begun without professions is continued.
    rows = spark.createDataFrame(log.drop("profession").collect(), log.drop("profession").schema)
    rows.write.mode("overwrite").parquet(f"{base}/log/txns/batch_id=0")
    everything = sorted([*known, (2, "Judge"), (4, "Judge")], key=str)
    assert step([*first, row(4, 2, 1.0, cid=2)], (2, "2,Bo,Ek,40,Judge")) == everything


def test_seen_ids_are_found_without_another_shuffle(spark):
    rows = spark.createDataFrame([row(1, 1, 1.0), row(None, 1, 2.0), row(2, 1, 3.0)], SCHEMA)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = S.new_first_versions(rows, rows.where("txnid = 1"))
        assert new._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
        assert sorted((r.txnid for r in new.collect()), key=str) == [2, None]
        assert [r.txnid for r in S.new_first_versions(rows, rows.where("txnid IS NULL OR txnid = 2")).collect()] == [1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
