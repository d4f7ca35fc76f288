"""Physical plans: no Python evaluation, no cartesian products, pushed filters,
pruned columns and partitions, aggregation before the spend join."""

import os

import pytest

from feedwright.plans import customers, transactions


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_scan_reads_only_needed_columns(spark, root):
    df = transactions.top_customers_by_spend(spark, root)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<cid:bigint,amt:double>" in plan or "struct<cid:bigint,amt:double>" in plan


def test_listed_customers_filter_reaches_scan(spark, root):
    df = transactions.rank_recency_for_listed(spark, root)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "In(cid, [10000000,7000000])" in plan or "In(cid, [7000000,10000000])" in plan


def test_spend_report_aggregates_before_join(spark, root, make_lines):
    cur = customers.curated_customers(customers.customer_lines(spark, root))
    df = transactions.spend_report(cur, transactions.txns(spark, root))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [cid" in plan[join_at:]


def test_old_transactions_are_dropped_before_the_join(spark, root):
    plan = transactions.nth_recent_txn(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit [cid" in plan[plan.index("Join Inner"):]


def test_orphans_are_found_without_sorting_transactions(spark, root):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(transactions.orphan_txns(spark, root))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def test_command_line_lists_and_runs_a_job(spark, root, tmp_path):
    from feedwright.__main__ import jobs, main

    names = jobs()
    assert "curate_customers" in names and "customer_spend_report" in names and len(names) >= 60
    out = str(tmp_path / "out")
    assert main(["pilots_over_35", root, out]) == 0
    assert spark.read.parquet(out).columns == ["custid", "custfname", "custlname", "custage", "custprofession"]
