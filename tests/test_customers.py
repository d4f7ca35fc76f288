"""Customer feed parsing, cleansing and curation on small hand-made feeds."""

from pyspark.sql import functions as F

from feedwright.plans import customers as C

# Made-up customer lines for the test: repeats, a null key, a missing
# profession, synonyms, a trailer and odd numbers.
DIRTY = [
    "1,Ada,Stone,31,",
    "2,Ben,Reed,52,Pilot",
    "2,Ben,Reed,52,Pilot",
    "3,Cy,Marsh,44,Actor",
    "3,Cy,Marsh,44,Artist",
    "4,Di,Frost,38,Reporter",
    "5,Eli,Ward,41,Court Reporter",
    "6,Flo,Nash,20,Judge",
    "7,Gus,Lee-Park,100,Doctor",
    "7,Gus,Lee,45,Doctor",
    ",Hal,Moss,60,Lawyer",
    "trailer:11",
]


def test_cleanse_collapses_synonyms_and_repeats(make_lines):
    rows = C.cleansed_customers(make_lines(DIRTY)).collect()
    assert len(rows) == 8
    profs = sorted(r.custprofession for r in rows)
    assert profs.count("Stars") == 1
    cys = [r for r in rows if r.custid == 3]
    assert len(cys) == 1 and cys[0].custprofession == "Stars"
    assert [r for r in rows if r.custid == 1][0].custprofession == "UNKNOWN"


def test_curate_keeps_media_person_and_derives_columns(make_lines):
    rows = {(r.custid, r.age): r for r in C.curated_customers(make_lines(DIRTY)).collect()}
    assert len(rows) == 6
    assert rows[(4, 38)].profession == "Media person"
    gus = rows[(7, 100)]
    assert gus.mailid == "Gus.Lee.Park7@example.com" and gus.cat == "Medical"
    assert gus.trimmedname == "GUS LEE-PARK"
    assert rows[(2, 52)].isapilot is True


def test_curate_strips_control_characters_and_keeps_case_rules(make_lines):
    # Made-up names with a tab and padding.
    rows = C.curated_customers(make_lines(["9,\t gus,lee-McKay ,30, Judge "])).collect()
    (r,) = rows
    assert r.trimmedname == "GUS LEE-MCKAY"
    assert r.mailid == "Gus.lee.McKay9@example.com"
    assert r.cat == "Government"


def test_null_names_give_null_derivations(make_lines):
    (r,) = C.curated_customers(make_lines(["9,,Stone,30,Judge"])).collect()
    assert r.trimmedname is None and r.mailid is None and r.cat == "Government"


def test_split_and_reject_partition_every_line(make_lines):
    lines = make_lines(DIRTY + ["8,Ivy,Stone,31,Pilot,extra", "9,Jo,Park,4O,Pilot", "10,Kim,Lo,33,", ""])
    from feedwright.sources.delimited import reject_lines, split_lines

    accepted = split_lines(lines)
    rejected = reject_lines(lines)
    assert accepted.count() + rejected.count() == lines.count()
    reasons = {r.line: r.reason for r in rejected.collect()}
    assert reasons["trailer:11"] == "too_few_fields"
    assert reasons["1,Ada,Stone,31,"] == "too_few_fields"
    assert reasons[",Hal,Moss,60,Lawyer"] == "bad_number"
    assert reasons["9,Jo,Park,4O,Pilot"] == "bad_number"
    assert reasons[""] == "too_few_fields"
    kept = {(r.custid, r.custprofession) for r in accepted.collect()}
    assert (8, "Pilot") in kept and (10, "") not in kept


def test_drop_malformed_is_independent_of_projection(make_lines):
    from feedwright.sources.delimited import CUSTOMER_SCHEMA, read_delimited

    lines = make_lines(["1,a,b,10,x", ",b,c,20,y", "3,c,d,30,z,w", "4,d", "bad,e,f,50,v", "6,f,g,old,u", "EOF"])
    df = read_delimited(lines, CUSTOMER_SCHEMA, "DROPMALFORMED")
    assert df.count() == 2
    assert df.select("custfname").count() == 2
    assert len(df.collect()) == 2
    perm = read_delimited(lines, CUSTOMER_SCHEMA, "PERMISSIVE").collect()
    assert len(perm) == 7
    bad = [r for r in perm if r.custfname == "e"][0]
    assert bad.custid is None and bad.custage == 50


def test_trailer_verdicts(spark, make_lines):
    a = make_lines(["1,a,b,1,x", "trailer:1"], "a.csv")
    b = make_lines(["1,a,b,1,x", "trailer:5", "2,a,b,1,x", "trailer:1"], "b.csv")
    c = make_lines(["1,a,b,1,x"], "c.csv")
    d = make_lines(["1,a,b,1,x", "trailer:x"], "d.csv")
    from feedwright.operators.cleanse import check_trailers

    got = {r.feed_file: r for r in check_trailers(a.union(b).union(c).union(d)).collect()}
    assert got["a.csv"].complete and got["a.csv"].count_ok and got["a.csv"].declared_count == 1
    assert not got["b.csv"].complete and got["b.csv"].declared_count is None and got["b.csv"].trailer_lines == 2
    assert not got["c.csv"].complete and got["c.csv"].trailer_lines == 0 and not got["c.csv"].count_ok
    assert got["d.csv"].complete and got["d.csv"].declared_count is None and not got["d.csv"].count_ok


def test_stage_count_laws(spark, feed_root, make_lines):
    root = feed_root(customer_feed=make_lines(DIRTY))
    r = C.customer_stage_counts(spark, root).first()
    assert r.raw_lines == 12 and r.parsed_rows == 11 and r.null_key_rows == 1 and r.keyed_rows == 10
    assert r.keyed_rows == r.parsed_rows - r.null_key_rows
    assert r.id_name_rows <= r.distinct_rows <= r.keyed_rows <= r.parsed_rows <= r.raw_lines
    assert r.distinct_rows == 8 and r.id_name_rows == 7 and r.unknown_rows == 1


def test_dedup_by_id_name_picks_first_in_order(spark, feed_root, make_lines):
    root = feed_root(customer_feed=make_lines(DIRTY))
    rows = {(r.custid, r.custfname): r for r in C.dedup_customer_by_id_name(spark, root).collect()}
    assert rows[(7, "Gus")].custlname == "Lee"
    assert len(rows) == 7


def test_age_range_compares_numbers(spark, feed_root, make_lines):
    root = feed_root(customer_feed=make_lines(["1,a,b,30,Doctor", "2,c,d,100,Doctor", "3,e,f,9,Doctor"]))
    rows = {r.profession: r for r in C.profession_age_range(spark, root).collect()}
    assert (rows["Doctor"].maxage, rows["Doctor"].minage) == (100, 30)


def test_display_names_normalize_idempotently(spark, feed_root, make_lines):
    # Made-up names, one with a sharp s.
    root = feed_root(customer_feed=make_lines(["1,\tstraße ,  stone ,40,Judge", "2,,x,40,Judge"]))
    rows = {r.custid: r for r in C.customer_display_names(spark, root).collect()}
    assert rows[1].normalized_first == "STRASSE"
    assert rows[1].display_name == "\tstraße  STONE"
    assert rows[2].normalized_first is None and rows[2].display_name is None
    from feedwright.functions.text import normalize_name

    df = spark.createDataFrame([(" \tab c\n",)], "s string")
    once = df.select(normalize_name("s").alias("s"))
    assert once.select(normalize_name("s")).first()[0] == once.first()[0] == "AB C"


def test_surrogate_keys_unique(spark, feed_root, make_lines):
    root = feed_root(customer_feed=make_lines(DIRTY))
    keys = [r.surrogate_key for r in C.add_customer_surrogate_key(spark, root).collect()]
    assert len(keys) == len(set(keys)) == 6 and all(k is not None for k in keys)


def test_mask_is_salted_sha256(spark, feed_root, make_lines):
    import hashlib

    root = feed_root(customer_feed=make_lines(["1,Ada,Stone,31,Judge"]))
    (r,) = C.mask_customer_names(spark, root).collect()
    assert r.masked_name == hashlib.sha256("cust-salt-01ADA STONE".encode()).hexdigest()


def test_declared_schema_enforces_non_null_and_smallint(spark, feed_root, make_lines):
    root = feed_root(customer_feed=make_lines(["1,a,b,40000,x", "2,,b,3,x", "3,c,b,-5,x", ",d,b,4,x"]))
    rows = C.customer_feed_declared(spark, root).collect()
    assert [(r.id, r.custage) for r in rows] == [(3, -5)]


def test_no_python_evaluation_in_curation(make_lines):
    plan = C.curated_customers(make_lines(DIRTY))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sql_form_of_curation_agrees_with_api(spark, make_lines):
    from feedwright.operators.sql import curate_in_sql

    lines = make_lines(DIRTY + ["9,\t gus,lee-McKay ,30, Judge ", "10,,Stone,30,Judge"])
    api = sorted(map(repr, C.curated_customers(lines).collect()))
    sql = sorted(map(repr, curate_in_sql(spark, C.cleansed_customers(lines)).collect()))
    assert api == sql


def test_stage_table_keeps_rows(spark, make_lines):
    from pyspark.sql import functions as F

    from feedwright.operators.cleanse import stage_table

    df = C.cleansed_customers(make_lines(DIRTY))
    staged = stage_table(df, 4)
    try:
        assert staged.select(F.spark_partition_id()).distinct().count() <= 4
        assert sorted(map(repr, staged.collect())) == sorted(map(repr, df.collect()))
    finally:
        staged.unpersist()


def test_permissive_can_null_whole_rows(make_lines):
    from feedwright.sources.delimited import CUSTOMER_SCHEMA, read_delimited

    lines = make_lines(["1,a,b,10,x", "bad,e,f,50,v", "4,d"])
    rows = {r.custfname: r for r in read_delimited(lines, CUSTOMER_SCHEMA, "PERMISSIVE").collect()}
    assert rows["e"].custage == 50
    whole = read_delimited(lines, CUSTOMER_SCHEMA, "PERMISSIVE", null_whole_row=True).collect()
    assert sorted(map(tuple, whole), key=repr) == sorted(
        [(1, "a", "b", 10, "x"), (None, None, None, None, None), (4, "d", None, None, None)], key=repr)
