"""Jobs without SQL statements checked against plain-Python versions over the
small tables with odd rows: CSV tokenising by the csv module, connected
components by union-find."""

import csv
import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from feedwright.plans import contacts

NUMBER = re.compile(r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$")


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def feed_lines(root, name):
    t = pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()
    return sorted(t, key=lambda r: (r["feed_file"], r["line_no"]))


def tokenize(line, escape, trim_both):
    text = line.lstrip(" ")
    fields = next(csv.reader([text], delimiter=",", quotechar='"', escapechar=escape, doublequote=False, skipinitialspace=True))
    return [f.rstrip(" ") for f in fields] if trim_both else fields


def real_date(text, fmt, shape):
    if not re.fullmatch(shape, text):
        return None
    try:
        return dt.datetime.strptime(text, fmt)
    except ValueError:
        return None


def python_sales(root, name, escape, trim_both, dt_as_text):
    out = []
    for r in feed_lines(root, name):
        if r["line_no"] == 1 or r["line"] == "":
            continue
        f = tokenize(r["line"], escape, trim_both)
        if len(f) != 6 or any(len(x) > 1000 for x in f):
            continue
        v = [None if x in ("", "na") else x for x in f]
        nums, ok = [], True
        for x in v[2:4]:
            if x is None:
                nums.append(None)
            elif x == "0":
                nums.append(float("nan"))
            elif NUMBER.match(x):
                nums.append(float(x))
            else:
                ok = False
        eff = None
        if v[4] is not None:
            eff = real_date(v[4], "%Y-%m-%d", r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
            ok = ok and eff is not None
        d = v[5]
        if not dt_as_text and d is not None:
            d = real_date(d, "%Y-%m-%d %H:%M:%S", r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}") or real_date(
                d, "%Y-%m-%d", r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
            ok = ok and d is not None
            d = d.date() if d is not None else None
        if ok:
            out.append((v[0], v[1], nums[0], nums[1], eff.date() if eff else None, d))
    return out


def key(row):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else repr(x) for x in row)


def python_contacts(root):
    header, out = {}, []
    for r in feed_lines(root, "contact_feed"):
        f = next(csv.reader([r["line"]], delimiter=",", quotechar='"', escapechar="\\", doublequote=False))
        if r["line_no"] == 1:
            header[r["feed_file"]] = [h.strip().lower() for h in f]
            continue
        if r["line"] == "":
            continue
        names = header[r["feed_file"]]
        rec = {}
        for c in contacts.CONTACT_COLUMNS:
            i = names.index(c) if c in names else -1
            v = f[i] if 0 <= i < len(f) and i < 13 else None
            rec[c] = None if v == "" else v
        rec["age"] = int(rec["age"]) if rec["age"] is not None and re.fullmatch(r"[0-9]+", rec["age"]) else None
        out.append((r["feed_file"], r["line_no"], rec))
    return out


def test_contacts_match_python(spark, root):
    want = sorted(tuple(rec[c] for c in contacts.CONTACT_COLUMNS) for _, _, rec in python_contacts(root))
    got = [tuple(r) for r in contacts.ingest_contact_files(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_identity_clusters_match_union_find(spark, root):
    nodes = python_contacts(root)
    ids = [(f, n) for f, n, _ in nodes]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_key = {}
    for f, n, rec in nodes:
        keys = []
        if rec["email"] is not None:
            keys.append("e:" + rec["email"].strip(" ").lower())
        digits = re.sub(r"[^0-9]", "", rec["phone1"] or "")
        if digits:
            keys.append("p:" + digits)
        for k in keys:
            if k in first_by_key:
                a, b = find(first_by_key[k]), find((f, n))
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first_by_key[k] = (f, n)
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    want = {}
    for ms in members.values():
        smallest = min(ms)
        for m in ms:
            want[m] = (smallest[0], smallest[1], len(ms))
    got = {(r.feed_file, r.line_no): (r.cluster_file, r.cluster_line, r.cluster_size)
           for r in contacts.contact_identity_clusters(spark, root).collect()}
    assert got == want


def test_email_dedup_matches_python(spark, root):
    groups = {}
    for _, _, rec in python_contacts(root):
        if rec["email"] is not None:
            groups.setdefault(rec["email"].strip(" ").lower(), []).append(rec)
    got = {r.email_norm: r for r in contacts.contacts_dedup_by_email(spark, root).collect()}
    assert set(got) == set(groups)
    for k, recs in groups.items():
        recs.sort(key=lambda x: tuple((x[c] is None, x[c] or "") for c in ("last_name", "first_name", "phone1")))
        first = recs[0]
        assert (got[k].n_rows, got[k].first_name, got[k].last_name, got[k].phone1) == (
            len(recs), first["first_name"], first["last_name"], first["phone1"])


def test_approximations_within_bounds(spark, root):
    from feedwright.plans import transactions

    t = pq.read_table(os.path.join(root, "txns.parquet")).to_pylist()
    exact = {}
    for r in t:
        exact.setdefault(r["city"], set())
        if r["cid"] is not None:
            exact[r["city"]].add(r["cid"])
    approx = {r.city: r.approx_customers for r in transactions.approx_distinct_customers_by_city(spark, root).collect()}
    assert set(approx) == set(exact)
    for c, ids in exact.items():
        n = len(ids)
        assert abs(approx[c] - n) <= (2 if n < 20 else 0.1 * n)
    amounts = {}
    for r in t:
        amounts.setdefault(r["category"], [])
        if r["amt"] is not None and not math.isnan(r["amt"]):
            amounts[r["category"]].append(r["amt"])
    qs = {r.category: r for r in transactions.approx_amount_quantiles_by_category(spark, root).collect()}
    assert set(qs) == set(amounts)
    for c, vals in amounts.items():
        vals.sort()
        n = len(vals)
        row = qs[c]
        if n == 0:
            assert row.p50 is None
            continue
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n


def _mixed(text):
    if text is None:
        return None
    if len(text) == 5:
        y, m, d = "1999", text[0:2], text[3:5]
    else:
        y, m, d = text[6:10], text[0:2], text[3:5]
    if not (re.fullmatch(r"[0-9]{2}", m) and re.fullmatch(r"[0-9]{2}", d) and re.fullmatch(r"[0-9]{4}", y)):
        return None
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def test_inferred_feed_matches_python(spark, root):
    from feedwright.plans import customers

    lines = [r["line"] for r in feed_lines(root, "customer_feed") if r["line"] != ""]
    cols = [[(l.split(",") + [None] * 5)[i] for l in lines] for i in range(5)]

    def fits_int(v, lo, hi):
        return re.fullmatch(r"[+-]?[0-9]+", v) is not None and lo <= int(v) <= hi

    def kind(values):
        present = [v for v in values if v not in (None, "")]
        if all(fits_int(v, -2**31, 2**31 - 1) for v in present):
            return "int"
        if all(fits_int(v, -2**63, 2**63 - 1) for v in present):
            return "bigint"
        return "string"

    df = customers.customer_feed_inferred(spark, root)
    types = [t for _, t in df.dtypes]
    for i, values in enumerate(cols):
        assert types[i] in (kind(values), "double"), (i, types[i])
    assert df.count() == len(lines)


def lenient_json(line):
    """Plain-Python reading of the lenient bid lines (unquoted keys, single
    quotes, leading zeros); None when the line is not one object."""
    import decimal
    import json

    if not (line.strip().startswith("{") and line.strip().endswith("}")):
        return None
    text = re.sub(r"([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)\s*:", r'\1"\2":', line)
    text = re.sub(r"'([^'\\]*)'", r'"\1"', text)
    text = re.sub(r"(:\s*)0+([0-9])", r"\1\2", text)
    try:
        obj = json.loads(text, parse_float=decimal.Decimal)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def test_household_summary_matches_python(spark, root):
    clusters = {(r.feed_file, r.line_no): (r.cluster_file, r.cluster_line)
                for r in contacts.contact_identity_clusters(spark, root).collect()}
    groups = {}
    for f, n, rec in python_contacts(root):
        groups.setdefault(clusters[(f, n)], []).append(rec)
    want = {}
    for label, recs in groups.items():
        if len(recs) < 2:
            continue
        emails = {r["email"].strip(" ").lower() for r in recs if r["email"] is not None}
        phones = {re.sub(r"[^0-9]", "", r["phone1"] or "") for r in recs} - {""}
        names = {" ".join(x for x in ((r["first_name"] or "").strip(" "), (r["last_name"] or "").strip(" ")) if x).lower()
                 if (r["first_name"] is not None or r["last_name"] is not None) else "" for r in recs}
        want[label] = (len(recs), len(emails), len(phones), len(names))
    got = {(r.cluster_file, r.cluster_line): (r.n_records, r.n_emails, r.n_phones, r.n_names)
           for r in contacts.contact_household_summary(spark, root).collect()}
    assert got == want
