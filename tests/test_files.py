"""Sales CSV dialects, migration round trips, lenient JSON bids, fixed width
and contact files with per-file headers."""

import datetime as dt
import math

import pytest
from feedwright.plans import contacts as K
from feedwright.plans import people as P

SALES = [
    "productId,productName,stdCost,stdPrice,effDt,dt",
    '  P1  ,"Bolt, hex",1.50,2.50,2024-01-01,2024-01-31 10:00:00',
    'P2,"Pipe 3\\" wide", ,0,2024-01-01,2024-02-29 11:30:00',
    "P3,na,4.00,7.50,2024-01-02,2024-03-03",
    "P4,short row",
    "P5,x,1.2.3,1,2024-01-01,2024-01-01 00:00:00",
    "P6,y,1,1,2024-13-01,2024-01-01 00:00:00",
    "P7,z,1,1,2024-01-01,2025-05-32 00:00:00",
    "P8," + "w" * 1200 + ",1,1,2024-01-01,2024-01-01 00:00:00",
    "",
]


BIDS = [
    '{"auctionid":"a1","bid":12.50,"bidtime":0.25,"bidder":"u1","bidderrate":3}',
    '{"bidtime":0.75,"auctionid":"a2"}',
    "{auctionid:'a3',bid:007.25,bidtime:1.50, 'meta': {'x': 1}}",
    '{"auctionid":"a1","bid":"12.50","bidtime":0.10,"bidder":"u2"}',
    '{"auctionid":"a1","bid":12.5,"bidtime":0.10,"bidder":"u0"}',
    '{broken',
    '{"auctionid":"a4","bidderrate":"many"}',
    '{"auctionid":"a5","bid":1.555}',
    '{"auctionid":"a6","bid":1.5} trailing',
    "",
]


def test_fixed_width(spark, feed_root, make_lines):
    root = feed_root(fixed_width_feed=make_lines(["001Ada       31", " 22Lee, Ben  07trailing", "003Cy", "", "xx4Bob       xx"]))
    got = sorted((tuple(r) for r in P.ingest_fixed_width_people(spark, root).collect()), key=repr)
    assert got == sorted([(1, "Ada", 31), (22, "Lee, Ben", 7), (3, "Cy", None), (None, "Bob", None)], key=repr)


HEADER = "first_name,last_name,company_name,address,city,county,state,zip,age,phone1,phone2,email,web"
REORDERED = "last_name,first_name,company_name,address,city,county,state,zip,age,phone1,phone2,web,email"


def test_contacts_by_header_and_clusters(spark, feed_root, make_lines):
    # Made-up contacts: a household sharing a phone, a repeated e-mail in
    # another case, and a file whose columns come in another order.
    north = make_lines([
        HEADER,
        'Ann,Lee,"Acme, Inc",1 Main St,Town,County,ST,01234,40,555-0100,,ann@x.example,http://a.example',
        "Bob,Lee,Acme,1 Main St,Town,County,ST,01234,,555.0100,,bob@x.example,http://a.example",
        "Cat,Kim,Co,2 Oak,Town,County,ST,00001,x,555-0199,,,http://c.example",
    ], "contacts/north/a.csv")
    south = make_lines([
        REORDERED,
        "Lee,Ann,Acme,1 Main St,Town,County,ST,01234,41,555-0300,,http://a.example, ANN@X.EXAMPLE ",
        "Zed,Dee,Co,3 Elm,Town,County,ST,09999,50,,,http://d.example,dee@x.example",
    ], "contacts/south/b.csv")
    root = feed_root(contact_feed=north.union(south))
    rows = K.ingest_contact_files(spark, root).collect()
    assert len(rows) == 5
    ann2 = [r for r in rows if r.phone1 == "555-0300"][0]
    assert ann2.first_name == "Ann" and ann2.email == " ANN@X.EXAMPLE " and ann2.age == 41
    assert [r.zip for r in rows if r.first_name == "Cat"] == ["00001"]
    assert [r.age for r in rows if r.first_name == "Cat"] == [None]
    heads = {r.feed_file: (r.same_order, r.same_names) for r in K.check_contact_headers(spark, root).collect()}
    assert heads == {"contacts/north/a.csv": (True, True), "contacts/south/b.csv": (False, True)}
    dedup = {r.email_norm: r for r in K.contacts_dedup_by_email(spark, root).collect()}
    assert dedup["ann@x.example"].n_rows == 2
    clusters = {(r.feed_file, r.line_no): (r.cluster_file, r.cluster_line, r.cluster_size) for r in K.contact_identity_clusters(spark, root).collect()}
    a = ("contacts/north/a.csv", 2, 3)
    assert clusters[("contacts/north/a.csv", 2)] == a
    assert clusters[("contacts/north/a.csv", 3)] == a
    assert clusters[("contacts/south/b.csv", 2)] == a
    assert clusters[("contacts/north/a.csv", 4)] == ("contacts/north/a.csv", 4, 1)
    assert clusters[("contacts/south/b.csv", 3)] == ("contacts/south/b.csv", 3, 1)


def test_components_match_brute_force(spark):
    import random

    from feedwright.operators.graph import connected_components

    rnd = random.Random(7)
    edges = [(n, f"k{rnd.randrange(40)}") for n in range(120) for _ in range(rnd.randrange(0, 3))]
    edges += [(n, None) for n in range(120)]
    df = spark.createDataFrame(edges, "node int, key string")
    got = {r.node: r.label for r in connected_components(df).collect()}
    parent = list(range(120))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        if k is not None:
            by_key.setdefault(k, []).append(n)
    for ns in by_key.values():
        for n in ns[1:]:
            a, b = find(ns[0]), find(n)
            parent[max(a, b)] = min(a, b)
    comp = {}
    for n in range(120):
        comp.setdefault(find(n), []).append(n)
    want = {n: min(ms) for ms in comp.values() for n in ms}
    assert got == want
