"""Contacts found among customers, and customer histories, on small tables that
the tests build."""

import itertools

import pytest
from pyspark.sql import functions as F

from feedwright.operators.history import add_deliveries, versions
from feedwright.operators.matching import one_typo_apart, shortened
from feedwright.plans.contacts import known_customers
from feedwright.workspace import run_dir, unique_name


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_pairs_equal_comparing_all_names(spark):
    names = ["".join(p) for n in range(5) for p in itertools.product("aé", repeat=n)] + ["𝒳a", "a𝒳", "𝒳", "x" * 3000, "x" * 2999, None]
    df = spark.createDataFrame([("c", n) for n in names] + [("d", "a"), (None, "a"), ("c", "a")], "city string, name string")
    found = one_typo_apart(df, df, "city", "name").collect()
    short = [n for n in names if n is not None and len(n) < 9]
    expected = {("c", a, b, edits(a, b)) for a in short for b in short if edits(a, b) <= 1} | {("d", "a", "a", 0)}
    assert len(found) == len(expected) + 4
    assert {tuple(r) for r in found if len(r.name) < 9} == expected


def test_every_edit_is_found_at_every_length(spark):
    names = {"ab" * 10: 0}  # repeated characters, so that forms of different pieces are equal
    for text in [("abcdefghijklmnopqrst"[:n]) for n in range(1, 21)] + ["ab" * 4, "ab" * 5]:
        spots = range(len(text) + 1)
        names |= dict.fromkeys([text, *(text[:i] + "é" + text[i + k:] for i in spots for k in (0, 1)), *(text[:i] + text[i + 1:] for i in spots)])
    df = spark.createDataFrame([("c", n) for n in names], "city string, name string")
    found = {tuple(r) for r in one_typo_apart(df, df, "city", "name").collect()}
    near = {(a, b) for a in names for b in names if abs(len(a) - len(b)) <= 1}
    assert found == {("c", a, b, edits(a, b)) for a, b in near if edits(a, b) <= 1}


def test_long_names_are_filed_under_few_forms(spark):
    names = ["abcdefgh"[:n] * k for n in (7, 8) for k in (1, 2, 40)]
    forms = spark.createDataFrame([(n,) for n in names], "name string").select("name", F.size(shortened("name")).alias("n"))
    assert all(r.n <= (8 if len(r.name) != 8 else 17) for r in forms.collect())


# Names and cities are made up for the test.
CUSTOMERS = [
    (1, "Ann", "Lee", "Oslo"), (2, "Anna", "Lee", "Oslo"), (3, "Ann", "Lee", "Rome"), (4, "Bo", "Ek", "Oslo"),
    (5, "bo", " ek\t", "OSLO "), (6, "Cy", None, "Oslo"), (7, "", "Lee", "Oslo"), (8, "Groß", "Ida", "Oslo"), (9, "Di", "Fo", None),
]
CONTACTS = {
    ("ann", "LEE", " oslo"): (2, 0, 1), ("An", "Lee", "Oslo"): (1, 1, 1), ("Annn", "Lee", "Oslo"): (2, 1, None),
    ("Ann", "Lee", "Rome"): (1, 0, 3), ("Bo", "Ek", "Oslo"): (2, 0, None), ("Bo", "E", "Oslo"): (2, 1, None),
    ("Cy", None, "Oslo"): (0, None, None), ("", "Lee", "Oslo"): (0, None, None), ("GROSS", "IDA", "Oslo"): (1, 0, 8),
    ("Di", "Fo", None): (0, None, None), ("Zed", "Zed", "Oslo"): (0, None, None),
}


def test_contacts_find_their_customers(spark):
    customers = spark.createDataFrame(CUSTOMERS, "custid long, firstname string, lastname string, city string")
    rows = [("f", i, *c) for i, c in enumerate(CONTACTS)]
    contacts = spark.createDataFrame(rows + rows[:1], "feed_file string, line_no int, first_name string, last_name string, city string")
    found = known_customers(contacts, customers).collect()
    assert sorted((r.line_no, (r.candidates, r.distance, r.custid)) for r in found) == sorted(
        [(i, want) for i, want in enumerate(CONTACTS.values())] + [(0, (2, 0, 1))], key=lambda r: r[0]
    )
    nobody = known_customers(contacts.limit(0), customers)
    assert nobody.count() == 0
    assert {r.candidates for r in known_customers(contacts, customers.limit(0)).collect()} == {0}


STATES = "id int, name string, age int, file string"
DELIVERED = [
    (1, "a", 1, "f1"), (1, "a", 1, "f2"), (1, "b", None, "f3"), (1, "b", None, "f5"), (1, "a", 1, "f6"),
    (2, None, 7, "f1"), (2, None, 7, "f6"), (3, "new", 3, "f5"), (4, "x", 1, "f1"), (4, "x", 2, "f2"), (4, "x", 3, "g'7\\"),
]


@pytest.mark.parametrize("cuts", [["z"], ["f1", "z"], ["f2", "f5", "z"], ["f1", "f2", "f3", "f5", "f6", "z"]])
def test_history_is_the_same_however_it_arrives(spark, cuts):
    states = spark.createDataFrame(DELIVERED, STATES)
    name, path = unique_name("history"), run_dir(spark, "history")
    assert not add_deliveries(spark, states.limit(0), name, "id", ["name", "age"], "file", path)
    assert spark.table(name).count() == 0
    closed = set()
    for cut in cuts:
        due = states.where(states.file <= cut)
        assert add_deliveries(spark, due, name, "id", ["name", "age"], "file", path)
        assert not add_deliveries(spark, due, name, "id", ["name", "age"], "file", path)
        rows = spark.table(name).collect()
        assert closed <= {tuple(r) for r in rows if not r.is_current}
        closed = {tuple(r) for r in rows if not r.is_current}
        current = [r.id for r in rows if r.is_current]
        assert sorted(current) == sorted({r.id for r in rows})
    whole = versions(states, "id", ["name", "age"], "file").collect()
    assert sorted(map(str, rows)) == sorted(map(str, whole))
    assert [(r.version, r.valid_from, r.valid_to) for r in sorted(rows) if r.id == 1] == [(1, "f1", "f3"), (2, "f3", "f6"), (3, "f6", None)]
