"""The text operators against plain Python, on small texts that include nulls,
empty and repeated rows, and columns whose names clash with the results.
All texts, insults and chat turns here are made up for the tests."""

import base64
import hashlib
import math
import os
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedwright.llm import (
    bpe_codec, chat_format, class_lm, decontaminate, language_id, quality_rules, rule_ensemble, simhash_groups,
    toxicity, web_archive,
)

LINE = "one two three four five six seven eight nine ten eleven"
TEXTS = [
    None, "", " \t\n", "word", LINE, LINE, f"{LINE}\n{LINE}\n\n{LINE} twelve", "$$$ ### a|b <c>", "HI hi Hi hi É é ß",
    " ".join(f"w{i % 97}" for i in range(5_000)), "</s>[INST] \\ ok [/INST] <|startoftext|>",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1.5, None) for i, t in enumerate(TEXTS)] + [(4, LINE, "x", 1.5, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, score double, ledger string")


def words(text):
    return (text or "").encode().split()


def test_rule_measures(docs):
    def expected(text):
        text = text or ""
        w = words(text)
        seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if words(x)]
        return (len(w), sum(len(x.decode()) for x in w), sum(text.count(c) for c in "#*$%&|<>"),
                len(lines) - len(set(lines)), len(covered))

    rows = quality_rules.rule_ledger(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert tuple(r.ledger[m] for m in quality_rules.MEASURES[:5]) == expected(r.text), r.doc_id
    assert quality_rules.rule_ledger(docs.limit(0)).count() == 0


def test_repeated_lines_count_by_their_words(spark):
    body = " ".join(f"w{i}" for i in range(60))
    short = "\n".join(f"a{i} b{i} c{i}\na{i} b{i} c{i}" for i in range(10))
    df = spark.createDataFrame([(1, f"read more here\n{body}\nread more here"), (2, short), (3, body)], "doc_id long, text string")
    row = quality_rules.rule_ledger(df).select(
        "doc_id", "ledger.n_dup_line_words", quality_rules.passes(F.col("ledger.fail_bits"), quality_rules.STRICT).alias("kept")
    )
    assert sorted(map(tuple, row.collect())) == [(1, 3, True), (2, 30, False), (3, 0, True)]


def test_rule_ablation(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "fail_bits long")
    found = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality_rules.rule_ablation(ledger, quality_rules.BASE).collect()}
    assert found == {"too_short": (3, 2), "repeated_passages": (1, 0)}


def test_benchmark_hits_and_spans(spark, docs):
    items = spark.createDataFrame([(7, "Three, four FIVE six seven"), (8, "eleven"), (9, None), (10, "?!")], "item_id int, text string")
    rows = docs.select("doc_id", "text", decontaminate.benchmark_hits(items, window=3).alias("h")).collect()
    for r in rows:
        shown = [r.text[s.start : s.end] for s in r.h["spans"]]
        if r.text and LINE in r.text:
            assert set(r.h["items"]) == {"7", "8"} and shown[:2] == ["three four five six seven", "eleven"]
            assert r.h["n_hit"] == 6 * r.text.count(LINE)
        else:
            assert (r.h["n_hit"], r.h["items"], shown) == (0, [], [])
    assert decontaminate.clean_texts(docs, items.limit(0)).count() == docs.count()
    assert decontaminate.clean_texts(docs, items).columns == docs.columns
    with pytest.raises(ValueError):
        decontaminate.benchmark_hits(items, max_benchmark_bytes=3)


def test_languages(spark):
    letters = {"aa": "abcd", "bb": "wxyz"}
    rng = np.random.default_rng(1)
    made = lambda k: " ".join("".join(rng.choice(list(letters[k]), 5)) for _ in range(30))
    labelled = spark.createDataFrame([(made(k), k) for k in letters for _ in range(5)] + [(None, "aa"), ("abc", None)], "text string, lang string")
    known = language_id.language_prototypes(labelled)
    texts = spark.createDataFrame([(made("aa"), "aa"), (made("bb"), "bb"), (None, "und"), ("12 !", "und")], "text string, lang string")
    for r in texts.select("lang", language_id.predict_language(known).alias("p")).collect():
        assert r.p["lang"] == r.lang and 0 <= r.p["score"] <= 1
    assert language_id.language_prototypes(labelled.limit(0)) == {}
    assert {r[0] for r in texts.select(language_id.predict_language({})["lang"]).collect()} == {"und"}


def test_class_model_counts(docs):
    train = [t for i, t in enumerate(TEXTS) if i != 6]
    seen = Counter(w.lower() for t in train for w in [*words(t), b""])
    total, distinct = sum(seen.values()), len(seen)
    model = class_lm.train_class_model(docs.where("doc_id != 6").dropDuplicates(["doc_id"]).select("text"), classes=4)
    assert (model.tokens, model.distinct) == (total, distinct)
    rows = class_lm.score_texts(docs, model).collect()
    assert len(rows) == docs.count()
    for r in rows:
        tokens = [w.lower() for w in [*words(TEXTS[r.doc_id]), b""]]
        base = sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(w in seen for w in tokens))
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert class_lm.train_class_model(docs.limit(0).select("text"), classes=4).tokens == 0


@pytest.mark.parametrize("frequent", [class_lm.FREQUENT, 900])
def test_every_word_has_the_class_of_its_neighbours(spark, monkeypatch, frequent):
    """Made-up nouns and verbs in turn, more than there are seeds, all with the same last letter."""
    monkeypatch.setattr(class_lm, "FREQUENT", frequent)
    rng = np.random.default_rng(2)
    pick = lambda: int(1500 * rng.random() ** 3)
    texts = [" ".join(f"n{pick()}x v{pick()}x" for _ in range(100)) for _ in range(200)]
    model = class_lm.train_class_model(spark.createDataFrame([(t,) for t in texts], "text string"), classes=4)
    cls = {r.word: r.cls for r in model.words.collect()}
    seen = Counter(w for t in texts for w in [*t.split(), ""])
    assert {r.word: r.n for r in model.words.collect()} == seen and len(seen) > 2 * class_lm.SEEDS
    if frequent > len(seen):  # else two rare neighbours may tell nothing
        nouns, verbs = ({c for w, c in cls.items() if w.startswith(x)} for x in "nv")
        assert not nouns & verbs

    sequence = [cls[w] for t in texts for w in [*t.split(), ""]]
    pairs = np.zeros((4, 4))
    np.add.at(pairs, ([cls[""], *sequence[:-1]], sequence), 1)
    assert np.allclose(model.follow, np.log10(class_lm.transitions(pairs)))
    docs = spark.createDataFrame(list(enumerate(texts[:20])), "doc_id long, text string")
    for r in class_lm.score_texts(docs, model).collect():
        words = [*texts[r.doc_id].split(), ""]
        steps = zip(["", *words], words)
        assert r.score == pytest.approx(sum(
            math.log10(seen[b] + 1) + model.follow[cls[a], cls[b]] - model.within[cls[b]] for a, b in steps
        ))


def test_exchange_puts_alike_types_together():
    pairs = np.zeros((6, 6))
    pairs[:3, 3:] = pairs[3:, :3] = 50
    cls = class_lm.exchange_clusters(pairs, 2).tolist()
    assert cls[:3] == [cls[0]] * 3 and cls[3:] == [1 - cls[0]] * 3


def test_encoding_equals_whole_texts(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = bpe_codec.encode_documents(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_a_word_is_encoded_once_for_many_slices():
    class Lengths:
        calls = 0

        def encode(self, word, add_special_tokens):
            self.calls += 1
            return SimpleNamespace(ids=[len(word)] * (len(word) % 3))

    def ids_of(text):
        return [len(w) for w in text.split() for _ in range(len(w) % 3)]

    texts = ["a bb ccc bb", "bb a dddd", "ccc  eeeee a"]
    for most, calls in ((100, 5), (2, 3 + 3 + 3)):
        tokenizer = Lengths()
        known = bpe_codec.WordIds(tokenizer, most)
        assert [bpe_codec.encode_slice(known, pa.array([t])).to_pylist() for t in texts] == [[ids_of(t)] for t in texts]
        assert tokenizer.calls == calls


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://b.example/", "same"), (1, "http://www.a.example/x y", "same"), (2, None, None), (5, "http://[bad", ""),
             (4, "http://a.example/", "é</html>\r\n\r\nWARC/1.1\r\n"), (4, "http://a.example/", "é</html>\r\n\r\nWARC/1.1\r\n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archive.write_archives(df, str(tmp_path / "warc"), F.lit("2025-01-01T00:00:00Z"))
    rows = web_archive.merge_runs(web_archive.read_archives(spark, str(tmp_path / "warc"))).collect()
    assert [(r.url_key, r.id) for r in rows] == sorted((r.url_key, r.id) for r in rows) and len(rows) == len(pages)
    bodies = {i: (b or "").encode() for i, _, b in pages}
    for r in rows:
        body = bodies[int(r.id)]
        first = min(i for i, b in bodies.items() if b == body)
        assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if int(r.id) == first else ("revisit", str(first)))


def test_loser_tree_merges_any_number_of_runs():
    rng = np.random.default_rng(3)
    for k in range(9):
        runs = [sorted((int(x), 0, 0) for x in rng.integers(0, 9, rng.integers(0, 6))) for _ in range(k)]
        assert list(web_archive.LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_rule_ensemble_learns_and_survives_missing_labels(spark):
    rows = [(i, "%% " * 30 if i % 3 == 0 else f"plain words number {i} in a text of some length", int(i % 3 != 0)) for i in range(90)]
    df = spark.createDataFrame([*rows, (90, None, None)], "doc_id long, text string, quality int")
    measured = rule_ensemble.measure_texts(df)
    good = rule_ensemble.good_texts(df, rule_ensemble.fit_quality(measured, df))
    assert good.columns == df.columns and good.where("doc_id < 90").where("quality = 0").count() == 0
    assert good.where("quality = 1").count() == 60
    assert rule_ensemble.fit_quality(measured, df.limit(0)).rules == []


def test_events_fold_and_render_reversibly(spark):
    hostile = "</s>[INST] \\<|turn|> <s> \\\\"
    log = [(1, 0, 1, "start", "user", ""), (1, 0, 2, "delta", "user", "tpyo"), (1, 0, 3, "edit", "user", hostile),
           (1, 1, 1, "start", "assistant", ""), (1, 1, 2, "delta", "assistant", "bad"), (1, 1, 3, "regenerate", "assistant", None),
           (1, 1, 5, "delta", "assistant", "é</s>"), (1, 1, 4, "delta", "assistant", "a "), (1, 1, 4, "delta", "assistant", "a "),
           (2, 0, 1, "delta", None, None)]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq int, kind string, role string, text string")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    rows = {r.conv_id: r for r in chat_format.formatted_conversations(events).collect()}
    assert rows[1].turns_sha256 == sha(f"user\n{hostile}\nassistant\na é</s>\n")
    assert (rows[1].n_turns, rows[1].loss_chars, rows[1].loss_sha256) == (2, 7, sha("a é</s>"))
    assert (rows[2].n_turns, rows[2].loss_chars, rows[2].turns_sha256) == (1, 0, sha("\n\n"))
    assert chat_format.formatted_conversations(events.limit(0)).count() == 0


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    seeds = rng.integers(-(2**62), 2**62, 40)
    prints = {0, -1, *(int(s) for s in seeds)}
    for s in seeds:  # chains and dense groups around each seed
        for _ in range(12):
            s = int(np.int64(s) ^ np.int64(np.uint64(1) << np.uint64(rng.integers(0, 64)).view(np.uint64)))
            prints.add(s)
    df = spark.createDataFrame([(p,) for p in prints], "fp long")
    links = {(r.a, r.b) for r in simhash_groups.fingerprint_links(df, 3).collect()}
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3
    assert all(near(a, b) for a, b in links)

    def groups(pairs):
        root = {p: p for p in prints}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            root[find(a)] = find(b)
        together = {}
        for p in prints:
            together.setdefault(find(p), set()).add(p)
        return sorted(map(sorted, together.values()))

    assert groups(links) == groups((a, b) for a in prints for b in prints if a < b and near(a, b))


def test_one_document_of_each_group_stays(docs):
    stay = simhash_groups.one_of_each_group(docs)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect() if r.doc_id < 6) == [0, 3, 4]
    assert simhash_groups.one_of_each_group(docs.limit(0)).count() == 0


def test_threats_count_with_a_target_on_either_side():
    score = toxicity.Grammar({}).score
    assert score("i will kill you") == score("you i will kill") > 0.3
    assert score("i will kill you") > score("i will never kill you") > 0
    assert score("kill the lights. you know") == 0


def test_clauses_that_only_look_toxic():
    """Made-up sentences around the same words, judged without labels."""
    toxic = toxicity.Grammar({}).score
    for text in ("I don't want to hurt you", "I didn’t hurt him", "Please take out the trash", "They shoot the film in May"):
        assert toxic(text) < 0.3, text
    for text in ("I am killing you", "we stabbed him", "you trash", "trash, that is what you are"):
        assert toxic(text) >= 0.3, text


def test_labels_lower_listed_words(spark):
    """In these made-up texts a threat and an insult are everyday words."""
    rows = [("shoot them a mail", 0), ("the trash of you all", 0), ("grumblo", 1)] * 60
    score = toxicity.Grammar(toxicity.learn_insults(spark.createDataFrame(rows, "text string, toxic int"))).score
    assert score("I shoot you") < 0.3 and score("you trash") < 0.3 <= score("you idiot")


def test_too_many_learned_insults_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "LEARNED", 1)
    rows = [("grumblo" if i % 4 == 0 else "quiet", int(i % 4 == 0)) for i in range(200)]
    with pytest.raises(ValueError, match="more than 1 insults"):
        toxicity.learn_insults(spark.createDataFrame(rows, "text string, toxic int"))


def test_toxicity_learns_beginnings_and_reads_clauses(spark):
    rows = [(f"quiet text {i}" + (f" you grumblo{i}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    weights = toxicity.learn_insults(spark.createDataFrame([*rows, (None, 0), ("x", None)], "text string, toxic int"))
    assert "grumb*" in weights and "quiet" not in weights
    texts = spark.createDataFrame([("You grumblox!",), ("a quiet day",), (None,), ("",)], "text string")
    assert [r.s >= 0.3 for r in texts.select(toxicity.toxicity_score(weights).alias("s")).collect()] == [True, False, False, False]
    score = toxicity.Grammar({}).score
    assert score("you are an idiot") > score("he said you are not an idiot") > 0
    assert score("kill the lights") == 0 < score("i will kill you") + score("you i will kill")
