"""Ranked search, language identification and conversation repair against plain versions.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakehold.llm import conversation_repair, language_id, lexical_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def ranked(docs, items, best):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    documents, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(word for _, c in counts for word in c)
    for item, text in items:
        scores = []
        for i, c in counts:
            size = 75 + 25 * c.total() * documents // max(1, length)
            score = sum(times * math.floor(1000 * math.log((2 * documents + 2) / (2 * held[word] + 1)))
                        * (10 ** 9 * c[word] // (1000 * c[word] + 12 * size)) for word, times in Counter(terms(text)).items())
            scores += [(-score, i)] if score else []
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1))


@pytest.fixture(scope="module")
def corpus():
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcDEé中9") for _ in range(rnd.randint(1, 3))) for _ in range(80)]
    texts = [None, "", " .,- ", "same text", "same text", "same text", " ".join(rnd.choices(words, k=20_000)),
             *(rnd.choice(" \n-_").join(rnd.choices(words, k=rnd.randint(1, 60))) for _ in range(120))]
    items = [(i, " ".join(rnd.choices(words, k=12))) for i in range(9)] + [(20, None), (21, "?"), (22, "text TEXT same"), (23, "nowhere")]
    return list(enumerate(texts)), items


def test_search_equals_scoring_every_document(spark, corpus, monkeypatch):
    docs, items = corpus
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, score string, rank int").repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    want = sorted(ranked(docs, items, 7))
    assert sorted(map(tuple, lexical_search.search(documents, asked, 7).collect())) == want
    monkeypatch.setattr(lexical_search, "QUERIES", 4)
    monkeypatch.setattr(lexical_search, "CELLS", 300)
    assert sorted(map(tuple, lexical_search.search(documents, asked, 7).collect())) == want


def test_search_in_and_for_nothing(spark, corpus):
    documents = spark.createDataFrame([(None, "a b"), (1, "a"), (None, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(None, "b"), (4, "b"), (4, "c")], "item_id long, text string")
    found = [(r.item_id, r.rank, r.doc_id) for r in lexical_search.search(documents, asked).collect()]
    assert sorted(found, key=str) == [(4, 1, None), (4, 2, None), (None, 1, None), (None, 2, None)]
    assert lexical_search.search(documents.limit(0), asked).count() == 0
    assert lexical_search.search(documents, asked.limit(0)).count() == 0


def test_queries_share_sums():
    shared = lexical_search.SharedTerms([[b"a", b"b", b"c", b"d"], [b"a", b"b", b"c", b"e"], [b"a", b"b", b"c", b"a"]])
    assert (shared.sets, len(shared.nodes)) == (4, 4)  # {a, b, c} once, then one set more for each query


def plain_length(text: str, taught: list[str]) -> float:
    """Code length in bits of a text, byte by byte, from counts of what follows each context."""
    order, counts = language_id.ORDER, defaultdict(Counter)
    spaced = lambda t: b" " * order + t.encode().lower()
    for other in map(spaced, taught):
        for i in range(order, len(other)):
            for n in range(order + 1):
                counts[other[i - n:i]][other[i]] += 1
    bits, data = 0.0, spaced(text)
    for i in range(order, len(data)):
        for n in range(order, -1, -1):
            seen = counts.get(data[i - n:i])
            if seen and data[i] in seen:
                bits -= math.log2(seen[data[i]] / (seen.total() + len(seen)))
                break
            bits -= math.log2(len(seen) / (seen.total() + len(seen))) if seen else 0
        else:
            bits += 8
    return bits


def test_code_lengths_equal_those_of_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_PIECE", 7)
    taught = {"en": ["the cat and the hat", "This is THAT"], "xx": ["żółć żó", ""]}
    rows = [(i, t, lang) for i, (lang, t) in enumerate((lang, t) for lang, ts in taught.items() for t in ts)]
    trees = language_id.learn(spark.createDataFrame([*rows, (9, None, "en"), (10, "no language", None)],
                                                    "doc_id long, text string, lang string"), F.lit(True))
    texts = ["the hats", "", "żółty", "q", "that and this, and the cat again"]
    got = trees.of(texts) / language_id.PART
    want = [[plain_length(t, taught[lang]) for lang in trees.langs] for t in texts]
    assert trees.langs == ["en", "xx"] and got == pytest.approx(np.array(want), abs=0.01)


def test_languages_of_odd_texts(spark):
    rows = [(1, "the cat", "en"), (2, "die katze", "de"), (3, None, "en"), (4, "12 !", "de"), (5, "", None), (None, "the cat", "de"),
            (6, "die katze " * 50_000, None), (1, "the cat", "en")]
    documents = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    got = [(r.doc_id, r.lang_pred) for r in language_id.identify(documents, language_id.learn(documents, F.lit(True))).collect()]
    want = [(1, "en"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "de"), (None, "en")]
    assert sorted(got, key=str) == sorted(want, key=str)
    nothing = language_id.learn(documents, F.lit(False))
    assert {r.lang_pred for r in language_id.identify(documents, nothing).collect()} == {"und"}
    assert language_id.identify(documents.limit(0), nothing).count() == 0


def test_held_out_languages_are_told(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    told = language_id.document_languages(spark, folder).where("held_out").join(known, "doc_id")
    assert told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def repaired(turns):
    """Cost, edits and lines of the cheapest repair: every state keeps its best way so far."""
    roles = {"u": "user", "a": "assistant"}
    follows = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    def with_inserts(ways):
        for _ in range(4):
            for state, (cost, edits, lines) in list(ways.items()):
                for role in roles.keys() & follows[state].keys():
                    ways[role] = min(ways.get(role, (999,)), (cost + 5, edits + "I", [*lines, f"{roles[role]}:"]))
        return ways
    ways = with_inserts({"": (0, "", [])})
    for role, text, fault in turns:
        new = defaultdict(lambda: (999,))
        for state, (cost, edits, lines) in ways.items():
            new[state] = min(new[state], (cost + 2, edits + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            for then in follows[state]:
                late = 5 * (fault == "truncated")
                if role[:1] == then:
                    new[then] = min(new[then], (cost + late, edits + "K", [*lines, f"{role}:{text}"]))
                if then in roles:
                    new[then] = min(new[then], (cost + late + 1, edits + "R", [*lines, f"{roles[then]}:{text}"]))
        ways = with_inserts(dict(new))
    return min(ways[state] for state in ("", "a") if state in ways)


def test_repairs_equal_trying_every_way(spark):
    rnd, rows, want = random.Random(7), [], {}
    for conv_id in [None, *range(150)]:
        turns = [(rnd.choice([None, *range(9)]), rnd.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
                  rnd.choice([None, "", "\t\n", "Yes.", "No", "Why? ", f"é{rnd.random()}!"])) for _ in range(rnd.choice([1, 2, 5, 9, 30]))]
        rows += [(turn, text, conv_id, role, "x") for turn, role, text in turns]
        seen, flagged = set(), []
        ordered = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, *map(str, t)))
        for _, role, text in ordered:
            fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen
                     else "none" if text.strip()[-1] in ".!?" else "truncated")
            seen.add((role, text))
            flagged.append((role, text, fault))
        numbers = {t for t, *_ in turns if t is not None}
        faults = Counter(fault for *_, fault in flagged)
        cost, edits, lines = repaired(flagged)
        want[conv_id] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults["blank"], faults["duplicate"],
                         faults["truncated"], sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(flagged, flagged[1:])),
                         cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    turns = spark.createDataFrame(rows, "turn int, text string, conv_id long, role string, edit string").repartition(3)
    assert {r.conv_id: tuple(r)[1:] for r in conversation_repair.summaries(turns).collect()} == want
    assert conversation_repair.summaries(turns.limit(0)).count() == 0


def test_edits_name_the_new_roles(spark):
    turns = spark.createDataFrame([("c", 1, "user", "Hi!"), ("c", 2, "user", "Hello."), ("c", 3, "user", "Hi!"), ("c", 4, "user", "x" * 10 ** 6 + "?")],
                                  "conv_id string, turn int, role string, text string")
    got = [(r.turn, r.fault, r.edit, r.new_role) for r in conversation_repair.repair(turns).collect()]
    assert got == [(1, "none", "D", None), (2, "none", "K", "user"), (3, "duplicate", "D", None), (4, "none", "R", "assistant")]
