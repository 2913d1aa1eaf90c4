"""Searches and conversation repair against plain versions, on small made-up rows."""

import heapq
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiencekit.llm import conversation_repair as CR
from audiencekit.llm import lexical_search as LS
from audiencekit.llm import vector_search as VS


@pytest.mark.parametrize("block", [VS.BLOCK_NUMBERS, 40])
def test_vector_search_equals_sorting_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(VS, "BLOCK_NUMBERS", block)
    draw = random.Random(5)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(4)], "x") for i in range(60)]
    rows += [(i, [0.5, -0.5, 0.25, 0.0], "tie") for i in range(60, 90)]  # one vector many times
    rows += [(90, None, ""), (91, [], ""), (92, [1.0, None, 0.0, 0.0], ""), (93, [float("nan")] * 4, ""), (94, [float("inf")] * 4, ""),
             (None, [1.0] * 4, ""), (95, [1e30] * 4, ""), (96, [300.0, -900.0, 2e5, 1.0], ""), (3, rows[3][1], "again"), (100, [1.0, 2.0], "")]
    vectors = VS.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string"))
    got = sorted(map(tuple, VS.highest_products(vectors.where("vec_id % 4 = 0"), vectors, 5).collect()))
    held = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows[:90] + [rows[97]]}
    want = []
    for q in held:
        if q % 4 == 0:
            best = sorted((-sum(a * b for a, b in zip(held[q], v)), i) for i, v in held.items() if i != q)[:5]
            want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert got == sorted(want)


def test_vector_search_with_few_or_no_candidates(spark):
    vectors = VS.whole_vectors(spark.createDataFrame([(0, [1.0, 0.5]), (4, [-1.0, 0.25]), (8, [0.0, 0.0])], "vec_id long, embedding array<float>"))
    got = VS.highest_products(vectors, vectors, 5).groupBy("query_id").count().collect()
    assert sorted(map(tuple, got)) == [(0, 2), (4, 2), (8, 2)]
    assert VS.highest_products(vectors.where("vec_id = 1"), vectors, 5).count() == 0
    assert VS.highest_products(vectors.where("vec_id = 0"), vectors.where("vec_id = 0"), 5).count() == 0


def _plain_ranking(docs, items, k):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(words(t))) for i, t in docs]
    total, n_docs = sum(c.total() for _, c in held), sum(bool(c) for _, c in held)
    df, out = Counter(w for _, c in held for w in c), []
    for item in sorted({i for i, _ in items if i is not None}):
        scores = []
        for doc, c in held:
            m = 10 + 90 * c.total() * n_docs // total
            asked = {w for i, t in items if i == item for w in words(t)} & set(c)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in asked)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, n, doc, -s) for n, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("block", [8192, 20])
def test_word_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(LS, "BLOCK_DOCS", block)
    monkeypatch.setattr(LS, "BLOCK_ITEMS", 3)
    draw = random.Random(7)
    vocabulary = ["the", "The", "Été", "été", "naïve", "a1", "42", "ß"] + [f"w{i}" for i in range(100)]
    text = lambda n: draw.choice([" ", "_", "\n"]).join(vocabulary[min(int(draw.expovariate(0.05)), 107)] for _ in range(n))
    docs = [(i, text(draw.randint(1, 60))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "?!"), (None, "the w1"), (7, docs[7][1]), (203, text(20_000)), (204, docs[7][1])]
    items = [(i, text(12)) for i in range(6)] + [(6, text(900)), (7, None), (8, "nowhere"), (None, "the"), (2, "w3 w4")]
    got = LS.best_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int"),
                            spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(map(tuple, got.collect())) == _plain_ranking(docs, items, 10)
    assert LS.best_documents(spark.createDataFrame([], "doc_id long, text string"),
                             spark.createDataFrame(items, "item_id long, text string"), 10).count() == 0


def _cheapest_repair(turns):
    """(cost, letters, repaired turns) by trying edits from the cheapest up."""
    seen, faults = set(), []
    for role, text in turns:
        faults.append("useless" if not text.strip() or (role, text) in seen else "" if text.strip()[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, last, out = heapq.heappop(heap)
        if at == len(turns) and last in ("", "assistant"):
            return cost, letters, out
        if (at, last) in done:
            continue
        done.add((at, last))
        speaker = "assistant" if last == "user" else "user"
        heapq.heappush(heap, (cost + 5, letters + "I", at, speaker, (*out, (speaker, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 2, letters + "D", at + 1, last, out))
            if faults[at] != "useless":
                more = cost + 5 * (faults[at] == "truncated")
                heapq.heappush(heap, (more + 1, letters + "R", at + 1, speaker, (*out, (speaker, text))))
                if role == speaker or role == "system" and last == "":
                    heapq.heappush(heap, (more, letters + "K", at + 1, role, (*out, (role, text))))


@pytest.mark.parametrize("segment", [CR.SEGMENT_TURNS, 4])
def test_conversation_repair_is_the_cheapest(spark, monkeypatch, segment):
    monkeypatch.setattr(CR, "SEGMENT_TURNS", segment)
    draw = random.Random(3)
    # Made-up turns with every kind of damage.
    made = lambda: (draw.choice(["user", "assistant", "user", "assistant", "system", "Bot", " "]),
                    draw.choice(["", " \t", "Yes.", "No", *[f"Turn {i}." for i in range(30)], *[f"cut {i}" for i in range(9)]]))
    chats = {c: [made() for _ in range(draw.choice([1, 2, 3, 5, 8, 13, 40]))] for c in range(120)}
    rows = [(c, 2 * n, role, text, 0) for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    plans = CR.repair_plans(given)
    found = {r.conv_id: r for r in plans.collect()}
    repaired = {}
    for r in CR.repaired_turns(given, plans).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for c, turns in chats.items():
        cost, letters, out = _cheapest_repair(turns)
        assert (found[c].cost, found[c].audit, found[c].gaps) == (cost, letters, len(turns) - 1)
        assert repaired.get(c, []) == list(out)


def test_conversation_repair_takes_nulls_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    # Made-up turns: without a conversation, a number, a role or a text.
    given = spark.createDataFrame([(None, None, "user", "Hi."), (None, 3, "assistant", "Hello."), (1, None, None, "Who?"), (1, 5, "assistant", None)], schema)
    plans = CR.repair_plans(given)
    assert sorted(map(tuple, plans.collect()), key=str) == [(1, 0, 1, 0, 0, 1, 4, "DD"), (None, 0, 0, 0, 0, 0, 0, "KK")]
    assert CR.repaired_digests(given, plans).where("conv_id IS NULL").select(
        F.col("repaired_sha256") == F.sha2(F.lit("user:Hi.\nassistant:Hello."), 256)).first()[0]
    assert CR.repair_plans(given.limit(0)).count() == 0
