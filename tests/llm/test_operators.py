"""Every operator over a small corpus with odd rows, an empty one, and plain versions of the same."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from audiencekit.llm.decontamination import benchmark_matches, without_benchmark
from audiencekit.llm.language import page_languages
from audiencekit.llm.line_dedup import line_groups, repeated_lines, repeated_lines_by_document, without_repeated_lines
from audiencekit.llm.near_duplicates import duplicate_groups, keep_first_of_groups
from audiencekit.llm.packing import pack, token_pieces
from audiencekit.llm.personal_data import find_personal_data
from audiencekit.llm.quality_rules import fit_vote_model, keep_good, quality_verdicts, text_statistics, votes
from audiencekit.llm.site_quality import text_quality, with_site_evidence
from audiencekit.llm.token_files import read_token_files, write_token_files
from audiencekit.llm.tokenizing import tokenizer_content
from audiencekit.llm.toxicity import toxicity_scores
from corpus_pipeline import line_stage

WORDS = "the cat of a house and to in it is that for with on as was at by an be this from".split()


def sentence(seed, n=90):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("" if rng.random() < 0.8 else str(rng.randrange(100))) for _ in range(n))


LONG = " ".join(f"w{k % 997}" for k in range(60_000))
# Columns named like those that operators add are there to clash with them.
COLUMNS = "doc_id bigint, text string, node bigint, key string, n bigint, line int, component bigint, part int, kept boolean"
ROWS = [
    (0, sentence(1)), (1, sentence(1)), (2, sentence(1).replace("house", "home", 1)), (3, None), (4, ""), (5, " \n\t"),
    (6, LONG), (7, sentence(2) + "\n" + sentence(3)), (8, sentence(3) + "!\n" + sentence(4)), (8, sentence(3) + "!\n" + sentence(4)),
    (9, "BUY NOW $$$ " * 40), (10, "one two"), (11, "One TWO"), (None, sentence(5)),
]


@pytest.fixture(scope="module")
def corpus(spark):
    # Once a session has observed a write, it can't be sent to tasks; operators must not try to.
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    return spark.createDataFrame([(i, t, 1, None, 2, 3, 4, 5, None) for i, t in ROWS], COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_statistics_equal_plain_counts(corpus):
    found = {(r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in text_statistics(corpus).collect()}
    expected = set()
    for i, text in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if times[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        expected.add((i, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)))
    assert found == expected


def test_quality_verdicts(corpus, nothing):
    found = {r.doc_id: r for r in quality_verdicts(corpus).collect()}
    assert found[3].base_failed and not found[3].kept and found[10].base_failed
    assert not found[9].kept
    assert keep_good(nothing).count() == 0 and keep_good(corpus).columns == corpus.columns


def test_votes_of_rare_defects_are_learnt(spark):
    good = [(k, sentence(k, 120)) for k in range(60)]
    bad = [(100 + k, " ".join(w + "$$" for w in sentence(k, 120).split())) for k in range(4)]
    rows = spark.createDataFrame(good + bad, "doc_id bigint, text string")
    model = fit_vote_model(votes(text_statistics(rows)))
    assert model["vote_symbols"][0] > 0.95 > 0.6 > model["vote_symbols"][1]


def test_near_duplicates(corpus, nothing):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in duplicate_groups(corpus, 80).collect()}
    assert {i for i, (_, c) in found.items() if c == 0} == {0, 1, 2}
    assert found[3] == (0, 3) and found[4] == (0, 4) and found[5] == (0, 5)
    assert found[10] == (1, 10) and found[11] == (1, 10)  # too short for a shingle: the sequence itself
    assert None not in found and found[8][1] == 8
    kept = keep_first_of_groups(corpus)
    assert kept.columns == corpus.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({i for i, _ in ROWS if i not in (1, 2, 11)})  # the repeated row once
    assert duplicate_groups(nothing).count() == 0


def test_crowded_groups_lose_no_link(spark):
    """A chain of texts in which only neighbours are similar enough, all in the same buckets."""
    base = [f"word{k}" for k in range(400)]
    rows = [(k, " ".join(base[:k * 4] + [f"other{j}" for j in range(k * 4)] + base[k * 8:])) for k in range(24)]
    sets = {i: {tuple(t.split()[j : j + 5]) for j in range(len(t.split()) - 4)} for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == group


def test_lines(corpus, nothing):
    repeats = {(r.doc_id, r.line, r.first_doc_id, r.first_line) for r in repeated_lines(line_groups(corpus)).collect()}
    assert (1, 0, 0, 0) in repeats and (8, 0, 7, 1) in repeats and (2, 0, 0, 0) in repeats
    cut = without_repeated_lines(corpus)
    assert cut.schema == corpus.schema and cut.count() == len(ROWS)
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[1] == "" and texts[8] == sentence(4) and texts[3] is None and texts[None] == sentence(5) and texts[6] == LONG
    assert without_repeated_lines(nothing).count() == 0


def test_unlike_lines_of_two_letters_stay_apart(spark):
    # Of the two letters, line b has the one that a doesn't; sums of powers can't tell such lines apart.
    a = "".join("ab"[k.bit_count() % 2] for k in range(1024))
    b = a.translate(str.maketrans("ab", "ba"))
    found = line_groups(spark.createDataFrame([(1, a), (2, b), (3, a)], "doc_id bigint, text string"))
    assert {(r.doc_id, r.first_doc_id) for r in found.collect()} == {(1, 1), (2, 2), (3, 1)}


def test_short_lines_repeat_when_equal(spark, tmp_path):
    rows = [(1, "Menu\n\n" + sentence(31) + "\nRead on"), (2, sentence(31) + "\nMenu\nRead in\n\nMenu"), (3, "Read on\nMenu"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_lines, r.n_repeated, r.repeated) for r in repeated_lines_by_document(spark, str(tmp_path)).collect()}
    assert found == {1: (3, 0, []), 2: (4, 3, [0, 1, 4]), 3: (2, 2, [0, 1]), 4: (0, 0, []), 5: (0, 0, [])}
    assert {r.doc_id: r.text for r in line_stage(spark, docs, "").collect()} == {1: rows[0][1], 2: "Read in\n", 4: None}


def test_benchmark(spark, corpus, nothing):
    items = spark.createDataFrame([(5, sentence(3)[:200]), (6, None), (7, "short"), (8, "nowhere to be found in any text at all")],
                                  "item_id bigint, text string")
    found = benchmark_matches(corpus, items)
    assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == {(7, 5, 0), (8, 5, 0)}
    assert without_benchmark(corpus, items).count() == len(ROWS) - 3
    assert benchmark_matches(corpus, items.limit(0)).count() == benchmark_matches(nothing, items).count() == 0


def test_partly_quoted_benchmark_items(spark):
    item, short = re.sub(r"\W", "", sentence(21, 300))[:600], re.sub(r"\W", "", sentence(22))[:140]
    docs = [(1, sentence(23) + item[60:540] + sentence(24)), (2, item[225:375]), (3, sentence(25) + short[20:125]), (4, item[:60] + sentence(26))]
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id bigint, text string"),
                              spark.createDataFrame([(1, item), (2, short)], "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == {(1, 1, 0), (2, 1, 0), (3, 2, 0)}


def test_personal_data(spark, nothing):
    # Made-up address and number.
    rows = spark.createDataFrame([(1, "é mail a.b@example.com or +1 (555) 010-9999"), (2, None)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in find_personal_data(rows).collect()}
    assert found[1].spans == "email:7:22,phone:26:43" and found[1].n_phone == 1
    assert found[2].spans == "" and found[2].n_email == 0
    assert find_personal_data(nothing).count() == 0


def test_packing(corpus, nothing):
    content = tokenizer_content("byte_bpe_50k.json")
    pieces = pack(token_pieces(corpus, content, 256), 256).collect()
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    long = sorted((p.piece, p.start, p.length) for p in pieces if p.doc_id == 6)
    assert all(n == 256 for _, _, n in long[1:]) and [s for _, s, _ in long] == [sum(n for _, _, n in long[:k]) for k in range(len(long))]
    assert pack(token_pieces(nothing, content, 256), 256).count() == 0


def test_token_files(spark, corpus, nothing, tmp_path):
    content = tokenizer_content("word_bpe_49k.json")
    for rows, name in ((corpus, "some"), (nothing, "none")):
        write_token_files(rows, content, f"{tmp_path}/{name}", end_id=1)
    at = 0
    found = read_token_files(spark, f"{tmp_path}/some").orderBy(F.col("start")).collect()
    assert [r.doc_id for r in found] == sorted((i for i, _ in ROWS), key=lambda i: (i is not None, i))
    for r in found:
        assert r.start == at and len(r.ids) == 4 * r.n_tokens
        at += r.n_tokens
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_toxicity(spark, corpus, nothing):
    # Insults put into neutral sentences for this test.
    rows = [(k, sentence(k) + (" you pathetic idiot" if k % 3 == 0 else "")) for k in range(240)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0) if k % 7 else None) for k in range(200)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, labels, trees=5).collect()}
    assert all((scores[k] >= 0.7) == (k % 3 == 0) for k in range(200, 240)) and scores[900] == scores[901] < 0.7
    assert {r.score for r in toxicity_scores(corpus, labels.limit(0)).collect()} == {0.0}
    assert toxicity_scores(nothing, labels).count() == 0


def test_site_quality(spark, corpus, nothing):
    labels = spark.createDataFrame([(0, 1), (9, 0), (7, 1), (6, None)], "doc_id bigint, quality int")
    site = F.when(F.col("doc_id") > 4, "b"), F.lit(None)
    found = {r.doc_id: r for r in with_site_evidence(text_quality(corpus, labels, *site)).collect()}
    assert len(found) == 13 and found[0].kept and not found[9].kept
    assert with_site_evidence(text_quality(nothing, labels, *site)).count() == 0
    # Texts that say nothing leave the decision to the site.
    scored = spark.createDataFrame([(k, "good" if k < 50 else "bad", "", 0.9 if k < 49 else 0.5 if k in (49, 99) else 0.1) for k in range(100)],
                                   "doc_id bigint, site string, section string, p_text double")
    kept = {r.doc_id: r.kept for r in with_site_evidence(scored).collect()}
    assert kept[49] and not kept[99]


def test_page_languages(spark):
    english, german = "the cat and the dog of the house " * 5, "der Hund und die Katze sind in dem Haus " * 5
    page = lambda k, text, lang: (k, f"http://{'a' if text == english else 'b'}.example.org/", f"<html lang={lang}><p>{text}</p></html>")
    rows = [page(k, english, "en") for k in range(20)] + [page(k, german, "de") for k in range(20, 40)]
    rows += [page(40, german, "en"), (41, None, None), (42, "http://b.example.org/x", "<p></p>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r for r in page_languages(pages).collect()}
    assert len(found) == len(rows) and all(found[k].language == "en" for k in range(20))
    assert found[40].language == found[42].language == "de" and found[41].language in ("de", "en")
    assert page_languages(pages.limit(0)).count() == 0
    assert page_languages(pages.where("page_id > 40")).where("language IS NULL").count() == 2
