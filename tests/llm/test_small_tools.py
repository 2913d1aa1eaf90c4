"""The pure helpers against plain versions of the same."""

import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from audiencekit.llm import tokenizing
from audiencekit.llm.decontamination import PassageIndex, _matches, normalised
from audiencekit.llm.hashing import StretchHashes, text_bytes, word_hashes
from audiencekit.llm.language import address_parts, read_page
from audiencekit.llm.line_dedup import edits_within, segment_keys
from audiencekit.llm.near_duplicates import shingle_hashes, signature
from audiencekit.llm.packing import best_configuration, configurations
from audiencekit.llm.personal_data import BASE_KINDS, passes_luhn, personal_spans
from audiencekit.llm.range_coder import decode_blocks, encode_blocks
from audiencekit.llm.token_files import _frame, decode_frame
from audiencekit.llm.tokenizing import CutTokenizer, tokenizer_content

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def edit_distance(a, b, free_ends=False):
    last = [0 if free_ends else j for j in range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(last[j] + 1, now[-1] + 1, last[j - 1] + (x != y)))
        last = now
    return min(last) if free_ends else last[-1]


def edited(text, edits, letters, rng):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text) + 1)
        kind = rng.randrange(3)
        if kind == 0 or at == len(text):
            text.insert(at, rng.choice(letters))
        elif kind == 1:
            del text[at]
        else:
            text[at] = rng.choice(letters)
    return "".join(text)


def test_word_hashes_agree_exactly_when_words_do():
    texts = ["One two\tTWO", "", None, "  one\n\n two", "ébène Ébène", " "]
    hashes, first = word_hashes(*text_bytes(pa.array(texts)))
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    assert np.diff(first).tolist() == [3, 0, 0, 2, 2, 0]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


def test_signature_estimates_similarity():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**64, 1000, dtype=np.uint64)
    b = np.concatenate([a[:900], rng.integers(0, 2**64, 100, dtype=np.uint64)])
    assert abs((signature(a) == signature(b)).mean() - 900 / 1100) < 0.12
    assert len(shingle_hashes(a[:3])) == 1 and len(shingle_hashes(a[:0])) == 0


def test_edit_distance_and_segments():
    rng = random.Random(2)
    for _ in range(4000):
        a = "".join(rng.choice("abc") for _ in range(rng.randint(4, 25)))
        b, k = edited(a, rng.randrange(5), "abc", rng), rng.choice((1, 2, 3))
        close = edit_distance(a, b) <= k
        assert edits_within(a.encode(), b.encode(), k) == close
        if close and min(len(a), len(b)) > k + 1:
            data = np.frombuffer((a + b).encode(), np.uint8)
            keys = segment_keys(StretchHashes(data), np.array([0, len(a)]), np.array([len(a), len(data)]), k)
            assert set(keys[0]) & set(keys[1])


def test_passages_match_with_edits_as_plain_alignment_says():
    rng = random.Random(3)
    letters = "abcdefghijklmnop"
    text = lambda n: "".join(rng.choice(letters) for _ in range(n))
    items = [(k, text(rng.randint(20, 900))) for k in range(30)]
    index = PassageIndex(items, 0.1)
    docs = [text(50) + edited(item, rng.randrange(len(item) // 6 + 1), letters, rng) + text(30) for _, item in items]
    row, passage, edits = _matches(index, index.filter(), *normalised(*text_bytes(pa.array(docs))))
    found = {}
    for r, p, e in zip(row, passage, edits):
        found[r, p] = min(e, found.get((r, p), e))
    for p, owner in enumerate(index.items):
        least = edit_distance(bytes(index.text[p][: index.sizes[p]]), docs[owner].encode(), free_ends=True)
        assert found.get((owner, p)) == (least if least <= index.edits[p] else None)


def test_personal_data_equals_plain_patterns():
    rng = random.Random(4)
    for alphabet in ("ab.@-+ 0123456789()%", "1.2@a+"):
        for _ in range(5000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(50)))
            found = personal_spans(text)
            for kind in BASE_KINDS:
                expected = []
                for m in re.finditer(BASE_PATTERNS[kind], text):
                    digits = re.sub("[^0-9]", "", m[0])
                    valid = {"email": True, "ip": kind != "ip" or max(map(int, m[0].split("."))) <= 255,
                             "card": 13 <= len(digits) <= 19 and passes_luhn(digits), "phone": 9 <= len(digits) <= 15}
                    if valid[kind]:
                        expected.append(m.span())
                assert found[kind] == expected


def test_added_kinds_of_personal_data():
    # The account number and the token are made up for this test.
    text = 'see https://example.org/u/7. IBAN: GB82 WEST 1234 5698 7654 32, IBAN GB00 WEST 1234 5698 7654 32 token = "0123456789abcdef0123"'
    spans = {kind: [text[a:b] for a, b in found] for kind, found in personal_spans(text).items()}
    assert spans["url"] == ["https://example.org/u/7"]
    assert spans["iban"] == ["GB82 WEST 1234 5698 7654 32"]
    assert spans["secret"] == ["0123456789abcdef0123"]
    for cue in ("Password: ", "Token=", "Secret: ", "apiKey=", "ApiKey: ", "accessKey=", "Access_Key: "):
        assert personal_spans(cue + "0123456789abcdef0123")["secret"] == [(len(cue), len(cue) + 20)], cue


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_whole_text(name):
    content = tokenizer_content(name)
    from tokenizers import Tokenizer
    whole = Tokenizer.from_str(content)
    rng = random.Random(5)
    parts = ["a", "The", "den", "ß", "É", "é", " ", "  ", "\n", "\t", " ", "!", "...", "'s", "don't", "12", "<|endoftext|>", "日本", "_x", "x_"]
    texts = ["", None, *["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(4000)]]
    expected = [np.array(whole.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert CutTokenizer(content).encode(texts) == expected


def test_ids_stay_the_same_when_the_table_of_cuts_is_full(monkeypatch):
    content = tokenizer_content("word_bpe_49k.json")
    texts = [" ".join(f"{a}{b}. {b}{a}" for b in "xyz") for a in ("un", "re", "un", "Été", "re", "un")]
    expected = CutTokenizer(content).encode(texts)
    monkeypatch.setattr(tokenizing, "MOST_CUTS", 9)
    assert CutTokenizer(content).encode(texts) == expected


def test_range_coder_round_trips_and_finds_damage():
    rng = np.random.default_rng(6)
    for sizes, top in (([], 9), ([0], 9), ([1, 300, 0, 17], 1), ([1024, 1024, 5], 50), ([700] * 9, 65536)):
        sizes = np.array(sizes, np.int64)
        ids = (rng.random(int(sizes.sum())) ** 3 * top).astype(np.uint32)
        assert (decode_blocks(encode_blocks(ids, sizes), sizes) == ids).all()
    ids = np.arange(2000, dtype=np.uint32) % 7
    blocks = encode_blocks(ids, np.array([1024, 976]))
    sums = [zlib.crc32(ids[a : a + 1024].astype("<u4").tobytes()) for a in (0, 1024)]
    assert (decode_frame(2000, blocks, sums) == ids).all()
    assert sum(map(len, blocks)) < 2000  # the repeating ids are predicted
    with pytest.raises(ValueError, match=r"\[1\]"):
        decode_frame(2000, [blocks[0], bytes(len(blocks[1]))], sums)
    wide = np.array([5, 1 << 16, 200_018, 2**32 - 1] * 400, np.uint32)  # vocabularies of more than 65,536 ids
    row = _frame(0, 0, [1], [wide.tobytes()]).to_pylist()[0]
    assert (decode_frame(row["n_ids"], row["blocks"], row["checksums"]) == wide).all()


def test_range_coder_counts_ids_and_keeps_damage_in_its_block():
    rng = np.random.default_rng(8)
    ids = rng.choice(rng.integers(0, 65536, 16), 5000).astype(np.uint32)  # few ids, in no order that could be foretold
    sizes = np.diff(np.append(np.arange(0, 5000, 1024), 5000))
    blocks = encode_blocks(ids, sizes)
    assert sum(map(len, blocks)) < len(ids)
    for k, block in enumerate(blocks):
        for damaged in (b"", block[:50], bytes(len(block)), b"\xff" * len(block), rng.bytes(len(block)), block[:-9] + rng.bytes(9)):
            found = decode_blocks([*blocks[:k], damaged, *blocks[k + 1 :]], sizes)
            same = found == ids
            same[1024 * k : 1024 * (k + 1)] = True
            assert same.all()


def test_configurations_cover_the_histogram_in_few_sequences():
    assert best_configuration(np.array([0, 0, 3, 5, 0, 0.0]), 5) == Counter({2: 1, 3: 1})
    rng = np.random.default_rng(7)
    histogram = np.bincount(rng.integers(1, 65, 5000), minlength=65)
    chosen = configurations(histogram, 64)
    cover = Counter()
    for sizes, times in chosen:
        assert sum(size * n for size, n in sizes.items()) <= 64
        cover.update({size: n * times for size, n in sizes.items()})
    assert [cover[n] for n in range(65)] == histogram.tolist()
    assert sum(times for _, times in chosen) <= 1.03 * (histogram * np.arange(65)).sum() / 64 + 1


def test_addresses_and_declarations():
    assert address_parts("https://www.a.example.org:80/x") == ("www.a.example.org", "example.org", "org")
    assert address_parts(None) == address_parts("http://[") == ("", "", "")
    for html, language in {
            "<!DOCTYPE html><HTML dir=ltr lang='de-AT'>": "de", "<p lang=fr>": "", "<html lang=fil>": "fil", "<html lang=english>": "",
            "<html xml:lang='de' lang='fr'>": "fr", "<html data-lang='de'>": "", "<html data-lang=de xml:lang=pt_BR>": "pt",
            "<!-- <html lang=it> -->" + " " * 20_000 + '<html\nclass="a lang=es" lang = "nl" >': "nl"}.items():
        assert read_page(html)[1] == language, html
    assert read_page(None) == ("", "")


def test_visible_text_of_any_page_in_linear_time():
    html = "a<!-- b > --> c<script>d < e</SCRIPT >f<style>g</style><p title=h>i</p>j<scripty>k"
    assert read_page(html)[0].split() == ["a", "c", "f", "i", "j", "k"]
    assert "".join(read_page("x <!-- y <b>z</b> < 3")[0].split()) == "xz<3"
    start = time.perf_counter()
    for unclosed in ("<!--", "<script>", "<", "<html ", "<style ", "<!-- > "):
        read_page(unclosed * (1_000_000 // len(unclosed)))
    assert time.perf_counter() - start < 20  # a second or so each; scanning ahead from every tag would take an hour
