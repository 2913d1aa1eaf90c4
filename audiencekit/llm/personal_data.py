"""Personal data in texts, found by expanding anchors.

An Aho-Corasick automaton reads each text once and reports anchors: at-signs,
plus signs, digits, URL schemes and words that announce an identifier.  From
an anchor a small parser for each kind expands to the boundaries of the
address or number and validates it.  Texts without anchors cost one pass.

Spans are code-point offsets, end exclusive.  Within a kind they never
overlap: a stretch that fails its validation is passed over as a whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.tables import table

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("url", "iban", "secret")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_SCHEME_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_URL_REST = re.compile(r"://[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+(:[0-9]+)?([/?#][^\s\"'<>]*)?")
_IBAN = re.compile(r"[: ]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_SECRET = re.compile(r"[\"']? ?[:=] ?[\"']?([A-Za-z0-9_/+=.-]{16,})")
_IBAN_CUES = ("IBAN", "iban", "Iban")
_SECRET_CUES = ("token", "secret", "password", "api_key", "apikey", "access_key", "TOKEN", "SECRET", "PASSWORD",
                "API_KEY", "ACCESS_KEY", "Token", "Secret", "Password", "Api_key", "Api_Key", "apiKey", "ApiKey", "Apikey", "APIKEY",
                "Access_key", "Access_Key", "accessKey", "AccessKey")

#: A parser takes the text, the anchor's first and last offset and the end of
#: the kind's last stretch.  It returns the stretch and whether it is valid.
Parser = Callable[[str, int, int, int], tuple[int, int, bool] | None]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(x), 10)) for x in even)) % 10 == 0


def _email(text: str, at: int, _: int, free: int) -> tuple[int, int, bool] | None:
    start = at
    while start > free and text[start - 1] in _LOCAL_PART:
        start -= 1
    found = _DOMAIN.match(text, at) if start < at else None
    return found and (start, found.end(), True)


def _ip(text: str, at: int, _: int, free: int) -> tuple[int, int, bool] | None:
    if at > free and "0" <= text[at - 1] <= "9":
        return None  # tried from the first digit of this run
    found = _IP.match(text, at)
    if not found:
        return None
    parts = [x.lstrip("0") or "0" for x in found[0].split(".")]
    return at, found.end(), all(len(x) <= 3 and int(x) <= 255 for x in parts)


def _card(text: str, at: int, _: int, free: int) -> tuple[int, int, bool] | None:
    found = _CARD.match(text, at)
    if not found:
        return None
    digits = _NOT_DIGIT.sub("", found[0])
    return at, found.end(), 13 <= len(digits) <= 19 and passes_luhn(digits)


def _phone(text: str, at: int, _: int, free: int) -> tuple[int, int, bool] | None:
    found = _PHONE.match(text, at)
    return found and (at, found.end(), 9 <= len(_NOT_DIGIT.sub("", found[0])) <= 15)


def _url(text: str, at: int, _: int, free: int) -> tuple[int, int, bool] | None:
    start = at
    while start > free and text[start - 1] in _SCHEME_LETTERS:
        start -= 1
    found = _URL_REST.match(text, at) if start < at else None
    return found and (start, at + len(found[0].rstrip(".,;:!?)")), True)


def _iban(text: str, at: int, last: int, free: int) -> tuple[int, int, bool] | None:
    found = _IBAN.match(text, last + 1)
    if not found:
        return None
    code = found[1].replace(" ", "")
    number = "".join(str(int(x, 36)) for x in code[4:] + code[:4])
    return found.start(1), found.end(1), int(number) % 97 == 1


def _secret(text: str, at: int, last: int, free: int) -> tuple[int, int, bool] | None:
    found = _SECRET.match(text, last + 1)
    return found and (found.start(1), found.end(1), any(c.isdigit() for c in found[1]))


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    cues: dict[str, tuple[tuple[str, Parser], ...]] = {"@": (("email", _email),), "+": (("phone", _phone),), "://": (("url", _url),)}
    cues |= {digit: (("ip", _ip), ("card", _card)) for digit in "0123456789"}
    cues |= dict.fromkeys(_IBAN_CUES, (("iban", _iban),)) | dict.fromkeys(_SECRET_CUES, (("secret", _secret),))
    for cue, parsers in cues.items():
        automaton.add_word(cue, (len(cue), parsers))
    automaton.make_automaton()
    return automaton


def personal_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind in ``text``, in order."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in BASE_KINDS + ADDED_KINDS}
    free = dict.fromkeys(spans, 0)
    for last, (size, parsers) in _anchors().iter(text):
        at = last - size + 1
        for kind, parse in parsers:
            if at >= free[kind] and (found := parse(text, at, last, free[kind])):
                start, free[kind], valid = found
                if valid:
                    spans[kind].append((start, free[kind]))
    return spans


def _listed(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 500):
            rows = batch.slice(lo, 500)
            found = [personal_spans(text.as_py() or "") for text in rows.column(1)]
            counts = [pa.array([len(x[kind]) for x in found], pa.int64()) for kind in BASE_KINDS]
            base = [hashlib.sha256(_listed(x, BASE_KINDS).encode()).hexdigest() for x in found]
            spans = [_listed(x, BASE_KINDS + ADDED_KINDS) for x in found]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *counts, pa.array(base, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", *[f"n_{kind}" for kind in BASE_KINDS], "base_sha256", "spans"])


def find_personal_data(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Personal data in each text: counts, all spans as kind:start:end, and a digest of the base kinds.

    Base kinds are email, ip, card and phone; url, iban and secret come on
    top.  A null text counts as empty and has no spans.  Each row gives a row.
    """
    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(
        _found, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    return find_personal_data(table(spark, root, "documents"))
