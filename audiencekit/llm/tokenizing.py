"""Token ids of whole texts, with the ids of each distinct word computed once.

The tokenizers used here never join characters across a blank that a
non-blank character follows: the blank starts a new piece or is dropped.  So
a text is cut there, and the ids of each cut are looked up once it is known.
An unseen cut of Latin letters and a tail of marks goes straight to the
tokenizer's merge model, any other cut through the whole tokenizer.  The ids
equal those of the whole text.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable
from functools import lru_cache

from tokenizers import Tokenizer

#: Cuts in a full table, about 150 bytes each.  One Python worker holds the table it fills and the last full one.
MOST_CUTS = 500_000
_ODD_BLANK = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r" (?=\S)")
_LATIN_WORD = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
_LINES = re.compile(r" ?\S+(?:\n\S+)+")
# Byte-level merges write each byte as one visible character: bytes that are
# visible in Latin-1 as they are, the others in order from U+0100 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_SIGNS = {b: 256 + k for k, b in enumerate(_HIDDEN)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Ids(dict):
    """Ids of each cut as little-endian 32-bit integers, found when first asked for.

    A cut follows a blank, which isn't part of its key; a key that begins with
    a blank stands for a cut that follows none.
    """

    def __init__(self, content: str):
        super().__init__()
        self._full: dict[str, bytes] = {}
        self._whole = Tokenizer.from_str(content)
        self.special = [t.content for t in self._whole.get_added_tokens_decoder().values()]
        self._model = self._whole.model
        # Whether blanks belong to words and whether words are lower-cased, as
        # the tokenizer itself shows; None if neither way gives its ids.
        self._way = next((way for way in ((True, False), (True, True), (False, False), (False, True))
                          if all(self._merged(blank, word, way) == self.encoded(blank + word)
                                 for blank in ("", " ") for word in ("Ab", "éàÇßÍ", "Worthlessness"))), None)

    def encoded(self, text: str) -> bytes:
        return _packed(self._whole.encode(text, add_special_tokens=False).ids)

    def _merged(self, blank: str, word: str, way: tuple[bool, bool]) -> bytes:
        keeps_blank, lowers = way
        word = (blank if keeps_blank else "") + (word.lower() if lowers else word)
        if not word.isalpha() or not word.isascii():  # visible bytes stay as they are
            word = word.encode().decode("latin-1").translate(_BYTE_SIGNS)
        return _packed([t.id for t in self._model.tokenize(word)])

    def start_anew(self) -> None:
        """Begin an empty table; cuts of the last one move over when they are asked for again."""
        self._full = dict(self)
        self.clear()

    def __missing__(self, key: str) -> bytes:
        if (ids := self._full.get(key)) is not None:
            pass
        elif self._way and key.isalpha() and key.isascii():
            ids = self._merged(" ", key, self._way)
        elif self._way and (m := _LATIN_WORD.fullmatch(key)):
            start, word, marks = m.groups()
            if marks:
                ids = self[start + word] + self[" " + marks]
            else:
                ids = self._merged("" if start else " ", word, self._way)
        elif self._way and _LINES.fullmatch(key):
            first, *others = key.split("\n")
            if " \n" not in self:
                self[" \n"] = self.encoded("\n")
            ids = self[first] + b"".join(self[" \n"] + self[" " + x] for x in others)
        else:
            ids = self.encoded(key[1:] if key[0] == " " else " " + key)
        self[key] = ids
        return ids


class CutTokenizer:
    """Encodes texts with the tokenizer of ``content``, a tokenizer file's text.

    As in the tokenizer itself, the strings of its special tokens stand for those tokens.
    """

    def __init__(self, content: str):
        self._ids = _Ids(content)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; a null text is empty."""
        out = []
        for text in texts:
            text = text or ""
            if any(token in text for token in self._ids.special):
                out.append(self._ids.encoded(text))  # such a token splits its text in ways of its own
                continue
            cuts = _CUT.split(text) if _ODD_BLANK.search(text) else text.split(" ")
            cuts[0] = " " + cuts[0]
            out.append(b"".join(map(self._ids.__getitem__, cuts)))
            if len(self._ids) > MOST_CUTS:
                self._ids.start_anew()
        return out


@lru_cache(maxsize=2)
def _loaded(content: str) -> CutTokenizer:
    return CutTokenizer(content)


def tokenizer(content: str) -> Callable[[Iterable[str | None]], list[bytes]]:
    """The encoder of a tokenizer file's text; each Python worker keeps it from task to task."""
    return _loaded(content).encode


def tokenizer_content(name: str, path: str | None = None) -> str:
    """Text of the tokenizer file ``path``, or of ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
