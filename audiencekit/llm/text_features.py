"""Dense features of texts, computed for a whole Arrow batch at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from audiencekit.llm.hashing import text_bytes, word_hashes

_BYTES = np.arange(256)
_CLASSES = {
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "line_feeds": _BYTES == 10,
    "exclamations": (_BYTES == 33) | (_BYTES == 63),
    "symbols": np.isin(_BYTES, [ord(c) for c in "#*$%&|<>"]),
    "marks": np.isin(_BYTES, [ord(c) for c in ".,;:'\"()-"]),
    "beyond_ascii": _BYTES >= 128,
}
SURFACE_FEATURES = ["log_words", "word_bytes", *_CLASSES, "repeated_words"]


def surface_features(texts: pa.Array) -> np.ndarray:
    """One row per text: its length, mean word length, shares of kinds of characters, and of words that repeat the last one.

    A null or empty text has zeros.
    """
    data, at = text_bytes(texts)
    words, first = word_hashes(data, at)
    n_bytes, n_words = np.diff(at), np.diff(first)
    inner = np.concatenate([[0], np.cumsum(np.append(False, words[1:] == words[:-1]))]) if len(words) else np.zeros(1)
    again = inner[first[1:]] - inner[np.minimum(first[:-1] + 1, first[1:])]
    shares = [np.concatenate([[0], np.cumsum(members[data])]) for members in _CLASSES.values()]
    shares = [(s[at[1:]] - s[at[:-1]]) / np.maximum(n_bytes, 1) for s in shares]
    return np.stack([np.log1p(n_words), n_bytes / np.maximum(n_words, 1), *shares, again / np.maximum(n_words, 1)], axis=1)
