"""Range coder for token ids that codes many blocks side by side with numpy.

Each block is coded on its own: its models start empty, so a damaged block
costs no other.  Within a block three models predict the next id: order 2
remembers what followed the last two ids, order 1 what followed the last one,
order 0 knows how often each id occurs in the block.  How often the remembered
ids are right depends on how often they were right before; a block begins with
its sorted ids and these shares.  Then an id takes up the share of "order 2 was
right", of "order 1 was right", or its part by order 0 of the share of "both
were wrong".

All blocks advance together, one id a step, as lanes of the same arrays.
Within a block an id is written as its place among the block's sorted ids.
"""

from __future__ import annotations

import numpy as np

#: Ids below this can be coded.
MOST_IDS = 1 << 16
_SCALE = 12  # shares of the events are multiples of 2^-12
_WORD, _BOTTOM = 16, 1 << 32  # lanes whose span is below the bottom shift a word out
_MOST_LANES = 2048  # so that memory doesn't grow with the number of blocks
_TRUSTS = 16  # pairs of how often, up to three times, both remembered ids were right in a row


def _event_ends() -> tuple[np.ndarray, np.ndarray]:
    """Where "both wrong" and "order 1 right" end, by the odds of order 2 (upper half of a byte) and 1, powers of two."""
    shares = ((1 << _SCALE) / (1 + 2.0 ** (8 - np.arange(16)))).astype(np.int64)
    rest = (1 << _SCALE) - np.repeat(shares, 16)
    wrong = rest - np.maximum(rest * np.tile(shares, 16) >> _SCALE, 1)
    return wrong.astype(np.int32), rest.astype(np.int32)


_WRONG_END, _ONE_END = _event_ends()
_SEEN = np.array([0, 1, 2, 2], np.uint8)  # the event, by whether order 1 and (plus two) order 2 were right


def _odds(right: np.ndarray, wrong: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(np.log2((right + 0.4) / (wrong + 0.4))) + 8, 0, 15).astype(np.uint8)


class _Lanes:
    """Blocks from the longest to the shortest, and how many are still open at each step."""

    def __init__(self, sizes: np.ndarray):
        self.order = np.argsort(-sizes, kind="stable")
        self.sizes = sizes[self.order]
        self.first = (np.cumsum(sizes) - sizes)[self.order]
        steps = int(sizes.max(initial=0))
        self.open = len(sizes) - np.searchsorted(self.sizes[::-1], np.arange(steps), side="right")
        #: Order 0 deals out 2^bits places, at least one for each id of the block.
        self.bits = np.ceil(np.log2(np.maximum(self.sizes, 1))).astype(np.int64)


class _Memory:
    """What followed the last one and the last two ids of each lane, as place * 4 + times it was right in a row."""

    def __init__(self, lanes: _Lanes):
        n, width = len(lanes.sizes), 1 << int(lanes.bits.max(initial=0))
        self.mask, self.slot = width - 1, np.arange(2 * n).reshape(2, n) * width
        self.table = np.zeros(2 * n * width, np.uint16 if width <= 1 << 14 else np.uint32)  # first order 1, then order 2
        self.last = self.before = np.zeros(n, np.int64)

    def predict(self, n: int) -> np.ndarray:
        """Look up the first ``n`` lanes; returns the pairs of trusts."""
        self.at = self.slot[:, :n] + self.last[:n]
        self.at[1] ^= self.before[:n] * 77 & self.mask
        known = self.table[self.at]
        self.trust, self.places = known & 3, known >> 2
        return self.trust[1] * 4 + self.trust[0]

    def learn(self, places: np.ndarray) -> np.ndarray:
        """Take in the ids of this step; returns whether order 1 and order 2 were right."""
        places = places.astype(self.table.dtype)
        right = self.places == places
        self.table[self.at] = np.minimum(self.trust + 1, 3) * right + (places << 2)
        self.before, self.last = self.last, places.astype(np.int64)
        return right


def _runs(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted ids of each block: where a run of equal ids begins; each id's run within the block, and the run's length."""
    new = np.ones(len(ids), bool)
    new[1:] = ids[1:] != ids[:-1]
    firsts = np.cumsum(sizes) - sizes
    new[firsts[sizes > 0]] = True
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(ids)))
    return starts, np.repeat(starts, lengths) - np.repeat(firsts, sizes), np.repeat(lengths, lengths)


def _pack_sorted(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Sorted ids of each block: a bit per id, set if it is a new one, and the steps between those, in bytes of which 255 goes on."""
    firsts = np.cumsum(sizes) - sizes
    runs = np.searchsorted(starts, np.append(firsts, len(ids)))
    steps = np.diff(ids[starts].astype(np.int64), prepend=0)
    begins = runs[:-1][sizes > 0]
    steps[begins] = ids[starts[begins]]
    ends = np.cumsum(steps // 255 + 1)
    coded = np.full(int(ends[-1]) if len(ends) else 0, 255, np.uint8)
    coded[ends - 1] = steps % 255
    cuts, new = np.append(0, ends)[runs].tolist(), np.zeros(len(ids), bool)
    new[starts] = True
    return [(hi - lo).to_bytes(4, "big") + np.packbits(new[first : first + size]).tobytes() + coded[lo:hi].tobytes()
            for first, size, lo, hi in zip(firsts.tolist(), sizes.tolist(), cuts, cuts[1:])]


def _unpack_sorted(block: bytes, size: int) -> tuple[np.ndarray, int]:
    """(the sorted ids, where they end in the block); zeros if they are damaged."""
    at = 4 + (size + 7) // 8
    end = at + int.from_bytes(block[:4], "big")
    held = np.frombuffer(block, np.uint8)
    run = np.cumsum(np.unpackbits(held[4:at], count=size)) - 1
    ids = np.cumsum(held[at:end])[held[at:end] < 255]
    if len(run) and (run[0] or run[-1] != len(ids) - 1 or ids[-1] >= MOST_IDS):
        return np.zeros(size, np.uint16), end
    return ids[run].astype(np.uint16), end


def _groups(sizes: np.ndarray) -> list[np.ndarray]:
    return np.array_split(np.arange(len(sizes)), max(-(-len(sizes) // _MOST_LANES), 1))


def encode_blocks(ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Code consecutive blocks of ``ids``, ``sizes[k]`` ids in block k."""
    if len(ids) and int(ids.max()) >= MOST_IDS:
        raise ValueError(f"ids must be below {MOST_IDS}")
    ends = np.append(0, np.cumsum(sizes))
    return [block for g in _groups(sizes) for block in (_encode(ids[ends[g[0]] : ends[g[-1] + 1]], sizes[g]) if len(g) else [])]


def decode_blocks(coded: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """The ids of all blocks end to end."""
    return np.concatenate([_decode([coded[k] for k in g], sizes[g]) for g in _groups(sizes)])


def _encode(ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    lanes, n_lanes, steps = _Lanes(sizes), len(sizes), int(sizes.max(initial=0))
    # Sort each block's ids and keep where they came from.
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    keys = np.sort((np.repeat(np.arange(n_lanes), sizes) << 16 | ids.astype(np.int64)) << 24 | np.arange(len(ids)) - first)
    held, origin = (keys >> 24 & 0xFFFF).astype("<u2"), (keys & 0xFFFFFF) + first
    starts, run_starts, run_lengths = _runs(held, sizes)
    places, counts = np.empty((2, len(ids)), np.int32)
    places[origin], counts[origin] = run_starts, run_lengths

    memory, seen = _Memory(lanes), np.full((steps, n_lanes), 3, np.uint8)
    trusts = np.zeros((steps, n_lanes), np.uint8)
    for step, n in enumerate(lanes.open):
        trusts[step, :n] = memory.predict(n)
        right = memory.learn(places[lanes.first[:n] + step])
        seen[step, :n] = _SEEN[right[0] + right[1] * np.uint8(2)]
    context = np.arange(n_lanes, dtype=np.int32) * _TRUSTS + trusts
    wrong, one, two, _ = np.bincount((context * 4 + seen).reshape(-1), minlength=n_lanes * _TRUSTS * 4).reshape(-1, 4).T
    odds = _odds(two, wrong + one) << 4 | _odds(one, wrong)

    at = np.minimum(lanes.first + np.arange(steps)[:, None], len(ids) - 1)
    wrong_end = _WRONG_END[odds][context]
    start, share = wrong_end * places[at], wrong_end * counts[at]
    step, lane = np.nonzero((seen == 1) | (seen == 2))
    wrong_end, one_end, two = wrong_end[step, lane], _ONE_END[odds[context[step, lane]]], seen[step, lane] == 2
    start[step, lane] = np.where(two, one_end, wrong_end) << lanes.bits[lane]
    share[step, lane] = np.where(two, (1 << _SCALE) - one_end, one_end - wrong_end) << lanes.bits[lane]

    low, span, bits = np.zeros(n_lanes, np.int64), np.full(n_lanes, (1 << 48) - 1), lanes.bits + _SCALE
    words, lane_of = [], []
    for step, n in enumerate(lanes.open):
        unit = span[:n] >> bits[:n]
        low[:n] += unit * start[step, :n]
        span[:n] = unit * share[step, :n]
        while len(small := np.flatnonzero(span[:n] < _BOTTOM)):
            out = low[small]
            words.append(out >> 32)
            lane_of.append(small)
            low[small] = (out & _BOTTOM - 1) << _WORD
            span[small] <<= _WORD
    for k in (32, 16, 0):
        words.append(low >> k if k == 32 else low >> k & 0xFFFF)
        lane_of.append(np.arange(n_lanes))
    lane_of = np.concatenate(lane_of)
    stream = np.concatenate(words)[np.argsort(lane_of.astype(np.uint16 if n_lanes <= MOST_IDS else np.int64), kind="stable")]
    while (carry := stream >> _WORD).any():
        stream &= 0xFFFF
        stream[:-1] += carry[1:]
    stream = stream.astype(">u2").tobytes()
    ends = 2 * np.cumsum(np.bincount(lane_of, minlength=n_lanes))
    coded = _pack_sorted(held, starts, sizes)
    for lane, (block, lo, hi) in enumerate(zip(lanes.order.tolist(), [0, *ends.tolist()], ends.tolist())):
        coded[block] += odds[lane * _TRUSTS : (lane + 1) * _TRUSTS].tobytes() + stream[lo:hi] if lanes.sizes[lane] else b""
    return coded


def _decode(coded: list[bytes], sizes: np.ndarray) -> np.ndarray:
    lanes, n_lanes = _Lanes(sizes), len(sizes)
    heads = [_unpack_sorted(block, size) for block, size in zip(coded, sizes.tolist())]
    held = np.concatenate([np.zeros(0, np.uint16), *[ids for ids, _ in heads]])
    rest = [block[end:].ljust(_TRUSTS + 6, b"\0") for block, (_, end) in zip(coded, heads)]
    odds = np.frombuffer(b"".join([rest[k][:_TRUSTS] for k in lanes.order]), np.uint8)
    _, run_starts, run_lengths = _runs(held, sizes)
    runs = run_starts << 32 | run_lengths

    lengths = np.array([(len(r) - _TRUSTS) // 2 for r in rest], np.int64)
    words = np.frombuffer(b"".join([r[_TRUSTS : _TRUSTS + 2 * n] for r, n in zip(rest, lengths.tolist())] + [bytes(2)]), ">u2").astype(np.int64)
    at_word = (np.cumsum(lengths) - lengths)[lanes.order]
    offset = np.zeros(n_lanes, np.int64)  # of the coded number from the low end of the span
    for _ in range(3):
        offset = offset << _WORD | words.take(at_word, mode="clip")
        at_word += 1
    span, bits = np.full(n_lanes, (1 << 48) - 1), lanes.bits + _SCALE
    ends, context = _WRONG_END[odds] | _ONE_END[odds] << 16, np.arange(n_lanes) * _TRUSTS
    memory, found, most = _Memory(lanes), np.zeros((len(lanes.open), n_lanes), np.uint32), lanes.sizes - 1
    for step, n in enumerate(lanes.open):
        if n < len(span):
            offset, span, at_word, bits, context, most = (a[:n] for a in (offset, span, at_word, bits, context, most))
        end = ends[context + memory.predict(n)]
        first, wrong_end, unit = lanes.first[:n], end & 0xFFFF, span >> bits
        # Floating-point quotients of whole numbers below 2^53 round down to the right ones.
        at = (offset / unit).astype(np.int64)
        run = runs[first + np.minimum((at / wrong_end).astype(np.int64), most)]
        places = run >> 32
        start, share = wrong_end * places, wrong_end * (run & 0xFFFFFFFF)
        if len(right := np.flatnonzero(at >= wrong_end << lanes.bits[:n])):
            scale = lanes.bits[right]
            one_end = end[right] >> 16 << scale
            two = at[right] >= one_end
            places[right] = np.where(two, memory.places[1, right], memory.places[0, right])
            start[right] = low = np.where(two, one_end, wrong_end[right] << scale)
            share[right] = np.where(two, 1 << scale + _SCALE, one_end) - low
        offset, span = offset - unit * start, unit * share
        while len(small := np.flatnonzero(span < _BOTTOM)):
            offset[small] = (offset[small] << _WORD | words.take(at_word[small], mode="clip")) & (1 << 48) - 1
            span[small] <<= _WORD
            at_word[small] += 1
        found[step, :n] = places
        memory.learn(places)
    ids, found = np.zeros(int(sizes.sum()), np.uint32), found.T.copy()
    for lane, (first, size) in enumerate(zip(lanes.first.tolist(), lanes.sizes.tolist())):
        ids[first : first + size] = held[first : first + size][found[lane, :size]]
    return ids
