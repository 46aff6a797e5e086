"""Byte-pair encoding of whole batches of texts with numpy.

The pre-tokens of a batch lie side by side in one ragged array of symbols.
Every step merges, in all of them at once, each one's pair of lowest rank,
until no pair of the vocabulary is left. Equal pre-tokens are merged once.
The results are those of the ``tokenizers`` library for the same file.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dealbook.llm.texts import piece_hashes, representatives, text_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Unicode's White_Space characters.
SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that are tokens of their own after an apostrophe.
SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
NO_RANK = np.int32(2**31 - 1)


@cache
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for each code point."""
    kinds = np.zeros(0x110000, np.uint8)
    first = [unicodedata.category(chr(c))[0] for c in range(0x110000)]
    kinds[:] = [LETTER if c == "L" else NUMBER if c == "N" else OTHER for c in first]
    kinds[SPACES] = SPACE
    return kinds


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


@cache
def vocabulary(text: str) -> BytePairs:
    """The vocabulary in the text of a tokenizer file, built once in each process."""
    return BytePairs(text)


class Encoded(NamedTuple):
    """Token ids of a batch of texts."""

    ids: np.ndarray       #: of all distinct pre-tokens
    first: np.ndarray     #: index of each pre-token's first id in ids
    length: np.ndarray    #: number of ids of each pre-token
    pieces: np.ndarray    #: index of each text's first pre-token, and their number

    def counts(self) -> np.ndarray:
        """The number of ids of each text."""
        ends = np.zeros(len(self.length) + 1, np.int64)
        np.cumsum(self.length, out=ends[1:])
        return np.diff(ends[self.pieces])

    def of(self, row: int) -> np.ndarray:
        """The ids of one text."""
        part = slice(self.pieces[row], self.pieces[row + 1])
        return self.ids[spans(self.first[part], self.length[part])]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start and length, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class BytePairs:
    """A byte-level BPE vocabulary, read from the JSON file of a tokenizer."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") \
                or spec["normalizer"] or model.get("ignore_merges") \
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("only plain byte-level BPE files are supported")
        vocabulary = model["vocab"]
        self.byte_ids = np.array([vocabulary[c] for c in byte_characters()], np.int32)
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.uint64)
        self._build_table(keys)

    def _build_table(self, keys: np.ndarray) -> None:
        """An open-addressing hash table from pairs of ids to their ranks."""
        self.bits = max(8, int(len(keys) * 12).bit_length())
        self.keys = np.full(1 << self.bits, 2**64 - 1, np.uint64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        for rank, (key, slot) in enumerate(zip(keys.tolist(), self._slots(keys).tolist())):
            while self.ranks[slot] != NO_RANK:
                slot = slot + 1 & (1 << self.bits) - 1
            self.keys[slot], self.ranks[slot] = key, rank

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids; NO_RANK if it isn't merged."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slots = self._slots(keys)
        found = self.ranks[slots]
        open_ = np.flatnonzero((self.keys[slots] != keys) & (found != NO_RANK))
        while len(open_):
            slots[open_] = slots[open_] + 1 & (1 << self.bits) - 1
            found[open_] = self.ranks[slots[open_]]
            open_ = open_[(self.keys[slots[open_]] != keys[open_]) & (found[open_] != NO_RANK)]
        return found

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pairs of all sequences, lowest rank first; ids left and their number for each."""
        result, place = np.full(len(symbols), -1, np.int32), np.arange(len(symbols))
        all_starts = np.cumsum(lengths) - lengths
        last = np.zeros(len(symbols), bool)
        last[all_starts + lengths - 1] = True
        rank = np.full(len(symbols), NO_RANK, np.int32)
        rank[:-1] = self.rank(symbols[:-1], symbols[1:])
        rank[last] = NO_RANK
        while len(lengths):
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(rank, starts)
            live = lowest != NO_RANK
            if not live.all():
                of_live = np.repeat(live, lengths)
                result[place[~of_live]] = symbols[~of_live]
                symbols, place, last, rank = symbols[of_live], place[of_live], last[of_live], rank[of_live]
                lengths, lowest = lengths[live], lowest[live]
                if not len(lengths):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, lengths))
            if (np.diff(at) == 1).any():    # a a a: only every second pair of such a run
                order = np.arange(len(at))
                run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) == 1, 0, order))
                at = at[(order - run) % 2 == 0]
            symbols[at], last[at] = self.merged[rank[at]], last[at + 1]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            starts = np.cumsum(lengths) - lengths
            lengths = np.add.reduceat(left, starts, dtype=np.int64)
            symbols, place, last, rank = symbols[left], place[left], last[left], rank[left]
            at -= np.arange(len(at))
            near = np.concatenate([at, at[at > 0] - 1])
            near_next = np.minimum(near + 1, len(symbols) - 1)
            rank[near] = np.where(last[near], NO_RANK, self.rank(symbols[near], symbols[near_next]))
        kept = result >= 0
        return result[kept], np.add.reduceat(kept, all_starts, dtype=np.int64) if len(all_starts) else all_starts

    def encode(self, column: pa.Array) -> Encoded:
        """Token ids of each text; special strings in a text are special tokens."""
        data, texts = text_bytes(column)
        if not len(data):
            return Encoded(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros_like(texts))
        special = self._special_places(data, texts)
        starts = pre_token_starts(data, np.unique(np.concatenate([texts, *([s, e] for s, e, _ in special)])))
        for start, end, _ in special:
            starts = starts[(starts <= start) | (starts >= end)]
        pieces = np.searchsorted(starts, texts)
        lengths = np.diff(starts, append=len(data))
        one, same = representatives(piece_hashes(data, starts))
        ids, count = self.merge(self.byte_ids[data[spans(starts[one], lengths[one])]], lengths[one])
        first, length = (np.cumsum(count) - count)[same], count[same]
        for start, _, token in special:     # each points to an id of its own, at the end
            at = np.searchsorted(starts, start)
            first[at], length[at] = len(ids), 1
            ids = np.append(ids, np.int32(token))
        return Encoded(ids, first, length, pieces)

    def _special_places(self, data: np.ndarray, texts: np.ndarray) -> list[tuple[int, int, int]]:
        """Start, end and id of each special string that lies within one text."""
        raw, found = data.tobytes(), []
        for content, token in self.special.items():
            at = raw.find(content)
            while at >= 0:
                end = at + len(content)
                inside = end <= texts[np.searchsorted(texts, at, "right")]
                if inside:
                    found.append((at, end, token))
                at = raw.find(content, end if inside else at + 1)
        return sorted(found)


def pre_token_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The byte where each pre-token starts.

    A pre-token is a run of letters, of numbers or of other characters, with
    one space before it if there is one; an ending such as 's; or white
    space. Of white space before a word, the last character stands alone
    unless it is the space that goes with the word.
    """
    byte_of = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = character_kinds()[points]
    fresh = np.zeros(len(points) + 1, bool)
    fresh[np.searchsorted(byte_of, texts)] = True
    start = fresh[:-1].copy()
    start[1:] |= kinds[1:] != kinds[:-1]
    after_space = np.flatnonzero(start[1:] & (kinds[:-1] == SPACE) & ~fresh[1:-1]) + 1
    start[after_space - 1] = True
    start[after_space[points[after_space - 1] == 32]] = False
    marks = np.flatnonzero(start[:-1] & (points[:-1] == 39) & (kinds[1:] == LETTER) & ~fresh[1:-1])
    for at in marks.tolist():
        after = "".join(map(chr, points[at + 1:at + 3]))
        for suffix in SUFFIXES:
            end = at + 1 + len(suffix)
            if after.startswith(suffix) and not fresh[at + 2:end].any():
                start[at + 1] = False
                if end < len(start):
                    start[end] = True
                break
    return byte_of[start]
