"""Benchmark passages in documents, found by edit distance.

Each item is cut into pieces side by side, so short that a passage within the edit limit can't hold two edits in each of them:
some piece has one edit at most. Two pieces one edit apart agree once a character is left out, so documents are searched at every
place for the pieces with each character left out in turn. What meets is aligned first with a few neighbouring pieces, which have a
limit of their own by the same count, and then with the whole item. No passage within the limit is lost, wherever its edits lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LeakParams:
    """min_similarity: 1 less the edits over the item's length. Items of fewer than min_chars characters tell no leak from
    chance and are passed over. block_chars: benchmark characters searched for in one pass."""

    min_similarity: float = 0.8
    min_chars: int = 20
    block_chars: int = 2_000_000


LONGEST_PIECE, FILTER_BITS = 9, 20
COLUMNS = 32  # kinds of characters that alignments of pieces tell apart, enough for small letters
TOGETHER = 1 << 13  # alignments made at a time
CHECKED = (8, 4)  # numbers of places left at which hopeless alignments are given up
FACTORS = np.random.default_rng(7).integers(1 << 31, 1 << 32, LONGEST_PIECE, np.uint32) | np.uint32(1)


def _folded(text: str) -> str:
    return " ".join(text.lower().split())


def _codes(folded: str) -> np.ndarray:
    return np.frombuffer(folded.encode("utf-32-le", "surrogatepass"), np.uint32)


def _keys(codes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Keys of the `size` characters from each place on, without the first of them, then without the second, and so on.

    All are given in the same array."""
    count = max(0, len(codes) - size + 1)
    keys = np.zeros(count, np.uint32)
    for i in range(1, size):
        keys += codes[i : i + count] * FACTORS[i - 1]
    yield keys
    steps, step = codes[:-1] - codes[1:], np.empty_like(keys)
    for i in range(size - 1):
        keys += np.multiply(steps[i : i + count], FACTORS[i], out=step)
        yield keys


def edits_inside(item: str, text: str) -> tuple[int, int]:
    """The fewest edits that turn item into some part of text, and where that part ends (Myers' bit vectors)."""
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    full, high = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits = full, 0, len(item)
    best = (edits, 0)
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        vertical = equal | down
        cross = (((equal & up) + up) ^ up) | equal
        more, less = down | ~(cross | up) & full, up & cross
        edits += bool(more & high) - bool(less & high)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(vertical | more) & full, more & vertical
        if edits < best[0]:
            best = (edits, end)
    return best


class _Pieces:
    """Pieces of one size, in groups of neighbours that fit a machine word."""

    def __init__(self, size: int, texts: dict[int, str]):
        self.size = size
        keys, groups, offsets = [], [], []
        self.owner, self.start, self.length, self.limit, self.wider, masks = [], [], [], [], [], []

        def add(n: int, codes: np.ndarray, part: np.ndarray, wider: int) -> int:
            low, chars = int(part[0]) * size, len(part) * size
            bits = np.uint64(1) << np.arange(64 - chars, 64, dtype=np.uint64)
            mask = np.full(COLUMNS, (1 << 64 - chars) - 1, np.uint64)  # characters that share a column only make this alignment more lenient
            np.bitwise_or.at(mask, codes[low : low + chars] & COLUMNS - 1, bits)
            masks.append(mask)
            for values, value in ((self.owner, n), (self.start, low), (self.length, chars), (self.limit, 2 * len(part) - 1), (self.wider, wider)):
                values.append(value)
            return len(masks) - 1

        for n, text in texts.items():
            codes = _codes(text)
            count = len(text) // size
            left_out = [k[: count * size : size].copy() for k in _keys(codes, size)]
            for part in np.array_split(np.arange(count), max(1, count // 4)):
                wider = add(n, codes, part, -1)
                for few in np.array_split(part, max(1, len(part) // 2)):
                    group = add(n, codes, few, wider)
                    for k in left_out:
                        keys.append(k[few])
                        groups.append(np.full(len(few), group))
                        offsets.append((few - few[0]) * size)
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        self.keys, self.groups, self.offsets = keys[order], np.concatenate(groups)[order], np.concatenate(offsets)[order]
        self.copies = np.searchsorted(self.keys, self.keys, "right") - np.arange(len(keys))  # of a key, counted from its first place
        self.owner, self.start, self.length, self.limit, self.wider = map(np.array, (self.owner, self.start, self.length, self.limit, self.wider))
        self.masks = np.concatenate(masks)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[keys >> np.uint32(32 - FILTER_BITS)] = True

    def near(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Items and the places, to within their edits, where they may start in codes."""
        columns = (codes & COLUMNS - 1).astype(np.int64)
        for low in range(0, len(codes), 1 << 16):
            met = []
            for keys in _keys(codes[low : low + (1 << 16) + self.size - 1], self.size):
                at = np.flatnonzero(self.filter.take(keys >> np.uint32(32 - FILTER_BITS), mode="clip"))
                wanted = keys[at]
                first = np.searchsorted(self.keys, wanted)
                real = self.keys.take(first, mode="clip") == wanted
                at, first = at[real], first[real]
                count = self.copies[first]
                hit = np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
                met.append(self.groups[hit] << 40 | np.repeat(at, count) + low - self.offsets[hit] + 64)
            met = np.sort(np.concatenate(met))
            met = met[np.append(True, met[1:] != met[:-1])[: len(met)]]
            group, place = self._kept(columns, met >> 40, (met & (1 << 40) - 1) - 64)
            wider = self.wider[group]
            group, place = self._kept(columns, wider, place - self.start[group] + self.start[wider])
            yield self.owner[group], place - self.start[group]

    def _kept(self, columns: np.ndarray, groups: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The groups, with their places, that lie there within their limits."""
        kept = [np.zeros(0, np.int64)]
        for low in range(0, len(groups), TOGETHER):
            kept.append(low + self._near_enough(columns, groups[low : low + TOGETHER], places[low : low + TOGETHER]))
        kept = np.concatenate(kept)
        return groups[kept], places[kept]

    def _near_enough(self, columns: np.ndarray, group: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Indexes of the groups that some part of the text around their place equals within their limits: edits_inside for many at once."""
        limit, edits, one = self.limit[group], self.length[group], np.uint64(1)
        best, row, at, index = edits.copy(), group * COLUMNS, place - limit - 1, np.arange(len(group))
        # items end at the highest bit; the bits below them match everything
        up, down = ~np.uint64(0) << (64 - edits).astype(np.uint64), np.zeros(len(group), np.uint64)
        # the piece that was met is one place off at most, and what lies before and behind it as many as there are edits
        for left in range(int((edits + 2 * limit + 2).max(initial=0)), 0, -1):
            if left in CHECKED:  # a place takes off one edit at most
                hope = np.flatnonzero(np.minimum(best, edits - left) <= limit)
                limit, edits, best, row, at, index, up, down = (x[hope] for x in (limit, edits, best, row, at, index, up, down))
            equal = self.masks.take(row + columns.take(at, mode="clip"), mode="clip")
            at += 1
            vertical = equal | down
            cross = (((equal & up) + up) ^ up) | equal
            more, less = down | ~(cross | up), up & cross
            edits = edits - (more.view(np.int64) >> 63) + (less.view(np.int64) >> 63)
            np.minimum(best, edits, out=best)
            more <<= one
            less <<= one
            up, down = less | ~(vertical | more), more & vertical
        return index[best <= limit]


class LeakIndex:
    """Pieces of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], params: LeakParams):
        items = [(i, folded) for i, text in items if len(folded := _folded(text)) >= max(1, params.min_chars)]
        self.ids, self.texts = [i for i, _ in items], [text for _, text in items]
        self.slack = [int((1 - params.min_similarity) * len(text) + 1e-9) for text in self.texts]
        by_size: dict[int, dict[int, str]] = {}
        for n, (text, slack) in enumerate(zip(self.texts, self.slack, strict=True)):
            by_size.setdefault(min(LONGEST_PIECE, max(1, len(text) // (slack // 2 + 1))), {})[n] = text
        self.pieces = [_Pieces(size, texts) for size, texts in by_size.items()]

    def find(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """For each text the items it holds: (item id, edits, end of the passage in the folded text), one per item."""
        folded = [_folded(text) for text in texts]
        starts = np.cumsum([0, *(len(text) + 1 for text in folded)])
        codes = _codes("\n".join([*folded, ""]))
        near: list[dict[int, set[int]]] = [{} for _ in texts]
        for pieces in self.pieces:
            for items, places in pieces.near(codes):
                for item, place in zip(items.tolist(), places.tolist(), strict=True):
                    # near an edge the place may lie in the text before
                    reach = self.slack[item] + 1
                    first, last = np.searchsorted(starts, (max(0, place - reach), place + reach), "right")
                    for n in range(first - 1, min(last, len(texts))):
                        near[n].setdefault(item, set()).add(place - int(starts[n]))
        return [self._aligned(text, found) for text, found in zip(folded, near, strict=True)]

    def _aligned(self, text: str, near: dict[int, set[int]]) -> list[tuple[int, int, int]]:
        found = []
        for n, places in sorted(near.items()):
            item, slack = self.texts[n], self.slack[n]
            stretches: list[list[int]] = []
            for place in sorted(places):
                low, high = max(0, place - slack - 1), min(len(text), place + len(item) + 2 * slack + 1)
                if stretches and low <= stretches[-1][1]:
                    stretches[-1][1] = max(high, stretches[-1][1])
                elif low < high:
                    stretches.append([low, high])
            best = None
            for low, high in stretches:
                edits, end = edits_inside(item, text[low:high])
                if edits <= slack and (best is None or edits < best[0]):
                    best = (edits, low + end)
            if best:
                found.append((self.ids[n], *best))
        return found


def benchmark_blocks(benchmark: DataFrame, params: LeakParams = LeakParams()) -> list[LeakIndex]:
    """Indexes over all benchmark items (item_id, text), each over at most block_chars characters or one item."""
    blocks, used = [[]], 0
    for row in benchmark.where("text is not null").select(F.coalesce("item_id", F.lit(-1)).alias("item_id"), "text").orderBy("item_id", "text").toLocalIterator():
        if used and used + len(row["text"]) > params.block_chars:
            blocks.append([])
            used = 0
        blocks[-1].append((row["item_id"], row["text"]))
        used += len(row["text"])
    return [LeakIndex(items, params) for items in blocks]


def leaks(text: Column, index: LeakIndex) -> Column:
    """Benchmark passages in each text: array of (item_id, edits, similarity), empty for null or clean texts."""
    sizes = dict(zip(index.ids, map(len, index.texts), strict=True))

    @F.pandas_udf("array<struct<item_id: long, edits: int, similarity: double>>")
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values, out = batch.fillna("").tolist(), []
            at = 0
            while at < len(values):  # a few million characters at a time
                stop, chars = at, 0
                while stop < len(values) and (stop == at or chars + len(values[stop]) < 2_000_000):
                    chars += len(values[stop])
                    stop += 1
                out += index.find(values[at:stop])
                at = stop
            yield pd.Series([[{"item_id": i, "edits": e, "similarity": 1 - e / max(sizes[i], 1)} for i, e, _ in x] for x in out], dtype=object)

    return found(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, params: LeakParams = LeakParams()) -> DataFrame:
    """Rows of docs as `row` (a struct of all columns) with `leaks`, the benchmark passages that the text holds.

    A passage counts if it becomes an item by edits of at most 1 - min_similarity of the item's length, both with case and
    white space folded. Null texts hold nothing; null items are passed over.
    """
    found = F.concat(*[leaks(F.col("row.text"), index) for index in benchmark_blocks(benchmark, params)])
    return docs.select(F.struct("*").alias("row")).select("row", found.alias("leaks"))
