"""Benchmark decontamination by greedy string tiling.

Documents that share token seeds with a test item are tiled with it: the longest
unmarked common run of words is marked in both, again and again, so a passage is
found even when its parts were moved around. Runs are found by rolling
Karp-Rabin hashes. A document is contaminated by an item if the tiles cover
enough of the item.
"""

from __future__ import annotations

import heapq
from itertools import pairwise
from typing import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopelens.llm.arrow import keep_rows, map_rows
from scopelens.llm.tokens import mix, powers_to, windows, word_hashes

MIN_TILE = 4
MIN_COVERAGE = 0.6
BLOCK_BYTES = 16 << 20
#: Places where two texts agree that are held at once, about.
MOST_HITS = 1 << 20

FOUND = "doc_id long, item_id long, item_words long, covered_words long, tiles long, coverage double"


def rolling_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` words, each from the one before by prefix sums."""
    power, inverse = powers_to(len(words))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * power[:-1], dtype=np.uint64)])
    return mix((sums[n:] - sums[:-n]) * inverse[:len(words) - n + 1])


def _common_runs(a: np.ndarray, b: np.ndarray, free_a: np.ndarray, free_b: np.ndarray, n: int,
                 most_hits: int = MOST_HITS) -> list:
    """(-length, start in a, start in b) of the maximal free common runs of at least ``n`` words.

    Repeated words hit at many places, so hits are made in portions and joined to runs right away.
    """
    if min(len(a), len(b)) < n:
        return []

    def whole(free):
        sums = np.concatenate([[0], np.cumsum(free)])
        return np.flatnonzero(sums[n:] - sums[:-n] == n)

    at_a, at_b = whole(free_a), whole(free_b)
    ha, hb = rolling_hashes(a, n)[at_a], rolling_hashes(b, n)[at_b]
    order = np.argsort(hb, kind="stable")
    hb, at_b = hb[order], at_b[order]
    first = np.searchsorted(hb, ha, "left")
    hits = np.searchsorted(hb, ha, "right") - first
    hit = hits > 0
    at_a, first, hits = at_a[hit], first[hit], hits[hit]
    runs = [np.zeros((3, 0), dtype=np.int64)]
    portions = np.cumsum(hits) // most_hits
    for start, end in pairwise([*np.flatnonzero(np.diff(portions, prepend=-1)), len(hits)]):
        count = hits[start:end]
        i = np.repeat(at_a[start:end], count)
        j = at_b[np.arange(len(i)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[start:end], count)]
        runs.append(_joined(i, j, np.ones(len(i), dtype=np.int64)))
    i, j, size = _joined(*np.concatenate(runs, axis=1))
    return list(zip((1 - n - size).tolist(), i.tolist(), j.tolist()))


def _joined(i: np.ndarray, j: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Runs of hits (start in a, start in b, hits), those that follow each other on one diagonal put together."""
    order = np.lexsort((i, i - j))
    i, j, size = i[order], j[order], size[order]
    if not len(i):
        return np.zeros((3, 0), dtype=np.int64)
    starts = np.flatnonzero(np.append(True, (np.diff(i - j) != 0) | (np.diff(i) != size[:-1])))
    return np.stack([i[starts], j[starts], np.add.reduceat(size, starts)])


def tile(a: np.ndarray, b: np.ndarray, least: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Tiles (start in a, start in b, length) of two word sequences, longest first
    for each search length; the earliest run wins among equals."""
    free_a, free_b = np.ones(len(a), dtype=np.int64), np.ones(len(b), dtype=np.int64)
    tiles, n = [], max(least, min(len(a), len(b)))
    while True:
        runs = _common_runs(a, b, free_a, free_b, n)
        heapq.heapify(runs)
        while runs:
            length, i, j = heapq.heappop(runs)
            length = -length
            both = free_a[i:i + length] & free_b[j:j + length]
            if both.all():
                free_a[i:i + length] = free_b[j:j + length] = 0
                tiles.append((i, j, length))
                continue
            edges = np.flatnonzero(np.diff(np.concatenate(([0], both, [0]))))
            for start, end in zip(edges[::2], edges[1::2]):
                if end - start >= n:
                    heapq.heappush(runs, (-int(end - start), i + int(start), j + int(start)))
        if n <= least:
            return tiles
        n = max(least, n // 2)


class TestItems:
    """Test items with an index of their seeds, the runs of ``least`` words."""

    def __init__(self, items: list[tuple[int, str]], least: int = MIN_TILE):
        self.least = least
        self.items = [(key, words) for key, text in items if len(words := word_hashes(text, plain=True))]
        self.short = [(key, words) for key, words in self.items if len(words) < least]
        seeds = [windows(words, least) for _, words in self.items]
        values = np.concatenate([np.zeros(0, dtype=np.uint64), *seeds])
        owners = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        places = np.concatenate([np.zeros(0, dtype=np.int64), *[np.arange(len(s)) for s in seeds]])
        order = np.argsort(values, kind="stable")
        self.values, self.owners, self.places = values[order], owners[order], places[order]
        self.distinct = np.unique(values)

    def matches(self, text: str | None, coverage: float) -> Iterator[tuple[int, int, int, int]]:
        """(item, its words, words covered, tiles) for the items that a text covers enough."""
        words = word_hashes(text, plain=True)
        for key, item in self.short:
            if len(item) <= len(words) and windows(item, len(item))[0] in windows(words, len(item)):
                yield key, len(item), len(item), 1
        grams = windows(words, self.least)
        if not len(grams) or not len(self.distinct):
            return
        at = np.minimum(np.searchsorted(self.distinct, grams), len(self.distinct) - 1)
        shared = np.unique(grams[self.distinct[at] == grams])
        if not len(shared):
            return
        first, end = np.searchsorted(self.values, shared, "left"), np.searchsorted(self.values, shared, "right")
        hit = np.concatenate([np.arange(x, y) for x, y in zip(first, end)])
        for owner in np.unique(self.owners[hit]):
            key, item = self.items[owner]
            seen = np.zeros(len(item), dtype=bool)
            for place in self.places[hit[self.owners[hit] == owner]]:
                seen[place:place + self.least] = True
            if seen.sum() < coverage * len(item):  # tiles consist of shared seeds
                continue
            tiles = tile(words, item, self.least)
            covered = sum(t[2] for t in tiles)
            if covered >= coverage * len(item):
                yield key, len(item), covered, len(tiles)


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[int, str]]]:
    """The test items in blocks of bounded size; null texts are left out."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator():
        if block and size + len(row["text"]) > block_bytes:
            yield block
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
    if block:
        yield block


def find_contamination(documents: DataFrame, benchmark: DataFrame, coverage: float = MIN_COVERAGE,
                       least: int = MIN_TILE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document and test item that it gives away.

    Words are compared in lower case and without ASCII punctuation. Null and empty texts give nothing, and an
    item under ``least`` words must occur whole. Test items are handed to the
    tasks block by block, so a large test set costs passes, not memory.
    """
    spark = documents.sparkSession
    found = spark.createDataFrame([], FOUND)
    for block in item_blocks(benchmark, block_bytes):
        shared = spark.sparkContext.broadcast(block)

        def make(shared=shared):
            items = TestItems(shared.value, least)
            return lambda doc_id, text: [(doc_id, *hit, hit[2] / hit[1]) for hit in items.matches(text, coverage)]

        found = found.union(map_rows(documents.select("doc_id", "text"), make, FOUND))
    return found


def without_contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = MIN_COVERAGE,
                         least: int = MIN_TILE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` without those that give away a test item, by the same rule."""
    for block in item_blocks(benchmark, block_bytes):
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def make(shared=shared):
            items = TestItems(shared.value, least)
            return lambda text: next(items.matches(text, coverage), None) is None

        documents = keep_rows(documents, "text", make)
    return documents
