"""Packs tokenised documents into fixed windows by minimum bin slack.

Whole windows are cut off long documents first. What remains of each document
is shorter than a window; the multiset of these lengths is dealt out window by
window: a subset-sum dynamic program over a bitset finds the fill closest to
capacity, and going back through its steps gives the count of each length. The
same fill is repeated while lengths last, so planning depends on the window's
size and not on the number of documents.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scopelens.llm.arrow import map_rows

WINDOW = 1024
RANK_BUCKETS = 64
CACHED_WORDS = 400_000
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The one token of the vocabulary that is no run of bytes; it has the last id.
END_OF_TEXT = "<|endoftext|>"


class ByteTokenizer:
    """Byte-level BPE ids of a text, from a file of ranks.

    Text without adjoining white space splits at its spaces into runs that are
    encoded on their own, so runs seen before come from a bounded cache.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table,
                                          special_tokens={END_OF_TEXT: len(table)})
        self.cache: dict[str, list[int]] = {}
        self.adjoining = re.compile(r"\s\s|^\s|\s$")

    def encode(self, text: str) -> np.ndarray:
        ids_of = self.encoding.encode_ordinary
        if END_OF_TEXT in text:
            ids_of = partial(self.encoding.encode, allowed_special="all")
        if self.adjoining.search(text):
            return np.array(ids_of(text), dtype="<u4")
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        first, *rest = text.split(" ")
        ids, cache = list(ids_of(first)), self.cache
        for run in rest:
            known = cache.get(run)
            if known is None:
                known = cache[run] = ids_of(" " + run)
            ids += known
        return np.array(ids, dtype="<u4")


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """The multiset of lengths whose sum comes closest to ``capacity`` from below."""
    reach, steps, mask = 1, [], (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length], capacity // length), 1
        while left:
            group = min(group, left)
            steps.append((reach, length, group))
            reach |= (reach << (length * group)) & mask
            left, group = left - group, group * 2
        if reach >> capacity:
            break
    at, chosen = reach.bit_length() - 1, Counter()
    for before, length, group in reversed(steps):
        if not before >> at & 1:
            at -= length * group
            chosen[length] += group
    return chosen


def plan_windows(counts: dict[int, int], capacity: int = WINDOW) -> list[tuple[int, int, int, int, int, int]]:
    """Runs (length, first rank, end rank, first window, pieces per window, offset).

    Every window starts from the longest length left, so lengths run out one by
    one and there are few runs.
    """
    left, dealt, runs, window = Counter({k: n for k, n in counts.items() if n}), Counter(), [], 0
    while left:
        seed = max(left)
        left[seed] -= 1
        fill = fullest(+left, capacity - seed)
        left[seed] += 1
        fill[seed] += 1
        repeats = min(left[length] // n for length, n in fill.items())
        offset = 0
        for length, n in sorted(fill.items(), reverse=True):
            runs.append((length, dealt[length], dealt[length] + n * repeats, window, n, offset))
            dealt[length] += n * repeats
            left[length] -= n * repeats
            offset += n * length
        left = +left
        window += repeats
    return runs


def tokenize_pieces(documents: DataFrame, ranks_file: str, window: int = WINDOW) -> DataFrame:
    """Token pieces of at most ``window`` ids per document, ending in id 0.

    A null text counts as empty and gives one piece holding the closing id.
    """
    with open(ranks_file, "rb") as f:
        ranks = documents.sparkSession.sparkContext.broadcast(f.read())

    def make():
        tokenizer = ByteTokenizer(ranks.value)

        def pieces(doc_id, text):
            ids = np.append(tokenizer.encode(text or ""), np.uint32(0)).astype("<u4")
            for start in range(0, len(ids), window):
                piece = ids[start:start + window]
                yield doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)
        return pieces

    return map_rows(documents.select("doc_id", "text"), make,
                    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs columns ``doc_id``,
    ``start`` and ``length``, with lengths from 1 to ``window``.

    Ranks within a length are counted per hash bucket, so a length that many
    pieces share is not ordered in one task. ``pieces`` is read twice.
    """
    spark = pieces.sparkSession
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_BUCKETS)).cast("int"))
    # One row per length and bucket: at most window * RANK_BUCKETS rows.
    sizes = sorted((r["length"], r["_bucket"], r["count"]) for r in keyed.groupBy("length", "_bucket").count().collect())
    counts, bases = Counter(), []
    for length, bucket, n in sizes:
        bases.append((length, bucket, counts[length]))
        counts[length] += n
    bases = spark.createDataFrame(bases, "length long, _bucket int, _base long")
    runs = spark.createDataFrame(plan_windows(counts, window),
                                 "length long, _first long, _end long, _window long, _each long, _offset long")
    order = Window.partitionBy("length", "_bucket").orderBy("doc_id", "start")
    ranked = (keyed.withColumn("_row", F.row_number().over(order) - 1)
              .join(F.broadcast(bases), ["length", "_bucket"])
              .withColumn("_rank", F.col("_row") + F.col("_base")))
    nth = F.col("_rank") - F.col("_first")
    return (ranked.join(F.broadcast(runs), "length").where((nth >= 0) & (F.col("_rank") < F.col("_end")))
            .select(*pieces.columns, (F.col("_window") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset")))


def packed_documents(documents: DataFrame, folder: str, ranks_file: str | None = None,
                     window: int = WINDOW) -> DataFrame:
    """Tokenise ``documents`` once into ``folder`` and pack the pieces.

    ``ranks_file`` defaults to the byte-level vocabulary in ``$TOKENIZER_DIR``.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenize_pieces(documents, ranks_file, window).write.parquet(folder)
    return pack(documents.sparkSession.read.parquet(folder), window)
