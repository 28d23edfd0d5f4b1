"""Language-model scores from a weighted backoff automaton.

The model is an n-gram model over words. Its states are the word sequences that
training texts go on from. A state has an arc for every word that followed it,
and a failure arc to the state without the first word. Scoring walks a text once
from left to right, carries the state and adds up log-probabilities.

The model of a large corpus fits into no single machine. Texts are therefore cut
into chunks, and every chunk builds the part of the automaton that its own texts
can reach. Counts are kept as arrays of 64-bit hashes. Each chunk sends its
distinct n-grams to the hash range that counts them and gets the totals back.
"""

from __future__ import annotations

import uuid
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopelens.llm.tokens import windows, word_hashes

ORDER = 2
#: Added to every word count; unknown words get this much.
FLOOR = 0.1
#: Weight of the shorter context, in words seen after the longer one.
BACKOFF_WEIGHT = 2.0
CHUNK_BYTES = 8 << 20
RANGE_BYTES = 16 << 20
#: Stands for the end of a text, and for what comes before its first word.
END = np.array([0x5EED0FE4D], dtype=np.uint64)

_TEXTS = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("text", pa.large_string())])


def _pack(texts: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _TEXTS, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(texts.cast(_TEXTS))
    return sink.getvalue().to_pybytes()


def _unpack(data: bytes) -> list[tuple]:
    table = pa.ipc.open_stream(data).read_all()
    return list(zip(*(table.column(name).to_pylist() for name in _TEXTS.names))) if table.num_rows else []


def text_chunks(texts: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(chunk, bytes, texts): neighbouring rows of (doc_id, held_out, text), packed together."""
    schema = pa.schema([("chunk", pa.string()), ("bytes", pa.int64()), ("texts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(2)), 0), dtype=np.int64)
            ends = np.cumsum(sizes)
            starts = np.flatnonzero(np.diff((ends - sizes) // chunk_bytes, prepend=-1))
            for start, end in zip(starts, np.append(starts[1:], len(sizes))):
                yield pa.RecordBatch.from_pylist([{
                    "chunk": uuid.uuid4().hex, "bytes": int(sizes[start:end].sum()),
                    "texts": _pack(batch.slice(start, end - start))}], schema=schema)

    return texts.mapInArrow(run, "chunk string, bytes long, texts binary")


def ngrams(text: str | None, order: int) -> list[np.ndarray]:
    """For n = 1 to ``order``, the hashes of the n-grams that end at each token.

    Tokens are the words, A-Z lower-cased, and the end. The first tokens have no
    long n-grams, so the array for n starts n - 2 tokens late (n > 2).
    """
    tokens = np.concatenate([END, word_hashes(text, lower=True), END])
    return [tokens[1:]] + [windows(tokens, n) for n in range(2, order + 1)]


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def count_ngrams(chunks: DataFrame, order: int = ORDER, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """How often the n-grams of each chunk occur in all training texts.

    Returns (chunk, n, part, totals, types, single, tokens). ``totals`` belongs to the
    chunk's distinct n-grams in hash order, ``part`` being the hash range. What the
    range saw in training stands on one of its rows: ``types`` distinct n-grams,
    ``single`` of them once, and ``tokens`` in all.
    """
    ranges = 1 + (chunks.agg(F.sum("bytes")).first()[0] or 0) // range_bytes
    sent = pa.schema([("chunk", pa.string()), ("n", pa.int32()), ("part", pa.int64()), ("grams", pa.binary()),
                      ("counts", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(*(batch.column(i) for i in range(2))):
                rows = _unpack(data.as_py())
                parts = [ngrams(text, order) for _, _, text in rows]
                for n in range(order):
                    found = np.concatenate([p[n] for p in parts])
                    learns = np.repeat([not held_out for _, held_out, _ in rows], [len(p[n]) for p in parts])
                    distinct, which = np.unique(found, return_inverse=True)
                    counts = np.bincount(which[learns], minlength=len(distinct)).astype("<u4")
                    part = _range_of(distinct, ranges)
                    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
                    for a, b in zip(cuts, cuts[1:]):
                        yield pa.RecordBatch.from_pylist([{
                            "chunk": chunk.as_py(), "n": n + 1, "part": int(part[a]),
                            "grams": distinct[a:b].tobytes(), "counts": counts[a:b].tobytes()}], schema=sent)

    def total(rows: pa.Table) -> pa.Table:
        grams = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in rows.column("grams")]
        counts = [np.frombuffer(x.as_py(), dtype="<u4") for x in rows.column("counts")]
        distinct, which = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(which, weights=np.concatenate(counts), minlength=len(distinct)).astype("<i8")
        ends = np.cumsum([len(g) for g in grams])
        answers = [totals[which[end - len(g):end]].tobytes() for g, end in zip(grams, ends)]
        once = np.arange(len(answers)) == 0
        return pa.table({"chunk": rows.column("chunk"), "n": rows.column("n"), "part": rows.column("part"),
                         "totals": pa.array(answers, pa.binary()), "types": once * int((totals > 0).sum()),
                         "single": once * int((totals == 1).sum()), "tokens": once * int(totals.sum())})

    return (chunks.select("chunk", "texts")
            .mapInArrow(send, "chunk string, n int, part long, grams binary, counts binary")
            .groupBy("n", "part")
            .applyInArrow(total, "chunk string, n int, part long, totals binary, types long, single long, tokens long"))


class Corpus(NamedTuple):
    """What the training texts hold: tokens, distinct tokens, texts, and for n = 2, 3, ... how
    likely the next n-gram is a new one (the share of those seen once)."""
    tokens: int
    types: int
    texts: int
    new: list[float]


def arc_weights(counts: list[np.ndarray], corpus: Corpus, backoff: float = BACKOFF_WEIGHT,
                floor: float = FLOOR) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Log10 weights of the arcs and failure arcs along one text.

    ``counts[n]`` tells how often the (n+1)-gram that ends at a token was seen, 0 where
    there is none. A context gives its shorter context the share that new n-grams have,
    rare contexts more. Arcs that don't exist, as the n-gram wasn't seen, are NaN.
    """
    chance = (counts[0] + floor) / (corpus.tokens + floor * (corpus.types + 1))
    arcs, failures = [np.log10(chance)], []
    before = np.concatenate([[corpus.texts], counts[0][:-1]])
    for seen, new in zip(counts[1:], corpus.new):
        fall = (new * before + backoff) / (before + backoff)
        chance = (1 - new) * seen / (before + backoff) + fall * chance
        arcs.append(np.where(seen > 0, np.log10(chance), np.nan))
        failures.append(np.log10(fall))
        before = np.concatenate([[0], seen[:-1]])
    return arcs, failures


def walk(arcs: list[np.ndarray], failures: list[np.ndarray], known: np.ndarray) -> float:
    """Log10 probability of a text: one pass that carries the number of words in the state."""
    steps = list(zip(*(a.tolist() for a in arcs)))
    falls = list(zip(*(f.tolist() for f in failures))) if failures else [()] * len(steps)
    longest, total = len(failures), 0.0
    state = min(1, longest)  # the end of the text before
    for arc, fall, is_word in zip(steps, falls, known.tolist()):
        while arc[state] != arc[state]:  # no arc for this word: take the failure arc
            state -= 1
            total += fall[state]
        total += arc[state]
        state = min(state + 1, longest) if is_word else 0
    return total


def score_texts(documents: DataFrame, held_out: Column, folder: str, order: int = ORDER,
                backoff: float = BACKOFF_WEIGHT) -> DataFrame:
    """Log10 probabilities of all texts under a model of those not held out.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score);
    ``base_score`` is the score by single words. Null texts count as empty and
    consist of the end alone. Repeated rows count and are scored each, other
    columns are ignored. Without training texts all words are unknown.
    ``folder`` is a new folder that all executors reach.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    text_chunks(texts).write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    count_ngrams(chunks, order).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    sums = {n: rest for n, *rest in counts.groupBy("n").agg(F.sum("types"), F.sum("single"), F.sum("tokens")).collect()}
    types, _, tokens = sums.get(1, (0, 0, 0))
    new = [sums[n][1] / max(sums[n][2], 1) for n in range(2, order + 1) if n in sums]
    out = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        rows = [row for data in chunk.column("texts") for row in _unpack(data.as_py())]
        parts = [ngrams(text, order) for _, _, text in rows]
        totals = [[] for _ in range(order)]
        for answer in answers.select(["n", "part", "totals"]).sort_by("part").to_pylist():
            totals[answer["n"] - 1].append(np.frombuffer(answer["totals"], dtype="<i8"))
        seen = []
        for n in range(order):
            distinct, which = np.unique(np.concatenate([p[n] for p in parts]), return_inverse=True)
            seen.append(np.split(np.concatenate(totals[n])[which] if len(distinct) else which,
                                 np.cumsum([len(p[n]) for p in parts])[:-1]))
            if n == 0:
                texts_seen = int(np.concatenate(totals[0])[np.searchsorted(distinct, END[0])])
        result = []
        for i, (doc_id, is_held_out, _) in enumerate(rows):
            size = len(parts[i][0])
            own = [np.concatenate([np.zeros(size - len(s[i]), dtype=np.int64), s[i]]) for s in seen]
            arcs, failures = arc_weights(own, Corpus(tokens, types, texts_seen, new), backoff)
            result.append((doc_id, is_held_out, size, int((own[0] > 0).sum()), tokens, float(arcs[0].sum()),
                           walk(arcs, failures, own[0] > 0)))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*result), out)], schema=out)

    return chunks.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
