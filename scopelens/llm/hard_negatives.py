"""Hard negatives: for an anchor and one of its best matches, the closest rows with another label.

Scores are inner products. Anchors form a spanning tree of short edges. The score
of a row with an anchor lies within (edge length x row norm) of its score with the
anchor's parent, so each anchor starts with bounds for all rows and computes only
the scores whose bounds reach into its windows.
"""

from __future__ import annotations

from typing import Callable, Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components become integers by this factor, which makes scores exact and ties real.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these percentages of the positive's score.
LOWEST, HIGHEST = 30, 90
BLOCK_ANCHORS = 4096
BLOCK_ROWS = 16384


class Vectors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int = 0) -> "Vectors":
        lists = table.column("vector").combine_chunks()
        sizes = np.diff(np.asarray(lists.offsets))
        values = np.zeros((len(sizes), max(width, sizes.max(initial=0))))
        values[np.arange(values.shape[1]) < sizes[:, None]] = np.asarray(lists.flatten())
        return cls(table.column("vec_id").to_numpy(), table.column("label").to_numpy(), values)


def spanning_tree(values: np.ndarray) -> tuple[list[list[int]], np.ndarray]:
    """Children of each vector in a minimum spanning tree from vector 0, and the length of the edge to its parent."""
    n = len(values)
    norms = (values ** 2).sum(axis=1)
    edge, parent, outside = np.full(n, np.inf), np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
    children, new = [[] for _ in range(n)], 0
    edge[0] = 0
    for _ in range(n - 1):
        outside[new] = False
        far = np.sqrt(np.maximum(norms + norms[new] - 2 * values @ values[new], 0))
        closer = outside & (far < edge)
        edge[closer], parent[closer] = far[closer], new
        new = int(np.where(outside, edge, np.inf).argmin())
        children[parent[new]].append(new)
    return children, edge


def bounded_scores(anchors: np.ndarray, rows: np.ndarray,
                   wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every anchor the rows that its windows may need, with their exact scores.

    ``wanted(anchor, low, high)`` names them, given bounds for the scores of all rows.
    Bounds are dropped once the children have read them. The largest subtree goes
    last, so those of log2(anchors) anchors are held at most.
    """
    children, edge = spanning_tree(anchors)
    norms = np.sqrt((rows ** 2).sum(axis=1))
    order, size = [0], np.ones(len(anchors), dtype=np.int64)
    for a in order:
        order.extend(children[a])
    for a in reversed(order):
        size[a] += size[children[a]].sum()
    own = np.sqrt((anchors[0] ** 2).sum()) * norms
    waiting = [(0, -own, own)]
    while waiting:
        a, low, high = waiting.pop()
        slack = edge[a] * norms * (1 + 1e-9) + 1e-6
        low, high = low - slack, high + slack
        chosen = np.flatnonzero(wanted(a, low, high))
        scores = rows[chosen] @ anchors[a]
        low[chosen] = high[chosen] = scores
        yield a, chosen, scores
        waiting.extend((c, low, high) for c in sorted(children[a], key=lambda c: -size[c]))


def _reaches_best(low: np.ndarray, high: np.ndarray, sure: np.ndarray, possible: np.ndarray, k: int) -> np.ndarray:
    """Of the ``possible`` rows those that may be among the ``k`` highest, given some that count for ``sure``."""
    held = low[sure]
    return possible & (high >= np.partition(held, -k)[-k]) if len(held) >= k else possible


def _first(rows: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    return (rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
            .where(F.col("rank") <= k))


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector): one row per id, with integer components as doubles."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.col("label").cast("long"), whole.alias("vector"))
            .groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, folder: str, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, scale: int = SCALE, lowest: int = LOWEST, highest: int = HIGHEST,
                   block_anchors: int = BLOCK_ANCHORS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The hardest negatives of every anchor and each of its positives.

    ``vectors`` has (vec_id, embedding, label); rows with a null among them, or with a
    null or non-finite component, take no part, and repeated ids count once. Shorter
    vectors count as padded with zeros. An anchor's positives are the ``positives``
    highest other rows of its label. Its negatives for one of them are the ``negatives``
    highest rows of other labels that score between ``lowest`` and ``highest`` percent of
    it. Ties go to the smaller id. Scores are exact below 2 ** 53.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    Blocks of anchors meet blocks of rows, each pair in a task of its own.
    ``folder`` is a new folder that all executors reach.
    """
    spark = vectors.sparkSession
    _usable(vectors, scale).withColumn("anchor", F.coalesce(is_anchor, F.lit(False))).write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    row_blocks, anchor_blocks = 1 + n_rows // block_rows, 1 + n_anchors // block_anchors
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    kept = ["vec_id", "label", "vector"]
    searched = rows.select(*kept, block(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))
    anchors = spark.read.parquet(f"{folder}/vectors").where("anchor").select(*kept, block(anchor_blocks).alias("anchor_block"))
    pair = ["anchor_block", "row_block"]

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            own, all_rows = _aligned(left, right)

            def wanted(a, low, high):
                same = (all_rows.labels == own.labels[a]) & (all_rows.ids != own.ids[a])
                return _reaches_best(low, high, same, same, positives)

            for a, chosen, scores in bounded_scores(own.values, all_rows.values, wanted):
                best = np.lexsort((all_rows.ids[chosen], -scores))[:positives]
                found += [(own.ids[a], all_rows.ids[chosen[i]], int(scores[i])) for i in best]
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    (_first(anchors.withColumn("row_block", every(row_blocks)).groupBy(*pair).cogroup(searched.groupBy(*pair))
            .applyInArrow(find_positives, "anchor_id long, positive_id long, positive_score long"),
            ["anchor_id"], [F.desc("positive_score"), F.col("positive_id")], positives)
     .drop("rank").write.parquet(f"{folder}/positives"))
    best = spark.read.parquet(f"{folder}/positives")
    goals = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list("positive_id")).alias("positive_ids"),
        F.transform(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))),
                    lambda x: x["positive_score"]).alias("positive_scores"))

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            own, all_rows = _aligned(left, right)
            ids, goal = left.column("positive_ids").to_pylist(), left.column("positive_scores").to_pylist()

            def wanted(a, low, high):
                other, needed = all_rows.labels != own.labels[a], np.zeros(len(low), dtype=bool)
                for score in set(goal[a]):
                    least, most = lowest * score / 100, highest * score / 100
                    possible = other & (high >= least - 1) & (low <= most + 1)
                    needed |= _reaches_best(low, high, other & (low >= least + 1) & (high <= most - 1), possible, negatives)
                return needed

            for a, chosen, scores in bounded_scores(own.values, all_rows.values, wanted):
                order = np.lexsort((all_rows.ids[chosen], -scores))
                chosen, scores = chosen[order], scores[order]
                for positive, score in zip(ids[a], goal[a]):
                    inside = ((lowest * score <= 100 * scores) & (100 * scores <= highest * score)
                              & (all_rows.labels[chosen] != own.labels[a]))
                    found += [(own.ids[a], positive, score, all_rows.ids[chosen[i]], int(scores[i]))
                              for i in np.flatnonzero(inside)[:negatives]]
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = (anchors.join(goals, "vec_id").withColumn("row_block", every(row_blocks)).groupBy(*pair)
             .cogroup(searched.groupBy(*pair))
             .applyInArrow(find_negatives, "anchor_id long, positive_id long, positive_score long, "
                                           "negative_id long, negative_score long"))
    return (_first(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.col("negative_id")], negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _aligned(left: pa.Table, right: pa.Table) -> tuple[Vectors, Vectors]:
    """Both sides with vectors of the same width."""
    own = Vectors.of(left)
    rows = Vectors.of(right, own.values.shape[1])
    return (own if own.values.shape == (len(own.ids), rows.values.shape[1]) else Vectors.of(left, rows.values.shape[1])), rows


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.table({name: pa.array(np.array(c, dtype=np.int64)) for name, c in zip(names, columns)})
