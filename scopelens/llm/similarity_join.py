"""Exact Jaccard join of documents over word shingles, as a metric-space join.

Jaccard distance is a metric. The outer pivots are single shingles, ranked with
from rare to frequent and then by hash. All pivots that a document holds are
equally near, so its home in this Voronoi diagram is its lowest-ranked shingle.
Let x' be the k lowest-ranked shingles of x. A document y without any of them
is at distance 1 from x', and x' is at distance 1 - k/|x| from x; by the triangle
inequality y then is at least k/|x| away from x. So x is copied to the regions
of its lowest k > t|x| shingles, and every neighbour within t shares one.

The many shingles of a shared passage give regions with the same documents,
which are joined as one. A document's place for a region is the number of
lower-ranked shingles that it has. Two linked documents meet first in a region
where both places are low, so other pairs of a region need no comparison there.

Within a region the documents meet inner pivots, documents that then leave.
Documents linked with a pivot are one component and need no comparison among
themselves. The rest of the region is joined recursively with more pivots, and
what then still holds several components is compared across them. Coarse count
vectors, a contraction of the metric, rule out most pairs before shingle sets are
compared exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scopelens.llm.arrow import map_rows
from scopelens.llm.components import connected_components
from scopelens.llm.tokens import shingle_set

WORDS = 5
PERCENT = 80
#: Shingles ranked last because a sample of documents shows them often. They
#: decide the cost and never the result.
FREQUENT_SHINGLES = 1_000_000
SAMPLE_SHARE = 8
SAMPLE_COUNT = 3
#: Pivots per region in each round. The first round settles groups around one
#: text; more pivots then part the groups whose texts differ among each other.
PIVOTS = (1, 8)


def window_size(n: int, percent: int) -> int:
    """How many of ``n`` shingles a document must offer so that every neighbour holds one."""
    return n - -(-n * percent // 100) + 1


def count_vector(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of 2**j hash buckets, two to four on average."""
    size = 1 << max(0, (len(shingles) // 2).bit_length() - 1)
    counts = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def may_link(a: bytes, n_a: int, b: bytes, n_b: int, percent: int = PERCENT) -> bool:
    """False only if the count vectors prove that two sets are too far apart.

    Shared shingles fall into the same bucket, so the sum of the smaller counts
    is at least the size of the intersection. The longer vector is folded.
    """
    x, y = (np.frombuffer(v, dtype=np.uint8).astype(np.int64) for v in (a, b))
    if max(x.max(), y.max()) == 255:
        return True
    size = min(len(x), len(y))
    shared = int(np.minimum(x.reshape(-1, size).sum(axis=0), y.reshape(-1, size).sum(axis=0)).sum())
    return 100 * shared >= percent * (n_a + n_b - shared)


def linked(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def frequent_shingles(documents: DataFrame, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in a fixed share of the documents, by hash, and their counts."""
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_SHARE)) == 0).select("text")
    found = map_rows(sample, lambda: lambda text: [(shingle_set(text, words).view("<i8").tolist(),)], "h array<long>")
    rows = (found.select(F.explode("h").alias("h")).groupBy("h").count().where(F.col("count") >= SAMPLE_COUNT)
            .orderBy(F.desc("count"), "h").limit(FREQUENT_SHINGLES).toArrow())
    shingles, counts = (rows[c].to_numpy().astype(np.int64) for c in ("h", "count"))
    order = np.argsort(shingles.view(np.uint64))
    return shingles.view(np.uint64)[order], counts[order].astype(np.int32)


def frequencies(shingles: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The counts of ``shingles`` among the frequent ones; 0 for all others."""
    if not len(frequent):
        return np.zeros(len(shingles), dtype=np.int32)
    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
    return np.where(frequent[at] == shingles, counts[at], 0)


def profile(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: set size, how many shingles are not frequent, set digest, count
    vector and the regions it goes to."""
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents, words))

    def make():
        import hashlib
        late = frequent.value

        def describe(doc_id, text):
            own = shingle_set(text, words)
            if not len(own):
                return [(doc_id, 0, 0, None, None, [])]
            often = frequencies(own, *late)
            # From rare to frequent, then by hash: one order for all documents.
            ranked = own[np.argsort(often, kind="stable")]
            digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
            return [(doc_id, len(own), int((often == 0).sum()), digest, count_vector(own),
                     ranked[:window_size(len(own), percent)].view("<i8").tolist())]
        return describe

    return map_rows(documents.select("doc_id", "text"), make,
                    "doc_id long, n long, rare long, digest binary, counts binary, regions array<long>")


class JaccardJoin:
    """One run of the join; intermediate tables go to ``folder``."""

    def __init__(self, documents: DataFrame, folder: str, words: int = WORDS, percent: int = PERCENT):
        self.documents, self.folder, self.words, self.percent = documents, folder, words, percent
        self.spark = documents.sparkSession

    def _kept(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _regions(self, documents: DataFrame) -> DataFrame:
        """The regions of two or more documents, those with the same documents merged.

        A merged region keeps the lowest of its places per document. If the
        digests of different regions agree, they share one region, which costs
        comparisons but loses none.
        """
        region = Window.partitionBy("region")
        shared = (documents.select("doc_id", "n", "rare", F.posexplode("regions").alias("place", "region"))
                  .withColumns({"members": F.count("*").over(region),
                                "who": F.bit_xor(F.xxhash64("doc_id")).over(region)})
                  .where("members > 1"))
        return (shared.groupBy(F.xxhash64("members", "who").alias("region"), "doc_id", "n", "rare")
                .agg(F.min("place").alias("place")).withColumn("component", F.col("doc_id")))

    def _open(self, rows: DataFrame) -> DataFrame:
        """Rows of the regions that hold several components."""
        region = Window.partitionBy("region")
        return (rows.withColumns({"low": F.min("component").over(region), "high": F.max("component").over(region)})
                .where("low < high").drop("low", "high"))

    def _with_pivots(self, rows: DataFrame, pivots: int) -> DataFrame:
        """Open rows with up to ``pivots`` documents of their region, one of each hash class.

        Among near copies, one with few rare shingles is near most of the others, so
        it comes first. Regions with the same documents share their pivots.
        """
        region, order = Window.partitionBy("region"), F.xxhash64("doc_id")
        one = F.struct("rare", order.alias("order"), "doc_id", "component", "n", "place")
        firsts = [F.min(F.when(F.pmod(order, F.lit(pivots)) == k, one)).over(region) for k in range(pivots)]
        return (self._open(rows).withColumn("pivots", F.array_compact(F.array(*firsts)))
                .withColumn("is_pivot", F.array_contains("pivots.doc_id", F.col("doc_id"))))

    def _may_meet(self, x, y):
        """Whether two documents of one region can be linked if they share no lower-ranked shingle."""
        shared = F.least(x["n"] - x["place"], y["n"] - y["place"])
        return 100 * shared >= self.percent * (x["n"] + y["n"] - shared)

    def _pivot_pairs(self, rows: DataFrame) -> DataFrame:
        """Every document with the pivots of its regions that it can be linked with; two pivots pair once."""
        own = {c: F.col(c) for c in ("n", "place")}
        meets = lambda p: ((p["component"] != F.col("component")) & self._may_meet(own, p)
                           & (~F.col("is_pivot") | (p["doc_id"] < F.col("doc_id"))))
        return (rows.select("doc_id", F.explode(F.filter("pivots", meets)).alias("pivot"))
                .select(F.greatest("doc_id", "pivot.doc_id").alias("a"), F.least("doc_id", "pivot.doc_id").alias("b"))
                .distinct())

    def _regrouped(self, rows: DataFrame, groups: DataFrame) -> DataFrame:
        """The region rows with their documents' components."""
        return (rows.drop("component").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .select("region", "doc_id", "n", "rare", "place", F.coalesce("component", "doc_id").alias("component")))

    def _merged(self, groups: DataFrame, links: DataFrame) -> DataFrame:
        """The components after new links, built on the components before them."""
        return connected_components(links.union(groups.select("node", "component")))

    def _links(self, pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) that are linked: count vectors first, then whole shingle sets."""
        percent, words = self.percent, self.words
        side = lambda key: self.profiles.select(F.col("doc_id").alias(key), F.col("n").alias(f"n_{key}"),
                                                F.col("counts").alias(f"counts_{key}"))
        light = pairs.join(side("a"), "a").join(side("b"), "b")
        near = self._kept(map_rows(
            light.select("a", "b", "counts_a", "n_a", "counts_b", "n_b"),
            lambda: lambda a, b, *vectors: [(a, b)] if may_link(*vectors, percent) else [], "a long, b long"),
            f"{name}-near")
        # Stored, so that Spark knows the size and can do without shuffling the texts.
        ids = self._kept(near.select(F.col("a").alias("doc_id")).union(near.select("b")).distinct(), f"{name}-ids")
        sets = self._kept(map_rows(
            self.documents.select("doc_id", "text").join(ids, "doc_id", "left_semi"),
            lambda: lambda doc_id, text: [(doc_id, shingle_set(text, words).tobytes())], "doc_id long, own binary"),
            f"{name}-sets")
        side = lambda key: sets.select(F.col("doc_id").alias(key), F.col("own").alias(f"own_{key}"))
        both = near.join(side("b"), "b").join(side("a"), "a").select("a", "b", "own_a", "own_b")
        read = lambda x: np.frombuffer(x, dtype=np.uint64)
        return self._kept(map_rows(
            both, lambda: lambda a, b, x, y: [(a, b)] if linked(read(x), read(y), percent) else [],
            "a long, b long"), f"{name}-links")

    def classes(self) -> DataFrame:
        """(doc_id, n_shingles, component_id) for every document."""
        self.profiles = self._kept(profile(self.documents, self.words, self.percent), "profiles")
        same = (self.profiles.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first")))
        firsts = self.profiles.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
        rows = self._kept(self._regions(firsts), "regions")
        groups = self.spark.createDataFrame([], "node long, component long")
        for step, pivots in enumerate(PIVOTS):
            rows = self._kept(self._with_pivots(rows, pivots), f"regions-{step}")
            groups = self._merged(groups, self._links(self._pivot_pairs(rows), f"pivots-{step}"))
            # Pivots have met their whole region and leave it.
            rows = self._regrouped(rows.where("not is_pivot"), groups)
        rows = self._kept(self._open(rows), "open")
        x, y = rows.alias("x"), rows.alias("y")
        side = lambda key: {c: F.col(f"{key}.{c}") for c in ("n", "place")}
        crossing = (x.join(y, (F.col("x.region") == F.col("y.region")) & (F.col("x.doc_id") < F.col("y.doc_id"))
                           & (F.col("x.component") != F.col("y.component")) & self._may_meet(side("x"), side("y")))
                    .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())
        found = self._merged(groups, self._links(crossing, "crossing")).withColumnRenamed("node", "first")
        classes = same.join(found, "first", "left").select("digest", F.coalesce("component", "first").alias("class"))
        return (self.profiles.select("doc_id", "n", "digest").join(classes, "digest", "left")
                .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("class", "doc_id").alias("component_id")))


def similar_documents(documents: DataFrame, folder: str, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The class of every document under links of at least ``percent`` percent
    Jaccard similarity between their sets of ``words``-word shingles.

    Equal sets are joined once and share their class. Null texts and texts
    without words have no shingles and stay alone; shorter texts than a shingle
    count as one. Every link between different sets is found.
    """
    return JaccardJoin(documents, folder, words, percent).classes()
