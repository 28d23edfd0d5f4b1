"""Spelling variants: words that differ by one letter, grouped under their common form.

Two words that differ by one inserted, deleted or replaced letter agree in the
first half or in the rest of the shorter one. The vocabulary is therefore dealt
out by word halves. Each group holds a bit-sliced position index: one bit set
per (position, letter) with a bit for every word. A search walks the letters of
a word once and narrows down the whole group with a few bit operations a letter.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopelens.llm.arrow import map_rows

LETTER_RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS = 6
MIN_COUNT = 5
#: A form is at least this many times as frequent as its variant.
FORM_RATIO = 5
#: Words that one index holds; larger groups are searched in several indexes.
INDEX_WORDS = 16384


class PositionIndex:
    """Words by position and letter, as bit sets; bit k stands for the k-th word added."""

    def __init__(self):
        self.words: list[tuple[str, int]] = []
        self.letters: dict[int, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        self.lengths: dict[int, int] = defaultdict(int)

    def add(self, word: str, n: int) -> None:
        bit = 1 << len(self.words)
        for position, letter in enumerate(word):
            self.letters[position][letter] |= bit
        self.lengths[len(word)] |= bit
        self.words.append((word, n))

    def near(self, word: str, half: int = 0) -> tuple[int, int]:
        """The words that are one error away, and those that start with the same ``half`` letters.

        After i letters, ``exact`` holds the words that begin with them. The other
        three sets hold those that begin with them but for one letter replaced,
        added (compared one position later) or missing (one position earlier).
        """
        exact = added = (1 << len(self.words)) - 1
        replaced = missing = 0
        same_start = exact
        for i, letter in enumerate(word):
            here = self.letters[i][letter]
            missing = missing & self.letters[i - 1][letter] | exact
            replaced = replaced & here | exact & ~here
            exact &= here
            added = added & self.letters[i + 1][letter] | exact
            if i + 1 == half:
                same_start = exact
        size = len(word)
        return (replaced & self.lengths[size] | added & self.lengths[size + 1]
                | missing & self.lengths[size - 1]), same_start


def _search():
    """Reads sorted groups: first the words to index, most frequent first, then the words to look up."""
    group, index = None, PositionIndex()

    def look_up(length, by_start, part, slot, searches, rank, word):
        nonlocal group, index
        if group != (length, by_start, part, slot):
            group, index = (length, by_start, part, slot), PositionIndex()
        if not searches:
            index.add(word, -rank)
            return
        found, same_start = index.near(word, length // 2)
        if len(word) > length:  # two longer words meet in the groups of their own length
            found &= index.lengths[length]
        if not by_start:  # pairs with equal starts are found by them
            found &= ~same_start
        first = index.words[(found & -found).bit_length() - 1] if found else (None, None)
        yield word, -rank, found.bit_count(), *first
    return look_up


def count_words(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the letter runs of all texts, A-Z lower-cased, that are long and frequent enough."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTER_RUN), F.lit(0))
    return (documents.select(F.explode(runs).alias("word")).where(F.char_length("word") >= min_letters)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS, index_words: int = INDEX_WORDS) -> DataFrame:
    """(word, n, n_near, near, near_n) for every row of ``words`` (word, n).

    ``near`` is the most frequent of the ``n_near`` words that are one error away,
    of equals the first in code-point order. Words have ``min_letters`` at least.
    """
    size = F.char_length("word")
    group = ["length", "by_start", "part"]
    parts = (words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))
             .where(F.col("length") >= max(min_letters, 1))
             .select("word", "n", "length", F.explode(F.array(F.lit(True), F.lit(False))).alias("by_start"))
             .withColumn("part", F.expr("if(by_start, left(word, length div 2), right(word, length - length div 2))")))
    large = (parts.groupBy(*group).count().where(F.col("count") > index_words)
             .select(*group, F.ceil(F.col("count") / index_words).cast("int").alias("slots")))
    # A word is indexed in one slot of its group and looked up in all of them.
    slots = F.coalesce("slots", F.lit(1))
    rows = (parts.join(large, group, "left")
            .withColumn("own", F.pmod(F.xxhash64("word"), slots).cast("int"))
            .withColumn("at", F.explode(F.concat(F.array(F.struct(F.col("own").alias("slot"), F.lit(False).alias("searches"))),
                                                 F.transform(F.sequence(F.lit(0), slots - 1), lambda s: F.struct(
                                                     s.alias("slot"), F.lit(True).alias("searches"))))))
            .select(*group, "at.slot", "at.searches", (-F.col("n")).alias("rank"), "word"))
    sorted_groups = (rows.repartition(*group, "slot")
                     .sortWithinPartitions(*group, "slot", "searches", "rank", "word"))
    found = map_rows(sorted_groups, _search, "word string, n long, n_near long, near string, near_n long")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), "near")))
    return (found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n")))


def spelling_variants(documents: DataFrame, folder: str, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """Every frequent word of the texts with the form that it varies, if any.

    Returns (word, form, root, n, n_near, form_n). ``form`` is the most frequent
    near word if it is ``ratio`` times as frequent as the word, else null.
    ``root`` is the last word that forms lead to, or the word itself. Null and
    empty texts hold no words, repeated rows count again, other columns are
    ignored. ``folder`` is a new folder that all executors reach.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants")
    spark = documents.sparkSession
    count_words(documents, min_letters, min_count).write.parquet(f"{folder}/words")
    is_form = F.col("near_n") >= ratio * F.col("n")
    (near_words(spark.read.parquet(f"{folder}/words"), min_letters)
     .select("word", F.when(is_form, F.col("near")).alias("form"), "n", "n_near", F.when(is_form, F.col("near_n")).alias("form_n"))
     .write.parquet(f"{folder}/forms"))
    forms = spark.read.parquet(f"{folder}/forms")
    links = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Frequencies grow by the ratio with every form, which bounds the chain; each pass doubles the way walked.
    highest = forms.agg(F.max("n")).first()[0] or 1
    for step in range(math.ceil(math.log2(1 + math.log(highest, ratio)))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        (links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
         .write.parquet(f"{folder}/roots{step}"))
        links = spark.read.parquet(f"{folder}/roots{step}")
    return forms.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                    "n", "n_near", "form_n")
