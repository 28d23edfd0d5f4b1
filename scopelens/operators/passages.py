"""Every passage of a text that opens with a keyword, cut like the text's excerpt."""

from __future__ import annotations

import re
from typing import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from scopelens import config
from scopelens.functions.labeling import with_rule_label

NOT_WHITE = re.compile(r"\S")


def passages(text: str, keyword: str, window: int = config.EXCERPT_WINDOW, cap: int = config.EXCERPT_CAP) -> Iterator[str]:
    """The excerpt that each occurrence of ``keyword`` would give as the anchor, in text order.

    Work grows with the text and its passages, also where the next blank line is far away.
    """
    lowered, blank = text.lower(), 0
    at = lowered.find(keyword)
    while at >= 0:
        reach = at + window
        if 0 <= blank < reach:
            blank = lowered.find("\n\n", reach)
        end = min(blank if blank >= 0 else reach, len(text))
        first = NOT_WHITE.search(text, at, end)
        start = first.start() if first else end
        cut = min(start + cap, end)
        # White space at the cut stays if more text follows before the end.
        yield text[start:cut] if NOT_WHITE.search(text, cut, end) else text[start:cut].rstrip()
        at = lowered.find(keyword, at + len(keyword))


def missed_disclosures(texts: DataFrame, keyword: str = config.ANCHOR_KEYWORDS[0]) -> DataFrame:
    """(source_file, excerpt_label, passages, disclosing, missed, evidence) per text.

    ``texts`` has (source_file, text, excerpt_label). Passages are labelled by the
    rule; ``evidence`` is the first that discloses. Tasks send on counts and one passage per text.
    Python takes texts in batches of a few megabytes, however many there are.
    """
    def cut(row: Row) -> Iterator[tuple]:
        yield row.source_file, row.excerpt_label, None, None
        for place, passage in enumerate(passages(row.text, keyword)):
            yield row.source_file, row.excerpt_label, place, passage

    found = texts.sparkSession.createDataFrame(
        texts.select("source_file", "excerpt_label", "text").rdd.flatMap(cut),
        "source_file string, excerpt_label int, place long, passage string", verifySchema=False)
    discloses = F.col("place").isNotNull() & (F.col("label") == 1)
    counted = with_rule_label(found, "passage").groupBy("source_file", "excerpt_label").agg(
        F.count("place").alias("passages"), F.count_if(discloses).alias("disclosing"),
        F.min_by("passage", F.when(discloses, F.col("place"))).alias("evidence"))
    return counted.select("source_file", "excerpt_label", "passages", "disclosing",
                          ((F.col("excerpt_label") == 0) & (F.col("disclosing") > 0)).alias("missed"), "evidence")
