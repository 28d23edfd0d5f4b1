"""File-name metadata, keyword-anchored excerpts, keyword flags and the
disclosure labelling rule, as Column expressions."""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from scopelens import config
from scopelens.functions.text import strip

# File-name patterns tried in order (unanchored, case-sensitive, ASCII digits).
EXCHANGE_TICKER_YEAR = r"([A-Z]+)_([A-Z]+)_([0-9]{4})\.txt"
NUMBERED_REPORT = r"report_([0-9]+)_([A-Z]+)_([0-9]{4})\.txt"
UNKNOWN = "Unknown"


def parse_metadata(file_name: Column, layout: str = "as_written") -> Column:
    """Struct(company_name, exchange, year) from a text file name.

    ``layout='as_written'`` stores group 1 of the first pattern (the exchange
    code of ``EXCHANGE_TICKER_YEAR.txt``) as company_name and group 2 as
    exchange, as the existing training data does. ``layout='exchange_first'``
    puts the ticker in company_name and the exchange code in exchange.
    The numbered pattern gives ('UNK_' + number, exchange, year). Anything
    else gives 'Unknown' three times. Year stays a string.
    """
    def g(pat: str, i: int) -> Column:
        return F.regexp_extract(file_name, pat, i)

    first, second = (1, 2) if layout == "as_written" else (2, 1)
    unknown = F.lit(UNKNOWN)
    m1 = file_name.rlike(EXCHANGE_TICKER_YEAR)
    m2 = file_name.rlike(NUMBERED_REPORT)
    company = (F.when(m1, g(EXCHANGE_TICKER_YEAR, first))
               .when(m2, F.concat(F.lit("UNK_"), g(NUMBERED_REPORT, 1))).otherwise(unknown))
    exchange = (F.when(m1, g(EXCHANGE_TICKER_YEAR, second))
                .when(m2, g(NUMBERED_REPORT, 2)).otherwise(unknown))
    year = (F.when(m1, g(EXCHANGE_TICKER_YEAR, 3))
            .when(m2, g(NUMBERED_REPORT, 3)).otherwise(unknown))
    return F.struct(company.alias("company_name"), exchange.alias("exchange"), year.alias("year"))


def listing_exchange(file_name: Column) -> Column:
    """Exchange code named by a file name under either pattern, else 'Unknown'."""
    return (F.when(file_name.rlike(EXCHANGE_TICKER_YEAR), F.regexp_extract(file_name, EXCHANGE_TICKER_YEAR, 1))
            .when(file_name.rlike(NUMBERED_REPORT), F.regexp_extract(file_name, NUMBERED_REPORT, 2))
            .otherwise(F.lit(UNKNOWN)))


def find_anchor(lowered: Column, keywords: Sequence[str] = config.ANCHOR_KEYWORDS) -> Column:
    """Struct(anchor, offset): the first keyword, in priority order, that occurs
    in the lower-cased text, and its first 0-based offset; nulls if none."""
    anchor = F.coalesce(*[F.when(F.instr(lowered, k) > 0, F.lit(k)) for k in keywords])
    pos = F.coalesce(*[F.nullif(F.instr(lowered, k), F.lit(0)) for k in keywords])
    return F.struct(anchor.alias("anchor"), (pos - 1).cast("long").alias("offset"))


def excerpt_at(text: Column, lowered: Column, offset: Column, window: int = config.EXCERPT_WINDOW,
               cap: int = config.EXCERPT_CAP) -> Column:
    """Keyword-anchored excerpt given the lower-cased text and the anchor's
    0-based offset in it (null when there is no anchor).

    With an anchor at offset p: the end is the first blank line ('\\n\\n')
    of the lower-cased text at or after p + window, else p + window; the
    slice of the original text is stripped, then cut to ``cap`` characters.
    Without an anchor: text longer than ``cap`` gives its first ``cap``
    characters stripped plus '...', shorter text is only stripped.
    """
    p = offset
    brk = F.position(F.lit("\n\n"), lowered, p + window + 1)  # 1-based, 0 when absent
    end = F.when(brk > 0, brk - 1).otherwise(p + window)
    anchored = F.substring(strip(F.substring(text, p + 1, F.greatest(end - p, F.lit(0)))), 1, cap)
    head = F.when(F.length(text) > cap, F.concat(strip(F.substring(text, 1, cap)), F.lit("..."))).otherwise(strip(text))
    return F.when(p.isNotNull(), anchored).otherwise(head)


def excerpt(
    text: Column,
    keywords: Sequence[str] = config.ANCHOR_KEYWORDS,
    window: int = config.EXCERPT_WINDOW,
    cap: int = config.EXCERPT_CAP,
) -> Column:
    """Keyword-anchored excerpt of a text as one expression (see
    ``excerpt_at``; ``with_excerpt`` computes the same in stages)."""
    lowered = F.lower(text)
    return excerpt_at(text, lowered, find_anchor(lowered, keywords)["offset"], window, cap)


def with_excerpt(df, text: str = "text", out: str = "text_excerpt",
                 keywords: Sequence[str] = config.ANCHOR_KEYWORDS, window: int = config.EXCERPT_WINDOW,
                 cap: int = config.EXCERPT_CAP, keep_anchor: bool = False):
    """Adds ``out`` (and ``anchor``/``anchor_offset`` with ``keep_anchor``).

    The lower-cased text and the anchor are separate projections, each used
    several times by the next, so Spark computes each once per row instead of
    repeating them inside the excerpt's conditional branches."""
    staged = df.withColumn("_low", F.lower(F.col(text)))
    staged = staged.withColumn("_a", find_anchor(F.col("_low"), keywords))
    staged = staged.withColumn(out, excerpt_at(F.col(text), F.col("_low"), F.col("_a.offset"), window, cap))
    if keep_anchor:
        staged = staged.withColumn("anchor", F.col("_a.anchor")).withColumn("anchor_offset", F.col("_a.offset"))
    return staged.drop("_low", "_a")


def with_rule_label(df, excerpt_col: str = "text_excerpt",
                    lexicon: Mapping[str, Sequence[str]] = config.KEYWORD_LEXICON, flags_col: str | None = None):
    """Adds ``label`` and ``reason`` (and the flags struct as ``flags_col``).
    The lower-cased excerpt is its own projection, read by every flag."""
    staged = df.withColumn("_le", F.lower(F.coalesce(F.col(excerpt_col), F.lit(""))))
    staged = staged.withColumn("_f", flags_on_lowered(F.col("_le"), lexicon))
    staged = staged.withColumn("_r", rule_label(F.col("_f")))
    staged = staged.withColumn("label", F.col("_r.label")).withColumn("reason", F.col("_r.reason"))
    if flags_col:
        staged = staged.withColumn(flags_col, F.col("_f"))
    return staged.drop("_le", "_f", "_r")


def flags_on_lowered(low: Column, lexicon: Mapping[str, Sequence[str]] = config.KEYWORD_LEXICON) -> Column:
    """Struct of booleans, one per lexicon entry, on already lower-cased text."""
    return F.struct(*[
        reduce(lambda a, b: a | b, [low.contains(p) for p in phrases]).alias(name)
        for name, phrases in lexicon.items()
    ])


def keyword_flags(excerpt_text: Column, lexicon: Mapping[str, Sequence[str]] = config.KEYWORD_LEXICON) -> Column:
    """Struct of booleans, one per lexicon entry: any phrase is a substring of
    the lower-cased excerpt (null reads as empty)."""
    return flags_on_lowered(F.lower(F.coalesce(excerpt_text, F.lit(""))), lexicon)


def rule_label(flags: Column) -> Column:
    """Struct(label, reason) of the four-way disclosure rule; first match wins."""
    s1, s2, s3 = flags["scope1"], flags["scope2"], flags["scope3"]
    current = s3 & (flags["reporting"] | flags["environmental"]) & ~flags["future"]
    reason = (F.when(current, F.lit("scope3_current"))
              .when((s1 | s2) & ~s3, F.lit("scope12_only"))
              .when(~(s1 | s2 | s3), F.lit("no_scope"))
              .otherwise(F.lit("ambiguous")))
    return F.struct(F.when(current, 1).otherwise(0).cast("int").alias("label"), reason.alias("reason"))


def label_excerpt(excerpt_text: Column, lexicon: Mapping[str, Sequence[str]] = config.KEYWORD_LEXICON) -> Column:
    return rule_label(keyword_flags(excerpt_text, lexicon))
