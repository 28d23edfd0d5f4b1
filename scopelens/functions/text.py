"""Text decoding and normalisation expressions.

Java regular expressions differ from Python's: ``(?U)\\s`` misses the
information separators U+001C..U+001F that Python treats as white space,
and Java's ``\\w`` is ASCII. The classes below spell the Unicode sets out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() sees it.
WHITE = r"\s\x1c-\x1f"
# Letters, any numeric character, and underscore.
WORD = r"\p{L}\p{N}_"


def decode_utf8(content: Column) -> Column:
    """Struct(text, error): UTF-8 text with CRLF and lone CR turned into LF.
    Invalid UTF-8 gives null text and error 'invalid_utf8'. A byte-order mark
    is kept as U+FEFF."""
    raw = content.cast("string")
    valid = F.is_valid_utf8(raw)
    text = F.regexp_replace(raw, r"\r\n?", "\n")
    return F.struct(
        F.when(valid, text).alias("text"),
        F.when(~valid, F.lit("invalid_utf8")).alias("error"),
    )


def strip(value: Column) -> Column:
    """Python-style str.strip(): remove leading and trailing Unicode white space."""
    return F.regexp_replace(value, rf"(?U)^[{WHITE}]+|[{WHITE}]+\z", "")


def normalize_text(value: Column) -> Column:
    """Lower-case, strip, collapse white-space runs to one space, then delete
    every character that is not a letter, number, underscore or white space.

    A null value normalises as the word 'nan'. Deletions can leave double
    spaces; they are kept.
    """
    text = strip(F.lower(F.coalesce(value, F.lit("nan"))))
    text = F.regexp_replace(text, rf"(?U)[{WHITE}]+", " ")
    return F.regexp_replace(text, rf"(?U)[^{WORD}{WHITE}]", "")


def tokens(normalized: Column, min_chars: int = 2) -> Column:
    """Maximal runs of at least ``min_chars`` word characters, in order."""
    return F.regexp_extract_all(normalized, F.lit(f"(?U)[{WORD}]{{{min_chars},}}"), 0)


def without_stop_words(toks: Column, stop_words) -> Column:
    stop = list(stop_words)
    if not stop:
        return toks
    return F.filter(toks, lambda t: ~t.isin(*stop))


def bigrams(toks: Column) -> Column:
    """Adjacent token pairs joined by one space."""
    n = F.greatest(F.size(toks) - 1, F.lit(0))
    return F.zip_with(
        F.slice(toks, 1, n), F.slice(toks, 2, n), lambda a, b: F.concat_ws(" ", a, b)
    )


def terms(normalized: Column, stop_words, min_chars: int = 2, ngram_max: int = 2) -> Column:
    """Unigrams then bigrams of the stop-word-filtered tokens."""
    kept = without_stop_words(tokens(normalized, min_chars), stop_words)
    if ngram_max < 2:
        return kept
    # The tokens are bound to a name, or every use would extract them again.
    return F.transform(F.array(kept), lambda toks: F.concat(toks, bigrams(toks)))[0]
