"""Link rules for the report crawl: href extraction, entity decoding,
resolution against the site base, and the company / report link tests."""

from __future__ import annotations

import html
import html.entities
import re
from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scopelens import config

# One <a ...> start tag. Quotes delimit a value, which may hold '>', only after
# an equals sign. The runs never give back what they took, so long malformed tags
# need no deep stack.
A_TAG = r"""(?is)<a(?=[\s/>])(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+>"""
# Comments, and elements whose content is text.
NO_ELEMENTS = r"(?is)<!--.*?(?:-->|\z)|<(script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])|\z)"
# One attribute with its value: double-quoted, single-quoted, bare or none.
ATTRIBUTE = r"""(?is)[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+"""
HREF = r"(?is)^href(?:\s*=\s*(.*))?$"
# A character reference as HTML decodes it in attribute values.
ENTITY = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"


def _named_entity_map() -> Column:
    """Map from entity name (with or without ';') to its text, from the
    standard library's HTML5 entity table. Names and texts travel as two
    joined string literals that the optimizer folds into one constant map,
    so plans stay small and rows never rebuild it."""
    names = list(html.entities.html5)
    texts = [html.entities.html5[n] for n in names]
    sep = "\u0001"
    return F.map_from_arrays(F.split(F.lit(sep.join(names)), sep), F.split(F.lit(sep.join(texts)), sep))


def _numeric_fixups() -> tuple[Column, set[int]]:
    """Replacements HTML applies to numeric references (NUL and the C1 range),
    and the code points it drops, from the standard library's tables."""
    fixes = getattr(html, "_invalid_charrefs", {0x00: "�"})
    pairs = []
    for cp, text in sorted(fixes.items()):
        pairs.extend((F.lit(cp), F.lit(text)))
    dropped = set(getattr(html, "_invalid_codepoints", set()))
    return F.create_map(*pairs), dropped


def _decode_reference(ref: Column) -> Column:
    """Text of one character reference such as '&amp;', '&#47;' or '&#x2F;'.

    Numeric references: C1 and NUL fix-ups, U+FFFD for surrogates and values
    above U+10FFFF, nothing for the code points HTML drops. Named ones: the
    whole name if it is an entity, else its longest prefix (two characters
    or more) that is one, followed by the rest; otherwise kept as written.
    """
    is_hex = ref.rlike(r"^&#[xX]")
    is_dec = ref.rlike(r"^&#[0-9]")
    digits = F.regexp_replace(F.regexp_replace(ref, r"^&#[xX]?|;$", ""), r"^0+(?=.)", "")
    too_big = F.when(is_hex, F.length(digits) > 6).otherwise(F.length(digits) > 7)
    cp = F.when(too_big, F.lit(0x110000)).when(is_hex, F.conv(digits, 16, 10).cast("long")).otherwise(
        digits.cast("long"))
    fixes, dropped = _numeric_fixups()
    as_char = F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")
    numeric = (
        F.when(fixes[cp].isNotNull(), fixes[cp])
        .when((cp >= 0xD800) & (cp <= 0xDFFF) | (cp > 0x10FFFF), F.lit("\ufffd"))
        .when(cp.isin(*sorted(dropped)) if dropped else F.lit(False), F.lit(""))
        .otherwise(as_char)
    )
    entities = _named_entity_map()
    name = F.substring(ref, 2, 64)
    prefixes = F.filter(
        F.transform(F.sequence(F.length(name) - 1, F.lit(2), F.lit(-1)), lambda i: F.substring(name, 1, i)),
        lambda p: entities[p].isNotNull())
    best = F.when(F.length(name) > 2, F.try_element_at(prefixes, F.lit(1)))
    named = F.coalesce(entities[name],
                       F.concat(entities[best], F.substring(name, F.length(best) + 1, 64)),
                       ref)
    return F.when(is_hex | is_dec, numeric).otherwise(named)


def decode_entities(value: Column) -> Column:
    """Decode HTML character references in an attribute value.

    Text between references is kept as written; a named reference that is
    not an HTML entity stays as written.
    """
    parts = F.split(value, ENTITY, -1)
    refs = F.regexp_extract_all(value, F.lit(ENTITY), 0)
    decoded = F.concat(F.transform(refs, _decode_reference), F.array(F.lit("")))
    joined = F.array_join(
        F.flatten(F.zip_with(parts, decoded, lambda p, d: F.array(p, F.coalesce(d, F.lit(""))))),
        "",
    )
    return F.when(value.contains("&"), joined).otherwise(value)


def extract_hrefs(page_html: Column) -> Column:
    """Array of the raw href values of every <a> element that has one, in
    document order; repeated anchors repeat. A href without a value is empty."""
    tags = F.regexp_extract_all(F.regexp_replace(page_html, NO_ELEMENTS, " "), F.lit(A_TAG), 0)
    own = lambda tag: F.filter(F.regexp_extract_all(F.substr(tag, F.lit(3)), F.lit(ATTRIBUTE), 0), lambda a: a.rlike(HREF))
    first = F.filter(F.transform(tags, lambda tag: F.try_element_at(own(tag), F.lit(1))), lambda a: a.isNotNull())
    return F.transform(first, lambda a: F.regexp_replace(F.regexp_extract(a, HREF, 1), r"""(?s)^(["'])(.*)\1$""", "$2"))


def resolve_link(href: Column, base: str = config.SITE_BASE) -> Column:
    """Site-relative hrefs (leading '/') get the base prefixed; others stay."""
    return F.regexp_replace(href, r"^/", base.replace("\\", "\\\\").replace("$", "\\$") + "/")


def is_company_link(href: Column, marker: str = config.COMPANY_MARKER) -> Column:
    """Case-sensitive substring test that picks company pages."""
    return href.contains(marker)


def names_a_year(url: Column, years: Iterable[int] = config.REPORT_YEARS) -> Column:
    """Any of the years occurs as a substring."""
    return url.rlike("|".join(re.escape(str(y)) for y in years))


def is_report_link(
    url: Column,
    suffix: str = config.REPORT_SUFFIX,
    marker: str = config.REPORT_MARKER,
    years: Iterable[int] = config.REPORT_YEARS,
) -> Column:
    """The lower-cased URL ends with the suffix or contains the marker, and a
    year appears anywhere in it. ``(?s)`` and ``\\z`` keep the suffix test
    exact for URLs holding line breaks."""
    shape = F.lower(url).rlike(f"(?s){re.escape(suffix)}\\z|{re.escape(marker)}")
    return shape & names_a_year(url, years)


def report_file_name(url: Column) -> Column:
    """Stored file name of a downloaded report: the last path segment when the
    URL ends in lower-case '.pdf', otherwise 'report_<md5 of url>.pdf'."""
    return F.when(url.endswith(".pdf"), F.substring_index(url, "/", -1)).otherwise(
        F.concat(F.lit("report_"), F.md5(url), F.lit(".pdf"))
    )


def url_host(url: Column) -> Column:
    """Lower-cased host name of a URL, null when it has none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?(\[[^\]]*\]|[^:/?#]*)", 1)
    return F.lower(F.nullif(host, F.lit("")))
