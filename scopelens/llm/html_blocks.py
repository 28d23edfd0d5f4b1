"""The leaf blocks of an HTML page: its text, cut at block-level tags."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# Quotes enclose a value only directly after an equals sign; elsewhere they are plain characters.
ATTRIBUTES = r"""(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?+)*+"""
TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b{ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>{ATTRIBUTES})>
    |<[a-z/!?][^>]*>?""", re.I | re.S | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element of the key ends where one of the same group begins.
ENDED_BY = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}


class Block(NamedTuple):
    text: str
    within: tuple[str, ...]
    link_share: float


def leaf_blocks(page: str | None) -> list[Block]:
    """Blocks with text in page order. ``within`` names the tags around a block
    and the words of their class, id and role. Those of elements that hold half of
    the page's text or more are marked as wide, for they say less about a block.

    Unclosed and stray tags are forgiven; null and empty pages have no blocks.
    """
    page, found, open_tags = page or "", [], []
    sizes: list[int] = []
    parts, links, linked, at = [], 0, 0, 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text.strip()) * (links > 0)

    def cut() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append((text, [element for _, *element in open_tags], min(1.0, linked / len(text))))
            for _, number, _ in open_tags:
                sizes[number] += len(text)
        parts.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            links = 0 if token["end"] else 1
        if tag in INLINE:
            continue
        cut()
        links = 0
        if token["end"]:
            if any(name == tag for name, *_ in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            if open_tags and open_tags[-1][0] in ENDED_BY and tag in ENDED_BY[open_tags[-1][0]]:
                open_tags.pop()
            words = [w for m in NAMES.finditer(token["attributes"])
                     for w in re.findall(r"[a-z]+", (m[1] or m[2] or m[3] or "").lower())]
            open_tags.append((tag, len(sizes), (f"<{tag}>", *words)))
            sizes.append(0)
    add(page[at:])
    cut()
    half = sum(len(text) for text, *_ in found) / 2
    return [Block(text, tuple(dict.fromkeys(f"wide {name}" if sizes[number] >= half else name
                                            for number, names in around for name in names)), share)
            for text, around, share in found]
