"""Labelled training pages: made-up layouts of the kinds that sites use.

Every piece of a page is written together with its label, 1 for the article
and 0 for what surrounds it.
"""

from __future__ import annotations

import random

ARTICLE = (("article", ""), ("main", ""), ("div", "content"), ("div", "post entry"), ("section", "story body"),
           ("div", "article text"), ("article", "post"), ("div", "main"))
AROUND = (("nav", ""), ("nav", "menu"), ("div", "nav menu"), ("ul", "breadcrumb links"), ("header", ""),
          ("header", "site top"), ("div", "header masthead"), ("footer", ""), ("footer", "site bottom"),
          ("div", "footer copyright"), ("aside", ""), ("aside", "sidebar related"), ("div", "sidebar widget"),
          ("div", "related recommended"), ("div", "ad"), ("div", "ads advert"), ("div", "advertisement banner"),
          ("section", "sponsored promo"), ("div", "cookie notice"), ("div", "consent banner"), ("div", "notice alert"),
          ("div", "popup modal"), ("form", ""), ("form", "search"), ("form", "newsletter subscribe signup"),
          ("div", "login form"), ("section", "comments"), ("div", "comment list"), ("ol", "comments replies"),
          ("div", "respond discussion"), ("div", "share social"), ("div", "tags meta author"))
#: Surroundings that also occur inside an article's own element, where headers hold its title.
NESTED = tuple(a for a in AROUND if a[0] != "header")
#: Marks that sites put on the whole page or around several of its parts.
STATES = ("with", "has", "open", "no", "sticky", "page", "wrapper", "container", "site", "layout")


def _sentence(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choice("aeiou") + rng.choice("bcdfglmnprst") for _ in range(rng.randint(1, 4)))
             for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + rng.choice(("", ".", ".", "."))


def _element(tag: str, names: str, inner: str) -> str:
    return f'<{tag} class="{names}">{inner}</{tag}>' if names else f"<{tag}>{inner}</{tag}>"


def _made_up_name(rng: random.Random) -> str:
    return "".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(2, 4)))


def _wrapped(rng: random.Random, inner: str, tag: str = "div") -> str:
    """``inner`` in an element whose names may mention parts of the page, as in "with-sidebar"."""
    words = " ".join(names for _, names in AROUND if names).split()
    names = "-".join(rng.sample((rng.choice(STATES), rng.choice(words)), 2)) if rng.random() < 0.6 else _made_up_name(rng)
    return _element(tag, names, inner)


def _surrounding(rng: random.Random, kind: tuple[str, str], labels: list[int]) -> str:
    """Links, a short text or, as comments and adverts have them, whole paragraphs."""
    tag, names = kind
    count = rng.randint(1, 5)
    style = rng.random()
    labels += [0] * count
    if style < 0.4:
        inner = "".join(f'<li><a href="/x">{_sentence(rng, 1, 3)}</a></li>' for _ in range(count))
        return _element(tag, names, inner if tag in ("ul", "ol") else f"<ul>{inner}</ul>")
    most = 8 if style < 0.6 else 40
    return _element(tag, names, "".join(f"<p>{_sentence(rng, 2, most)}</p>" for _ in range(count)))


def labelled_page(rng: random.Random) -> tuple[str, list[int]]:
    """A page and the label of each of its leaf blocks."""
    labels: list[int] = []
    parts = [_surrounding(rng, rng.choice(AROUND), labels) for _ in range(rng.randint(0, 4))]
    tag, names = rng.choice(ARTICLE) if rng.random() < 0.6 else (rng.choice(("div", "section")), _made_up_name(rng))
    inner = []
    if rng.random() < 0.8:
        inner.append(f"<h1>{_sentence(rng, 1, 12)}</h1>")
        labels.append(1)
    for _ in range(rng.randint(1, 9)):
        if rng.random() < 0.1:
            inner.append(_surrounding(rng, rng.choice(NESTED), labels))
        kind = rng.choice(("p", "p", "p", "p", "h2", "li", "blockquote", "td", "pre"))
        inner.append(f"<{kind}>{_sentence(rng, 1, 60)}</{kind}>")
        labels.append(1)
    article = _element(tag, names, "".join(inner))
    parts.append(_wrapped(rng, article) if rng.random() < 0.3 else article)
    parts += [_surrounding(rng, rng.choice(AROUND), labels) for _ in range(rng.randint(0, 4))]
    page = "".join(parts)
    if rng.random() < 0.5:
        page = _wrapped(rng, page)
    body = _wrapped(rng, page, "body") if rng.random() < 0.5 else _element("body", "", page)
    return f"<html><head><title>{_sentence(rng, 2, 8)}</title></head>{body}</html>", labels
