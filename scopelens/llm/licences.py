"""Finds licence notices by comparing text with licence templates.

Passages and templates are compared as lower-case words by the Dice coefficient
over word bigrams. A passage is any run of consecutive sentences and lines, so
a notice is found in a single sentence and wrapped over many commented lines.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from typing import Iterator, NamedTuple

from pyspark.sql import DataFrame

from scopelens.llm.arrow import map_rows

THRESHOLD = 0.8

# Licence names, with their article, by SPDX licence identifier.
NAMES = {
    "MIT": ("the MIT License", "the MIT License (MIT)", "MIT"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License"),
    "0BSD": ("the Zero-Clause BSD License", "the BSD Zero Clause License"),
    "ISC": ("the ISC License",),
    "MPL-1.1": ("the Mozilla Public License, version 1.1",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"),
    "EPL-1.0": ("the Eclipse Public License, version 1.0", "the Eclipse Public License v1.0"),
    "EPL-2.0": ("the Eclipse Public License, version 2.0", "the Eclipse Public License v2.0",
                "the Eclipse Public License 2.0"),
    "EUPL-1.2": ("the European Union Public Licence, version 1.2", "the EUPL, version 1.2"),
    "CC0-1.0": ("CC0 1.0", "CC0", "the CC0 1.0 Universal Public Domain Dedication",
                "the Creative Commons Zero v1.0 Universal License"),
    "Unlicense": ("the Unlicense",),
    "Zlib": ("the zlib License",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "Artistic-2.0": ("the Artistic License 2.0",),
    "WTFPL": ("the WTFPL",),
    "OFL-1.1": ("the SIL Open Font License, Version 1.1", "the SIL Open Font License 1.1", "the OFL 1.1"),
}
_GNU = (("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",)))
for _id, _name, _versions in _GNU:
    for _v in _versions:
        _long = _v if "." in _v else f"{_v}.0"
        _names = [f"the GNU {_name} Public License, version {_v}", f"the GNU {_name} Public License v{_long}",
                  f"the GNU {_id} v{_v}", f"the {_id}v{_v}", f"{_id}v{_v}", f"{_id} {_long}"]
        NAMES[f"{_id}-{_long}-only"] = (*_names, f"{_names[0]} only")
        NAMES[f"{_id}-{_long}-or-later"] = (*[f"{n} or later" for n in _names], f"{_names[0]} or any later version",
                                            f"{_names[0]}, or (at your option) any later version")
for _id, _name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                   ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                   ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _kind = {"3.0": " Unported", "4.0": " International"}.get(_v, "")
        NAMES[f"CC-{_id}-{_v}"] = (f"CC {_id} {_v}", f"a Creative Commons {_name} {_v}{_kind} License",
                                   f"the Creative Commons {_name} {_v} License")

# Sentences that put a work under a named licence.
STATEMENTS = ("Released under {}.", "Licensed under {}.", "Distributed under {}.", "Available under {}.",
              "This work is licensed under {}.", "This project is licensed under {}.",
              "This project is licensed under the terms of {}.", "This software is released under {}.",
              "This library is licensed under {}.", "This software is licensed under {}.",
              "Under the terms of {}.", "The code is {} licensed.")
IDENTIFIERS = ("SPDX-License-Identifier: {}", "License: {}")

_HEADER = ("{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} Public License "
           "as published by the Free Software Foundation, ")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:")
_BSD_2 = (f"{_BSD} Redistributions of source code must retain the above copyright notice, this list of conditions and "
          "the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
          "list of conditions and the following disclaimer in the documentation and/or other materials provided with "
          "the distribution.")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

# Customary passages of the licences themselves and of their file headers.
PASSAGES = (
    ("MIT", f"{_MIT}, subject to the following conditions:"),
    ("MIT-0", f"{_MIT}. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    *[(f"{spdx}-{version if '.' in version else version + '.0'}-{end}",
       _HEADER.format(work, name) + (f"either version {version} of the License, or (at your option) any later version."
                                  if end == "or-later" else f"version {version} of the License."))
      for spdx, name, versions in _GNU for version in versions for end in ("only", "or-later")
      for work in ("This program", "This library")],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License v1.0"),
    # The opening alone does not tell the BSD licences apart; the commonest is named.
    ("BSD-3-Clause", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", f"{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may be used "
                     "to endorse or promote products derived from this software without specific prior written "
                     "permission."),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", f"{_ISC}. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("MIT OR Apache-2.0", "Dual licensed under MIT and Apache-2.0."),
    ("MIT OR Apache-2.0", "Licensed under either of the Apache License, Version 2.0 or the MIT license at your option."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
)

_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
_CUT = re.compile(r"\n|(?<=[.!?:])\s+")
#: Comment marks made of letters; all others are no words anyway.
_MARK = re.compile(r"^[ \t]*(?:dnl|rem)\b", re.I | re.M)
_NUMBER = re.compile(r"v?\d[\d.]*")
_COMMON = frozenset("a the license licence version v public international unported universal".split())


class Template(NamedTuple):
    licence: str
    bigrams: Counter
    #: Words that tell the licence or its version from others; a notice has them all.
    needed: frozenset[str]


def words_of(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


def bigrams(text: str) -> Counter:
    words = words_of(text)
    return Counter(zip(words, words[1:]))


def all_templates() -> list[Template]:
    found = [Template(licence, bigrams(text), frozenset(filter(_NUMBER.fullmatch, words_of(text))))
             for licence, text in PASSAGES]
    for licence, names in NAMES.items():
        for form, name in [(f, n) for f in STATEMENTS for n in names] + [(f, licence) for f in IDENTIFIERS]:
            found.append(Template(licence, bigrams(form.format(name)), frozenset(words_of(name)) - _COMMON))
    return found


class Scanner:
    """Finds the notices of ``templates`` in texts."""

    def __init__(self, templates: list[Template] | None = None, threshold: float = THRESHOLD):
        self.templates, self.threshold = templates or all_templates(), threshold
        # A notice lacks at most this share of its template: 2 * shared >= threshold * (shared + template).
        self.share = threshold / (2 - threshold)
        # So it has one of any bigrams that make up more than the rest; the rarest are looked up.
        self.index, usual = defaultdict(list), Counter(b for t in self.templates for b in t.bigrams)
        for template in self.templates:
            size = template.bigrams.total()
            spare = size - math.ceil(size * self.share - 1e-9)
            for b in sorted(template.bigrams, key=lambda b: (min(map(len, b)) < 3, usual[b], b)):
                self.index[b].append(template)
                spare -= template.bigrams[b]
                if spare < 0:
                    break

    def scan(self, text: str | None) -> Iterator[tuple[str, int, str, float]]:
        """(licence, first line number, passage, similarity) for each notice.

        Of overlapping passages the one that agrees most with its template counts:
        by shared bigrams less those that only one of the two has. Null, empty and
        one-word texts have no bigrams and match nothing.
        """
        text = text or ""
        plain = _MARK.sub(lambda m: " " * len(m[0]), text)
        words = words_of(plain)
        if self.index.keys().isdisjoint(zip(words, words[1:])):
            return
        hits = self.index.keys() & set(zip(words, words[1:]))
        has, places = set(words), defaultdict(list)
        for i, b in enumerate(zip(words, words[1:])):
            places[b].append(i)
        # Pieces between line breaks and sentence ends: first word and place in the text.
        starts, spans, at, n = [], [], 0, 0
        for end, after in [*(m.span() for m in _CUT.finditer(plain)), (len(plain), 0)]:
            count = len(_WORD.findall(plain, at, end))
            if count:
                starts.append(n)
                spans.append((at, end))
                n += count
            at = after
        starts.append(n)

        found = []
        for k, template in enumerate({id(t): t for b in sorted(hits) for t in self.index[b]}.values()):
            if template.needed <= has:
                found += [(-gain, first, last, k, template, score)
                          for gain, first, last, score in self._runs(template, words, places, starts)]
        taken, notices = bytearray(len(spans)), []
        for _, first, last, _, template, score in sorted(found, key=lambda f: f[:4]):
            if 1 not in taken[first:last + 1]:
                taken[first:last + 1] = b"\1" * (last + 1 - first)
                notices.append((first, last, template.licence, score))
        line, at = 0, 0
        for first, last, licence, score in sorted(notices):
            begin, end = spans[first][0], spans[last][1]
            begin += len(text[begin:end]) - len(text[begin:end].lstrip())
            line, at = line + text.count("\n", at, begin), begin
            yield licence, line, text[begin:end].strip(), score

    def _runs(self, template: Template, words, places, starts) -> Iterator[tuple[int, int, int, float]]:
        """The best run of pieces from each piece that shares a bigram with the template."""
        size, before = template.bigrams.total(), -1
        at = sorted(i for b in template.bigrams for i in places.get(b, ()))
        for k, i in enumerate(at):
            first = bisect_right(starts, i) - 1
            if first == before:
                continue
            before, begin, longest = first, starts[first], size / self.share + 1e-9
            if bisect_left(at, begin + longest) - k < size * self.share - 1e-9:
                continue
            shared, used, best = 0, Counter(), None
            for j in at[k:k + math.ceil(longest) + 1]:
                last = bisect_right(starts, j + 1) - 1
                own = starts[last + 1] - begin - 1
                if own > longest:
                    break
                b = words[j], words[j + 1]
                used[b] += 1
                shared += used[b] <= template.bigrams[b]
                score, gain = 2 * shared / (own + size), 3 * shared - own - size
                if score >= self.threshold and (best is None or gain > best[0]) \
                        and template.needed.issubset(words[begin:starts[last + 1]]):
                    best = gain, first, last, score
            if best:
                yield best


def find_licences(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per licence notice in ``documents``; documents without one give none."""
    def make():
        scanner = Scanner(threshold=threshold)

        def scan(doc_id, text):
            for notice in scanner.scan(text):
                yield doc_id, *notice
        return scan

    return map_rows(documents.select("doc_id", "text"), make,
                    "doc_id long, licence string, line long, passage string, similarity double")
