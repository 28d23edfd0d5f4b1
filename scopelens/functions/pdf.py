"""Text lines of simple PDF files: plain objects found through the cross-reference
table, streams plain or deflated, one single-byte font encoding (WinAnsi)."""

from __future__ import annotations

import re
import zlib

REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R\b")
KIDS = re.compile(rb"/Kids\s*\[([^\]]*)\]")
CONTENTS = re.compile(rb"/Contents\s*(\[[^\]]*\]|\d+\s+\d+\s+R\b)")
SECTION = re.compile(rb"\s*(\d+)\s+(\d+)\s*[\r\n]+")
TOKEN = re.compile(rb"\(|[-+.]?\d[\d.]*|/?[A-Za-z][\w*]*|'")
PARENTHESIS = re.compile(rb"\\.|[()]", re.S)
ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.S)
ESCAPED = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}


class Document:
    def __init__(self, data: bytes):
        if not data.startswith(b"%PDF-"):
            raise ValueError("not a PDF file")
        self.data, self.offsets = data, {}
        starts = re.findall(rb"startxref\s+(\d+)", data)
        if not starts:
            raise ValueError("no cross-reference table")
        at = data.index(b"xref", int(starts[-1])) + 4
        while section := SECTION.match(data, at):
            first, count, at = int(section[1]), int(section[2]), section.end()
            for number in range(first, first + count):
                if data[at + 17:at + 18] == b"n":
                    self.offsets[number] = int(data[at:at + 10])
                at += 20
        self.trailer = data[at:]

    def entry(self, number: int) -> bytes:
        """What object ``number`` holds before its stream, if it has one."""
        start = self.offsets[number]
        end = re.compile(rb"\bstream\b|\bendobj\b").search(self.data, start)
        return self.data[start:end.start() if end else None]

    def stream(self, number: int) -> bytes:
        head = self.entry(number)
        start = re.compile(rb"stream\r?\n").match(self.data, self.offsets[number] + len(head)).end()
        length = re.search(rb"/Length\s+(\d+)(\s+\d+\s+R\b)?", head)
        size = int(re.search(rb"obj\s+(\d+)", self.entry(int(length[1])))[1] if length[2] else length[1])
        body, filters = self.data[start:start + size], re.findall(rb"/(\w+Decode)\b", head)
        if filters == [b"FlateDecode"]:
            return zlib.decompress(body)
        if filters:
            raise ValueError(f"stream filter {filters[0].decode()} is not supported")
        return body

    def pages(self) -> list[bytes]:
        """The page objects in reading order."""
        root = self.entry(int(re.search(rb"/Root\s+(\d+)", self.trailer)[1]))
        waiting, seen, found = [int(re.search(rb"/Pages\s+(\d+)", root)[1])], set(), []
        while waiting:
            number = waiting.pop()
            if number in seen:
                raise ValueError("the page tree runs in a circle")
            seen.add(number)
            entry = self.entry(number)
            kids = KIDS.search(entry)
            if kids:
                waiting.extend(int(n) for n in reversed(REFERENCE.findall(kids[1])))
            else:
                found.append(entry)
        return found


def _string(content: bytes, start: int) -> tuple[str, int]:
    """The string whose opening parenthesis ends at ``start``, and where it ends."""
    depth = 1
    for mark in PARENTHESIS.finditer(content, start):
        depth += {b"(": 1, b")": -1}.get(mark[0], 0)
        if depth == 0:
            break
    else:
        raise ValueError("a string has no end")
    plain = ESCAPE.sub(lambda m: bytes([int(m[1], 8) & 255]) if m[1][:1].isdigit() and m[1] < b"8"
                       else ESCAPED.get(m[1], m[1]), content[start:mark.start()])
    return plain.decode("cp1252", "replace"), mark.end()


def text_lines(content: bytes) -> list[str]:
    """The strings that a content stream shows, from top to bottom, then from left to right."""
    found, numbers, shown = [], [], []
    x = y = leading = 0.0
    scale, at = 1.0, 0
    while token := TOKEN.search(content, at):
        word, at = token[0], token.end()
        if word == b"(":
            text, at = _string(content, at)
            shown.append(text)
            continue
        if word[:1] in b"+-.0123456789":
            numbers.append(float(word))
            continue
        if word == b"BT":
            x, y, scale = 0.0, 0.0, 1.0
        elif word in (b"Td", b"TD"):
            x, y = x + numbers[-2] * scale, y + numbers[-1] * scale
            leading = -numbers[-1] if word == b"TD" else leading
        elif word == b"Tm":
            scale, x, y = numbers[-3], numbers[-2], numbers[-1]
        elif word == b"TL":
            leading = numbers[-1]
        elif word in (b"T*", b"'"):
            y -= leading * scale
        if word in (b"Tj", b"TJ", b"'"):
            found.append((-y, x, "".join(shown)))
        numbers, shown = [], []
    return [text for _, _, text in sorted(found, key=lambda line: line[:2])]


def page_texts(data: bytes) -> list[str | None]:
    """One text per page in reading order, its lines joined by line feeds; None
    for a page that shows no text. Raises on anything that is not such a PDF."""
    document, texts = Document(data), []
    for page in document.pages():
        contents = CONTENTS.search(page)
        parts = [document.stream(int(n)) for n in REFERENCE.findall(contents[1])] if contents else []
        lines = text_lines(b"\n".join(parts))
        texts.append("\n".join(lines) if lines else None)
    return texts
