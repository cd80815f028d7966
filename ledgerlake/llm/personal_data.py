"""Personal data in texts, disguised or plain: e-mail and IP addresses, card and phone numbers.

Plain identifiers are found in the text as it is.  For disguised ones, small
transducers rewrite a copy of the text: look-alike characters become ASCII, spelled
digits become digits, and "(at)" or " dot " become signs.  Every character of the
copy remembers the source characters it stands for, so what is found in the
copy is reported and masked at its exact place in the source.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame

from ledgerlake.llm.texts import map_texts, pack, unpack

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts behind a digit, so the look-behind only spares long digit runs a second look.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
#: Letters that look like ASCII ones, each above the letter it stands for.
CYRILLIC = ("аеорсухіјѕкмтвнАЕОРСУХІЈЅКМТВН",
            "aeopcyxijskmtbhAEOPCYXIJSKMTBH")
GREEK = ("οανιρτυκΟΑΝΙΡΤΥΚΒΕΗΜΧΖ",
         "oaviptukOANIPTYKBEHMXZ")
DASHES = "\u2010\u2011\u2012\u2013\u2014\u2212"
BLANKS = "\u00A0\u2007\u2009\u202F\u3000"
INVISIBLE = "\u00AD\u200B\u200C\u200D\u2060\uFEFF"

_word = "(?:" + "|".join(DIGIT_WORDS) + ")"
# A spelled digit beside another digit, with the signs between them that numbers and addresses may have.
_SPELLED = re.compile(rf"\b{_word}\b[\s().-]*(?:[0-9]|{_word}\b)|[0-9+][\s().-]*\b{_word}\b|\bplus[\s-]{{0,3}}(?:{_word}\b|[0-9])")
_DIGIT_RUN = re.compile(rf"\b{_word}(?:[\s-]{{1,3}}{_word})*\b", re.I)
_PLUS = re.compile(r"\bplus\s{0,3}(?=[0-9])", re.I)
_dot = r"\s{0,3}[\[({<]\s{0,3}(?:dot|\.)\s{0,3}[\])}>]\s{0,3}|(?<=[A-Za-z0-9])\s{1,3}dot\s{1,3}(?=[A-Za-z0-9])"
_DOT = re.compile(_dot, re.I)
_AT = re.compile(r"\s{0,3}[\[({<]\s{0,3}(?:at|@)\s{0,3}[\])}>]\s{0,3}"
                 # A bare "at" counts only before a name with a disguised dot.
                 rf"|(?<=[A-Za-z0-9])\s{{1,3}}at\s{{1,3}}(?=[A-Za-z0-9-]{{1,63}}(?:\.[A-Za-z0-9-]{{1,63}})*(?:{_dot}))", re.I)
_HIDDEN = re.compile(f"[{INVISIBLE}]+")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind number, start, end)`` of undisguised identifiers, leftmost and not overlapping within a kind."""
    found, free = [], 0
    if "@" in text:
        for match in _DOMAIN.finditer(text):
            at = match.start()
            free = max(free, text.rfind("@", free, at) + 1)
            start = free + len(text[free:at].rstrip(_LOCAL))
            if start < at:
                found.append((0, start, match.end()))
                free = match.end()
    if re.search("[0-9]", text):
        found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for match in _CARD.finditer(text):
            if match.end() - match.start() >= 16:
                digits = re.sub("[^0-9]", "", match[0])
                if 16 <= len(digits) <= 19 and _luhn(digits):
                    found.append((2, *match.span()))
        if "+" in text:
            found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


class Copy:
    """A rewritten text whose characters know the span of the source they stand for."""

    def __init__(self, text: str):
        import numpy as np

        self.text, self.starts, self.ends = text, np.arange(len(text)), np.arange(1, len(text) + 1)

    def rewrite(self, pattern: re.Pattern, new) -> None:
        """Replace each match by the ``(characters, start, end)`` pieces that ``new(match)`` gives."""
        import numpy as np

        parts, starts, ends, at = [], [], [], 0
        for match in pattern.finditer(self.text):
            parts.append(self.text[at:match.start()])
            starts.append(self.starts[at:match.start()])
            ends.append(self.ends[at:match.start()])
            for characters, a, b in new(match):
                parts.append(characters)
                starts.append(np.full(len(characters), self.starts[a]))
                ends.append(np.full(len(characters), self.ends[b - 1]))
            at = match.end()
        if at:
            self.text = "".join([*parts, self.text[at:]])
            self.starts = np.concatenate([*starts, self.starts[at:]])
            self.ends = np.concatenate([*ends, self.ends[at:]])


def _ascii_table() -> dict[int, str]:
    """Full-width forms, digits of all scripts, look-alike letters, dashes and blanks, one character each."""
    table = {0xFF01 + i: chr(0x21 + i) for i in range(94)}
    table |= {c: str(unicodedata.digit(chr(c))) for c in range(0x80, 0x20000) if unicodedata.category(chr(c)) == "Nd"}
    return (table | str.maketrans(*CYRILLIC) | str.maketrans(*GREEK)
            | {ord(c): "-" for c in DASHES} | {ord(c): " " for c in BLANKS})


def finder():
    """A function from a text to its plain spans and the spans found only under a disguise."""
    table = _ascii_table()
    odd = re.compile("[" + "".join(re.escape(chr(c)) for c in sorted(table)) + INVISIBLE + "]")

    def digits(match):
        return [(str(DIGIT_WORDS.index(m[0].lower())), match.start() + m.start(), match.start() + m.end())
                for m in re.finditer(_word, match[0], re.I)]

    def sign(character):
        return lambda match: [(character, *match.span())]

    def find(text: str):
        plain = plain_spans(text)
        lower = text.lower()
        foreign = not text.isascii() and odd.search(text)
        if not (foreign or "dot" in lower and re.search(r"\bdot\b", lower) or "at]" in lower or "at)" in lower or "at}" in lower or "at>" in lower
                or "at " in lower and re.search(r"[\[({<]\s{0,3}at\s", lower) or re.search(r"[\[({<]\s{0,3}[.@]\s{0,3}[\])}>]", text)
                or _SPELLED.search(lower)):
            return plain, []
        copy = Copy(text)
        if foreign:
            copy.text = text.translate(table)
            copy.rewrite(_HIDDEN, lambda match: [])
        copy.rewrite(_DIGIT_RUN, digits)
        copy.rewrite(_PLUS, sign("+"))
        copy.rewrite(_AT, sign("@"))
        copy.rewrite(_DOT, sign("."))
        if copy.text == text:
            return plain, []
        more = []
        for kind, a, b in plain_spans(copy.text):
            start, end = int(copy.starts[a]), int(copy.ends[b - 1])
            if text[start:end] != copy.text[a:b] and not any(k == kind and s <= start and end <= e for k, s, e in plain):
                more.append((kind, start, end))
        return plain, more

    return find


SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal_data``: spans in characters, end exclusive, by kind, then place.

    A disguised identifier may reach over a plain one; both are listed.  NULL and
    empty texts have none.  An existing column of that name is replaced.
    """
    def start():
        find = finder()

        def one(text):
            plain, more = find(text or "")
            spans = sorted([(*s, False) for s in plain] + [(*s, True) for s in more])
            return [{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for k, a, b, d in spans]

        return lambda texts: [[one(t) for t in texts]]

    return map_texts(docs, f"personal_data {SPANS}", start)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier replaced by its kind in angle brackets, as in ``<email>``."""
    def start():
        find = finder()

        def one(text):
            parts, at = [], 0
            for a, b, kind in sorted((a, -b, k) for k, a, b in sum(find(text or ""), [])):
                if a >= at:
                    parts += [text[at:a], f"<{KINDS[kind]}>"]
                at = max(at, -b)
            return text if not at else "".join([*parts, text[at:]])

        return lambda texts: [[one(t) for t in texts]]

    masked = map_texts(pack(docs, "text").withColumnRenamed("text", "_plain"), "text string", start, "_plain")
    return unpack(masked, docs, "text")
