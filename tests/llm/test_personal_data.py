"""All addresses and numbers in these tests are made up."""

import random
import re

from pyspark.sql import functions as F

from ledgerlake.llm import personal_data
from ledgerlake.llm.personal_data import KINDS, finder, plain_spans

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
    return total % 10 == 0


def brute(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [(0, *m.span()) for m in re.finditer(EMAIL, text)]
    out += [(1, *m.span()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [(2, *m.span()) for m in re.finditer(CARD, text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return out + [(3, *m.span()) for m in re.finditer(PHONE, text) if 8 <= len(digits(m)) <= 15]


def test_plain_spans_equal_the_patterns():
    rnd = random.Random(11)
    pieces = ["a", "b.c", "@", ".", "+", "-", " ", "1", "25", "4111 1111 1111 1111", "10.0.0.1", "x@y.zz", "(", ")", "é", "%", "+1 (017) 555-7713", "\n"]
    for _ in range(4000):
        text = "".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 14)))
        assert plain_spans(text) == brute(text), text


def test_disguises_are_found_at_their_source():
    find = finder()
    cases = {
        "write to jane.doe (at) example [dot] com today": ("email", "jane.doe (at) example [dot] com"),
        "write jane at example dot com today": ("email", "jane at example dot com"),
        "jo\u200be@exаmple.com": ("email", "jo\u200be@exаmple.com"),
        "ｊｏｅ＠ｅｘａｍｐｌｅ．ｃｏｍ!": ("email", "ｊｏｅ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        "call plus one five five five zero one two three four now": ("phone", "plus one five five five zero one two three four"),
        "card: four one one one 1111 1111 1111 ok": ("card", "four one one one 1111 1111 1111"),
        "call +44 20 seven 946 0958 now": ("phone", "+44 20 seven 946 0958"),
        "call +four4 or +44 (two) 079460958": ("phone", "+44 (two) 079460958"),
        "host 192.168.one.1 up": ("ip", "192.168.one.1"),
        "write jane at mail.example dot com today": ("email", "jane at mail.example dot com"),
        "host ten dot one, no; 10 dot 0 dot 0 dot 12 yes": ("ip", "10 dot 0 dot 0 dot 12"),
    }
    for text, (kind, span) in cases.items():
        plain, more = find(text)
        assert [(KINDS[k], text[a:b]) for k, a, b in more] == [(kind, span)], text
        assert plain == brute(text)
    for text in ("Look at example.com, a red dot at noon.", "one two three four, five of them", "Привет, как дела at home", ""):
        assert find(text) == ([], [])


def test_masking_and_odd_rows(make_docs):
    rows = [(1, "A joe@example.com and joe (at) example.com"), (2, None), (3, ""), (4, "9" * 200_000 + "a" * 200_000)]
    docs = make_docs(rows).withColumn("personal_data", F.lit("own"))
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in masked.collect()} == {**dict(rows), 1: "A <email> and <email>"}
    found = {r["doc_id"]: len(r["personal_data"]) for r in personal_data.find_personal_data(docs).collect()}
    assert found == {1: 2, 2: 0, 3: 0, 4: 0}
    assert personal_data.mask_personal_data(docs.limit(0)).count() == 0
