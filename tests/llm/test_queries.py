"""The queries over stored corpora, column by column, against plain Python over a small corpus with odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from ledgerlake.llm import queries
from tests.llm.conftest import COLUMNS

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANKS = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def prose(rnd, n):
    words = ["harbour", "Über", "light", "seven", "7", "ledger", "of", "the", "naïve", "stone", "river", "quiet", "x", "#", "été", "moves"]
    return " ".join(rnd.choice(words) + rnd.choice(["", "", "", ",", ".", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """``(folder, texts by id, items by id)``; the texts and the personal data in them are made up."""
    rnd = random.Random(12)
    long, shared, item = prose(rnd, 20_000), prose(rnd, 60), prose(rnd, 25)
    texts = [None, "", " \n\t", "one", "One", long, shared, shared, prose(rnd, 30) + shared + prose(rnd, 9) + shared,
             "Before. " + item.upper() + " After", " ".join(item.split()[3:13]), "tiny item", "a tiny ITEM, twice: tiny item",
             "Write to ann.lee@example.org or +44 (20) 7946 0958; host 10.0.0.255, not 10.0.0.256; card 4111 1111 1111 1111.",
             "no card: 4111 1111 1111 1112, no phone: +12 34", "é" * 300, "abc " * 200]
    texts += [prose(rnd, rnd.randint(1, 80)) for _ in range(60)]
    texts += texts[20:30] + [long + " end"]
    docs = {i * 3 + 1: t for i, t in enumerate(texts)}
    items = {10: item, 9: "Tiny item", 8: None, 7: "...", 11: "never seen words here"}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", [None, "a", "a", "b"][i % 4], len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(str(i), t) for i, t in items.items()], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, n % 2, 0) for n, i in enumerate(docs)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, docs, {str(i): t for i, t in items.items()}


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_benchmark_overlap(spark, corpus):
    folder, docs, items = corpus
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for name, text in items.items():
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(name)
    found = by_id(queries.benchmark_overlap(spark, folder))
    assert len(found) == len(docs)
    for i, text in docs.items():
        w, hit, names = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for at in range(len(w) - size + 1):
                if tuple(w[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    names |= windows[tuple(w[at:at + size])]
        r = found[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(w), len(hit), len(names), sha(",".join(sorted(names))), bool(hit))
    assert sum(r.contaminated for r in found.values()) >= 4


def test_rule_measures(spark, corpus):
    folder, docs, _ = corpus
    found = by_id(queries.rule_verdicts(spark, folder))
    for i, text in docs.items():
        w = BLANKS.findall(text or "")
        lines = [x for x in (text or "").split("\n") if BLANKS.search(x)]
        runs = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if runs[tuple(w[k:k + 5])] > 1 for j in range(5)}
        failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r.kept)


def test_near_duplicates(spark, corpus):
    folder, docs, _ = corpus
    prints = {}
    for i, text in docs.items():
        w = BLANKS.findall((text or "").translate(LOWER))
        shingles = [" ".join(w[k:k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        bits = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s.encode(), 42)] for b in range(64) if h >> b & 1)
        prints[i] = sum(1 << b for b, n in bits.items() if 2 * n > len(shingles))
    group = {i: i for i in docs}
    for _ in docs:  # smallest reachable id, by relaxation until nothing changes
        new = {i: min(group[j] for j in docs if (prints[i] ^ prints[j]).bit_count() <= 3) for i in docs}
        if new == group:
            break
        group = new
    found = by_id(queries.near_duplicates(spark, folder))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in docs}


def test_balanced_shards(spark, corpus):
    folder, docs, _ = corpus
    found = by_id(queries.balanced_shards(spark, folder))
    assert set(found) == set(docs)
    slots, groups = defaultdict(list), defaultdict(set)
    for i, r in found.items():
        data = (docs[i] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "bytes")
        slots[r.shard].append(r.slot)
        groups[data].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(16))
    assert all(len(shards) == 1 for shards in groups.values())


def test_source_mix(spark, corpus):
    folder, docs, _ = corpus
    found = by_id(queries.source_mix(spark, folder))
    sizes, taken = Counter(), Counter()
    for i, r in found.items():
        source = [None, "a", "a", "b"][i % 4]
        assert r["size"] == len(BLANKS.findall(docs[i] or "")) and r.taken <= 3 * r["size"]
        assert len(r.mix_shards) * r["size"] == r.taken
        sizes[source] += r["size"]
        taken[source] += r.taken
    assert all(r.source_size == sizes[[None, "a", "a", "b"][i % 4]] for i, r in found.items())
    assert abs(sum({[None, "a", "a", "b"][i % 4]: r.target for i, r in found.items()}.values()) - sum(sizes.values())) < 1


def test_personal_data(spark, corpus):
    folder, docs, _ = corpus
    found = by_id(queries.personal_data_spans(spark, folder))
    text = next(t for t in docs.values() if t and "ann.lee" in t)
    spans = []
    for kind, value in (("email", "ann.lee@example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 7946 0958")):
        spans.append(f"{kind}:{text.index(value)}:{text.index(value) + len(value)}")
    for i, r in found.items():
        mine = docs[i] == text
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == ((1,) * 4 if mine else (0,) * 4)
        assert r.base_sha256 == sha(",".join(spans) if mine else "")


def test_repeated_passages(spark, corpus):
    folder, docs, _ = corpus
    data = {i: (t or "").encode() for i, t in docs.items()}
    starts = Counter(hash(d[k:k + 200]) for d in data.values() for k in range(len(d) - 199))
    found = by_id(queries.repeated_passages(spark, folder))
    for i, d in data.items():
        until, kept, spans, last = 0, bytearray(), 0, False
        for k in range(len(d)):
            if k + 200 <= len(d) and starts[hash(d[k:k + 200])] > 1:
                until = k + 200
            spans += k < until and not last
            last = k < until
            if not last:
                kept.append(d[k])
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(d), len(d) - len(kept), spans, sha(bytes(kept)))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer files")
def test_token_index(spark, corpus):
    import struct

    from tokenizers import Tokenizer

    folder, docs, _ = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, start = by_id(queries.token_index(spark, folder)), 0
    for i in sorted(docs):
        ids = tokenizer.encode(docs[i] or "", add_special_tokens=False).ids + [1]
        r = found[i]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_quality_scores(spark, corpus):
    folder, docs, _ = corpus
    found = by_id(queries.quality_scores(spark, folder))
    assert set(found) == set(docs)
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
