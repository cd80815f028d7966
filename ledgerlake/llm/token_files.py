"""Token ids in binary files from which single documents can be read.

A file is a row of independent zstandard frames, one per document, each holding
its ids as little-endian unsigned 32-bit integers.  Two skippable frames follow:
the document ids, and a seek table in the public seekable zstandard format with
every frame's sizes and checksum.  Any zstandard tool can unpack such a file; the
reader here decompresses only the documents asked for and verifies each one.
"""

from __future__ import annotations

import json
import os
import uuid
from string import punctuation

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.llm.texts import stored
from ledgerlake.sources.files import open_store, qualified

INDEX_MAGIC, SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80  # flag in the seek table's footer
MANIFEST = "part int, path string, documents long, tokens long"
#: Words whose ids a Python worker gathers before it forgets those not met since it last did so.
CACHED_WORDS = 400_000
#: Signs at a word's end that are encoded apart from it.  An apostrophe may belong to a contraction.
MARKS = punctuation.replace("'", "")
#: The letters of most words in Latin script.
LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


def light_tokenizer(tokenizer):
    """A tokenizer for single words of ``LETTERS``, and whether these must be in lower case.

    Preparing such words takes longer than encoding them.  Where ``tokenizer`` changes
    at most their case and never splits them, these steps are left out.
    """
    from tokenizers import Tokenizer

    normal = tokenizer.normalizer.normalize_str(LETTERS) if tokenizer.normalizer else LETTERS
    settings = json.loads(tokenizer.to_str())
    steps = settings["pre_tokenizer"] or {}
    steps = [step for step in steps.get("pretokenizers", [steps]) if step.get("type", "Split") != "Split"]
    settings |= {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": steps}}
    light = Tokenizer.from_str(json.dumps(settings))
    pieces = [t.pre_tokenizer.pre_tokenize_str(normal) if t.pre_tokenizer else [(normal, (0, len(normal)))] for t in (tokenizer, light)]
    if normal not in (LETTERS, LETTERS.lower()) or len(pieces[0]) != 1 or pieces[0] != pieces[1]:
        return tokenizer, False
    return light, normal != LETTERS


def word_encoder(tokenizer_json: str, by_word: bool):
    """A function from an Arrow array of texts to their ids as bytes; NULL counts as the empty text.

    ``by_word`` encodes distinct words instead of texts.  That is exact for tokenizers
    that drop white space and part letters from punctuation; for others the whole
    text is encoded.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from struct import pack

    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)

    def ids(texts, by=tokenizer):
        return [pack(f"<{len(e.ids)}I", *e.ids) for e in by.encode_batch_fast(texts, add_special_tokens=False)]

    if not by_word:
        return lambda texts: ids(texts.fill_null("").to_pylist())

    light, folds_case = light_tokenizer(tokenizer)
    known, older = {}, {}

    def plain(word):
        return word.isalpha() and (word.isascii() or max(word) <= "\xff")

    def learn(words):
        latin, others = [], []
        for word in words.difference(known):
            if word in older:
                known[word] = older[word]
            else:
                (latin if plain(word) else others).append(word)
        known.update(zip(latin, ids(latin, light)))
        known.update(zip(others, ids(others)))

    def parted(word):
        """The word without the signs at its end, and these."""
        stem = word.rstrip(MARKS)
        if not plain(stem):
            return word, ""
        return stem.lower() if folds_case else stem, word[len(stem):]

    def encode(texts):
        nonlocal known, older
        if len(known) > CACHED_WORDS:
            known, older = {}, known
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = words.flatten().dictionary_encode()
        parts = [parted(word) for word in coded.dictionary.to_numpy(zero_copy_only=False).tolist()]
        learn({part for pair in parts for part in pair})
        data = pa.array([known[stem] + known[end] if end else known[stem] for stem, end in parts], pa.large_binary()).take(coded.indices)
        sizes = np.concatenate(([0], np.cumsum(pc.binary_length(data).to_numpy())))
        ends = sizes[np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy())))].tolist()
        joined = memoryview(data.buffers()[2] or b"")
        return [bytes(joined[start:end]) for start, end in zip(ends, ends[1:])]

    return encode


def write_token_files(docs: DataFrame, root: str, tokenizer: str, end_id: int = 1, by_word: bool = False) -> DataFrame:
    """Write the ids of all texts under ``root`` in ascending ``doc_id`` order; return the manifest.

    ``tokenizer`` is the path of a tokenizer's JSON file.  Every document ends with
    ``end_id``; NULL and empty texts have only that.  NULL ids come first, and repeated ids
    keep all their rows.  The manifest has one row ``(part, path, documents, tokens)``
    per file; files of failed task attempts are not in it.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        # Every Python worker has its own copy of this list and keeps its encoder there from task to task.
        shared = spark.sparkContext.broadcast([file.read()])
    root = qualified(spark, root)

    def write(batches):
        import struct

        import numpy as np
        import pyarrow as pa
        import zstandard
        from pyspark import TaskContext
        from xxhash import xxh64_intdigest

        kept = shared.value
        if len(kept) == 1:
            kept.append(word_encoder(kept[0], by_word))
        encode, end = kept[1], struct.pack("<I", end_id)
        compressor, task = zstandard.ZstdCompressor(level=3), TaskContext.get()
        store, folder = open_store(root)
        store.create_dir(folder, recursive=True)
        name = f"tokens-{task.partitionId():05d}-{task.taskAttemptId()}.zst"
        table, doc_ids, tokens = [], [], 0
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                texts = batch.column(1)
                doc_ids += batch.column(0).to_pylist()
                for at in range(0, batch.num_rows, 1000):
                    for data in encode(texts.slice(at, 1000)):
                        data += end
                        frame = compressor.compress(data)
                        out.write(frame)
                        table.append((len(frame), len(data), xxh64_intdigest(data) & 0xFFFFFFFF))
                        tokens += len(data) // 4
            missing = np.array([i is None for i in doc_ids], np.uint8)
            index = np.array([i or 0 for i in doc_ids], "<i8").tobytes() + missing.tobytes()
            out.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
            table.append((len(index) + 8, 0, xxh64_intdigest(b"") & 0xFFFFFFFF))
            seek = np.array(table, "<u4").tobytes() + struct.pack("<IBI", len(table), CHECKSUMS, FOOTER_MAGIC)
            out.write(struct.pack("<II", SEEK_MAGIC, len(seek)) + seek)
        yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "path": f"{root}/{name}",
                                           "documents": len(doc_ids), "tokens": tokens}],
                                         pa.schema([("part", pa.int32()), ("path", pa.string()),
                                                    ("documents", pa.int64()), ("tokens", pa.int64())]))

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_frames(store, path: str, wanted: set | None = None):
    """``(doc_id, place in the file, bytes of ids)`` for all or only the ``wanted`` documents of one file."""
    import struct

    import numpy as np
    import zstandard
    from xxhash import xxh64_intdigest

    decompressor = zstandard.ZstdDecompressor()
    with store.open_input_file(path) as file:
        size = file.size()
        frames, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != FOOTER_MAGIC or flags != CHECKSUMS:
            raise ValueError(f"{path} does not end with a seek table")
        table = np.frombuffer(file.read_at(12 * frames, size - 9 - 12 * frames), "<u4").reshape(-1, 3).astype(np.int64)
        starts = np.concatenate(([0], np.cumsum(table[:, 0])))
        places = np.concatenate(([0], np.cumsum(table[:, 1]))) // 4
        n = frames - 1
        index = file.read_at(9 * n, int(starts[n]) + 8)
        doc_ids, missing = np.frombuffer(index, "<i8", n), np.frombuffer(index, np.uint8, n, 8 * n)
        for k in range(n):
            doc_id = None if missing[k] else int(doc_ids[k])
            if wanted is not None and doc_id not in wanted:
                continue
            data = decompressor.decompress(file.read_at(int(table[k, 0]), int(starts[k])))
            if len(data) != table[k, 1] or xxh64_intdigest(data) & 0xFFFFFFFF != table[k, 2]:
                raise ValueError(f"document {doc_id} in {path} is damaged")
            yield doc_id, int(places[k]), data


def read_token_files(manifest: DataFrame, wanted: list[int] | None = None, summary: bool = False) -> DataFrame:
    """``(doc_id, start, ids)`` of all or only the ``wanted`` documents; ``start`` counts the ids before a document.

    With ``summary``, ``n_tokens`` and ``ids_crc32`` (of the bytes of the ids) stand in for ``ids``.
    """
    wanted = None if wanted is None else set(wanted)
    # One row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))

    def read(batches):
        from zlib import crc32

        import numpy as np
        import pyarrow as pa

        def batch_of(rows):
            doc_ids, starts, data = zip(*rows)
            columns = [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64())]
            if summary:
                columns += [pa.array([len(d) // 4 for d in data], pa.int64()), pa.array(map(crc32, data), pa.int64())]
            else:
                columns.append(pa.array([np.frombuffer(d, "<u4").astype(np.int64) for d in data], pa.list_(pa.int64())))
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, where = open_store(path)
                rows, held = [], 0
                for doc_id, place, data in read_frames(store, where, wanted):
                    rows.append((doc_id, first + place, data))
                    held += len(data) + 100
                    if held > 4_000_000:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    schema = "doc_id long, start long, " + ("n_tokens long, ids_crc32 long" if summary else "ids array<long>")
    names = [part.split()[0] for part in schema.split(", ")]
    return files.repartition(max(1, manifest.count())).mapInArrow(read, schema)


def token_folder(base: str) -> str:
    """A new folder for one run's token files."""
    return f"{base.rstrip('/')}/tokens-{uuid.uuid4().hex[:12]}"
