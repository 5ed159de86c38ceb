import hashlib
import random
from collections import Counter

import numpy as np

from boletim.llm import repeated_text

from .conftest import prose

SIZE = repeated_text.MATCH


def brute_force(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + SIZE] for t in raw for i in range(len(t) - SIZE + 1))
    for text in raw:
        gone = bytearray(len(text))
        for i in range(len(text) - SIZE + 1):
            if seen[text[i : i + SIZE]] > 1:
                gone[i : i + SIZE] = b"\1" * SIZE
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        yield len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()


def test_remaining_bytes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK", 700)
    monkeypatch.setattr(repeated_text, "INDEX_BYTES", 2000)
    draw = random.Random(12)
    passages = [prose(i, 80)[: draw.choice([199, 200, 201, 350])] for i in range(8)]
    texts = [None, "", "x" * 199, "y" * 200, "z" * 201, "ab" * 400, prose(50, 400), prose(50, 400), "é" * 150]
    for i in range(60):
        own = prose(200 + i, draw.choice([3, 50, 200]))
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(own))
            own = own[:at] + draw.choice(passages) + own[at:]
        texts.append(own)
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    found = {row["doc_id"]: row for row in repeated_text.cut_repeats(documents).collect()}
    assert len(found) == len(texts)
    for i, wanted in enumerate(brute_force(texts)):
        row = found[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], row["kept_sha256"]) == wanted
        assert hashlib.sha256(row["kept"]).hexdigest() == row["kept_sha256"]


def test_strings_that_share_a_name_are_compared(monkeypatch):
    plain = repeated_text.names
    monkeypatch.setattr(repeated_text, "names", lambda data, size: plain(data, size) % np.uint64(7))
    texts = [prose(i % 9, 60)[:260].encode() for i in range(12)] + [b"z" * 230]
    counts = Counter(t[i : i + SIZE] for t in texts for i in range(len(t) - SIZE + 1))
    family, begin = repeated_text.SuffixFamily(), 0
    for text in texts:
        family.add(text, np.arange(len(text) - SIZE + 1))
    for text in texts:
        wanted = [counts[text[i : i + SIZE]] > 1 for i in range(len(text) - SIZE + 1)]
        assert family.repeated[begin : begin + len(wanted)].tolist() == wanted
        begin += len(text)


def test_copies_are_sent_once_by_a_task(spark, monkeypatch):
    received = spark.sparkContext.accumulator(0)
    collect = repeated_text._repeated_spans

    def counted(batches):
        def look():
            for batch in batches:
                received.add(len(batch) - batch.column("bytes").null_count)
                yield batch

        return collect(look())

    monkeypatch.setattr(repeated_text, "_repeated_spans", counted)
    shared = prose(77, 300)
    texts = spark.createDataFrame([(i, shared) for i in range(900)], "row long, text string").repartition(3)
    spans = repeated_text.repeated_spans(texts).groupBy("row").agg({"start": "min", "end": "max"}).collect()
    assert len(spans) == 900 and {tuple(row)[1:] for row in spans} in ({(0, len(shared))}, {(len(shared), 0)})
    runs = sum(len(keys) for keys, *_ in repeated_text.filed(shared.encode()))
    assert runs <= received.value <= 3 * runs


def test_odd_documents(odd_documents, no_documents):
    assert repeated_text.cut_repeats(odd_documents).count() == odd_documents.count()
    assert repeated_text.cut_repeats(no_documents).count() == 0
