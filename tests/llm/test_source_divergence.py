import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from boletim.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergences(rows, least, top):
    """The same audit with dictionaries and Python's whole numbers."""
    count, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [term.translate(LOWER) for term in TERM.findall(text or "")]
        count[lang, source].update(terms)
        documents[lang].update(set(terms))
        groups[lang].add(source)
    found = {}
    for lang, sources in groups.items():
        kept = sorted(term for term, n in documents[lang].items() if n >= least)

        def share(counts, kept=kept):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return [1 + 10**9 * (counts[t] + 5) // total for t in kept]

        whole = share(sum((count[lang, s] for s in sources), Counter()))
        own = {s: share(count[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(p - q) for p, q in zip(own[s], own[o])), o) for o in sources if o != s]
            terms = [(q - p, t) for t, p, q in zip(kept, own[s], whole) if count[lang, s][t] and p > q]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item): (-value, rank) for rank, (value, item) in enumerate(values, 1)}
    return found


def test_audit_matches_whole_number_arithmetic(spark, monkeypatch):
    draw = random.Random(3)
    words = ["Ab", "aB", "é", "É", "naïve", "x", "zz", "东京", "don't", "q1w", "a\x00b", "ßß"] + [f"w{c}" for c in "abcdefghij"]
    langs, sources = ["en", "fr", None, ""], ["web", "news", None, "Z", "é"]
    rows = [(" ".join(draw.choices(words, k=draw.randint(0, 30))), draw.choice(langs), draw.choice(sources)) for _ in range(400)]
    rows += [(None, "en", "silent"), ("", "xx", "alone"), ("1234 !?", "yy", "a"), ("b " * 50_000, "yy", "b")] + rows[:20]
    frame = spark.createDataFrame([(*row, 0) for row in rows], "text string, lang string, source string, n int").repartition(5)
    for shard_rows in (500_000, 7):
        monkeypatch.setattr(source_divergence, "SHARD_ROWS", shard_rows)
        got = source_divergence.divergences(frame, least=20, top=6).collect()
        expected = plain_divergences(rows, 20, 6)
        assert {(r.lang, r.source, r.part, r["item"]): (r.value, r.rank) for r in got} == expected and len(got) == len(expected)


def test_no_documents_and_odd_ones(odd_documents):
    frame = odd_documents.withColumn("source", F.col("doc_id").cast("string"))
    assert source_divergence.divergences(frame.where("false")).count() == 0
    rows = [(r.text, r.lang, r.source) for r in frame.collect()]
    got = source_divergence.divergences(frame, least=1).collect()
    assert {(r.lang, r.source, r.part, r["item"]): (r.value, r.rank) for r in got} == plain_divergences(rows, 1, 50)


def test_shares_are_exact_for_large_counts():
    draw = random.Random(1)
    for _ in range(2000):
        total = draw.randint(0, 8 * 10**13)
        count, terms = draw.randint(0, total), draw.randint(1, 10**8)
        expected = 1 + 10**9 * (count + 5) // (total + 5 * terms)
        assert source_divergence.shares(np.array([count]), np.array([total]), terms)[0] == expected
