import random
import re

from boletim.llm import benchmark_index

from .conftest import prose

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    words = words_of(text)
    hit, found = set(), set()
    for name, item in items:
        own = words_of(item)
        size = min(13, len(own))
        for start in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[start : start + size]:
                    hit.update(range(at, at + size))
                    found.add(str(name))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_passages_match_brute_force(spark, monkeypatch):
    items = [(i, prose(i, 30)) for i in range(12)] + [(12, "Short Item, ra!"), (13, None), (14, ""), (0, prose(3, 16)), (15, prose(2, 30))]
    draw = random.Random(6)
    texts = []
    for i in range(60):
        words = prose(100 + i, draw.choice([5, 60, 400])).split()
        for _ in range(draw.randint(0, 3)):
            source = (draw.choice(items)[1] or "").upper().split(" ")
            start = draw.randrange(len(source))
            at = draw.randrange(len(words))
            words[at:at] = source[start : start + draw.randint(3, 30)]
        texts.append(", ".join(words))
    texts += [None, "", "short item ra short item ra", "ra " * 300, texts[0]]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, output string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for slice_words in (1_000_000, 100):
        monkeypatch.setattr(benchmark_index, "SLICE_WORDS", slice_words)
        found = benchmark_index.find_passages(documents, benchmark, "output")
        assert found.columns == documents.columns
        for row in found.collect():
            got = row["output"]
            assert (got["n_words"], got["n_hit"], got["items"], got["contaminated"]) == brute_force(row["text"], items)
            covered = sum(len(words_of(row["text"][s["start"] : s["end"]])) for s in got["spans"])
            assert covered == got["n_hit"]


def test_empty_tables(odd_documents, no_documents, spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_index.find_passages(odd_documents, nothing).where("benchmark.contaminated").count() == 0
    assert benchmark_index.find_passages(no_documents, nothing).count() == 0


def test_text_without_its_spans(spark):
    rows = [("abcdéfgh", [(0, 2), (4, 5)]), ("abc", [(0, 3)]), ("abc", [(2, 3)]), ("abc", []), ("", []), (None, [])]
    table = spark.createDataFrame(rows, "text string, spans array<struct<start: int, end: int>>")
    got = [r[0] for r in table.select(benchmark_index.without_spans("text", "spans")).collect()]
    assert got == ["cdfgh", "", "ab", "abc", "", None]
