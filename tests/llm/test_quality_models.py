"""Quality rules, the byte network and language identification."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np

from boletim.llm import byte_network, language_id, quality_rules

from .conftest import ODD_TEXTS, prose


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = len({i + j for i, w in enumerate(windows) if w in often for j in range(3)})
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        repeated,
        len(words) < 50 or 100 * repeated > 50 * len(words),
    )


def labelled(spark, rows=240):
    """Made-up prose, every third document with symbols behind its words, and labels that tell them apart."""
    texts = [prose(i, 60 + i % 90) for i in range(rows)]
    texts = [t.replace(" ", "%%% ").upper() if i % 3 == 0 else t for i, t in enumerate(texts)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(rows)] + [(None, 1), (5, None)], "doc_id long, quality int")
    return documents, labels


def test_measures_match_brute_force(odd_documents, no_documents):
    judged = quality_rules.judge(odd_documents, None, output="output")
    assert judged.columns == odd_documents.columns
    for row in judged.collect():
        if row["doc_id"] is not None:
            assert tuple(row["output"])[:6] == brute_force(ODD_TEXTS[row["doc_id"]])
            assert row["output"]["kept"] == (not row["output"]["base_failed"])
    assert quality_rules.judge(no_documents, None).count() == 0


def test_classifiers_tell_held_out_rows_apart(spark):
    documents, labels = labelled(spark)
    seen, unseen = documents.where("doc_id < 180"), documents.where("doc_id >= 180")
    model = quality_rules.fit(seen, labels)
    rows = quality_rules.judge(unseen, model).collect()
    assert sum(row["rules"]["kept"] == (row["doc_id"] % 3 > 0) for row in rows) >= 0.95 * len(rows)
    network = byte_network.fit(seen, labels)
    rows = byte_network.score(unseen, network).collect()
    assert sum((row["quality"]["score"] >= 0.5) == (row["doc_id"] % 3 > 0) for row in rows) >= 0.9 * len(rows)


def test_without_labels_there_is_no_model(spark, no_documents, odd_documents):
    labels = spark.createDataFrame([(3, 1)], "doc_id long, quality int")
    assert quality_rules.fit(odd_documents, labels) is None
    assert byte_network.fit(no_documents, labels) is None
    scores = byte_network.score(odd_documents, None, "output").select("output.score").distinct().collect()
    assert [row[0] for row in scores] == [0.5]


def test_a_rare_label_is_learned(spark):
    rows = [(i, prose(i, 60).replace(" ", " # ") if i % 1000 == 7 else prose(i, 60), int(i % 1000 != 7)) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = quality_rules.QualityRules(sample_rows=20)
    assert quality_rules.fit(table.select("doc_id", "text"), table.select("doc_id", "quality"), rules) is not None


def test_chunks_cover_every_window_of_a_text():
    for size in (0, 1, 7, 1023, 1024, 1025, 2043, 2044, 2045, 9000):
        text = bytes(random.Random(size).randrange(1, 256) for _ in range(size))
        chunks = byte_network.chunks_of(text)
        step = byte_network.CHUNK - byte_network.WINDOW + byte_network.STEP
        for number, chunk in enumerate(chunks):
            assert chunk.tobytes().rstrip(b"\0") == text[number * step : number * step + byte_network.CHUNK].rstrip(b"\0")
        assert (len(chunks) - 1) * step + byte_network.CHUNK >= size


def test_languages_are_told_apart(spark, odd_documents, no_documents):
    # Made-up languages: each language has syllables of its own.
    own = {"en": "the and ing", "de": "sch ung der", "fr": "eau que oir", "es": "cion ado los"}
    draw = random.Random(3)
    rows = []
    for i in range(400):
        lang = list(own)[i % 4]
        words = ["".join(draw.choices(own[lang].split() + ["a", "e"], k=3)) for _ in range(30)]
        rows.append((i, " ".join(words), lang))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(documents.where("doc_id < 280"))
    found = language_id.identify(documents.where("doc_id >= 280"), model).collect()
    assert sum(row["language"]["lang"] == row["lang"] for row in found) >= 0.97 * len(found)
    odd = {row["doc_id"]: row["output"] for row in language_id.identify(odd_documents, model, "output").collect()}
    assert [odd[i]["lang"] for i in (0, 1, 2, 4)] == ["und"] * 4
    assert language_id.fit(no_documents) is None


def test_repeated_ids_are_learned_once(spark):
    rows = [(i % 3, prose(i, 9), "en" if i % 2 else "de") for i in range(600)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows_per_language=2)
    assert model.families.names == ["germanic"] and model.languages["germanic"].names == ["de", "en"]


def test_votes_match_plain_loops():
    draw = np.random.default_rng(5)
    names = ["a", "b", "c", "d"]
    machines = language_id.Machines(names, draw.normal(size=(6, 9)).astype(np.float32))
    rows = draw.normal(size=(300, 8)).astype(np.float32)
    best, sure = machines.predict(rows)
    for row, found, confidence in zip(rows, best, sure, strict=True):
        wins, sums, duels = Counter(), Counter(), {}
        for (a, b), weights in zip(combinations(range(4), 2), machines.weights, strict=True):
            margin = float(row @ weights[:-1] + weights[-1])
            wins[a if margin >= 0 else b] += 1
            sums[a] += np.tanh(margin)
            sums[b] -= np.tanh(margin)
            duels[a, b], duels[b, a] = margin, -margin
        assert found == max(range(4), key=lambda i: (wins[i], sums[i]))
        assert np.isclose(confidence, min(1 / (1 + np.exp(-3 * duels[found, i])) for i in range(4) if i != found), atol=1e-4)


def test_network_answers_match_plain_loops(spark):
    draw = np.random.default_rng(6)
    sizes = ((256, 12), (8, 12, 48), (48,), (48,))
    network = byte_network.ByteNetwork(*(draw.normal(0, 0.3, size).astype(np.float32) for size in sizes), 0.2)
    texts = [None, "", "é", prose(1, 40), prose(2, 700)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["quality"]["score"] for row in byte_network.score(documents, network).collect()}
    for at, text in enumerate(texts):
        raw, hidden, begin = (text or "").encode(), [], 0
        while True:  # chunks of 1024 bytes; each begins where the last one's next window would
            chunk = raw[begin : begin + 1024].ljust(1024, b"\0")
            windows = [network.embedding[list(chunk[i : i + 8])] for i in range(0, 1017, 4)]
            answers = [[float((w * network.filters[..., f]).sum()) for f in range(48)] for w in windows]
            hidden.append([max(0, max(column) + offset) for column, offset in zip(zip(*answers), network.offsets)])
            begin += 1020
            if begin + 4 >= len(raw):
                break
        total = float(np.mean(hidden, axis=0) @ network.weights + network.bias)
        assert np.isclose(found[at], 1 / (1 + np.exp(-total)), atol=1e-4)
