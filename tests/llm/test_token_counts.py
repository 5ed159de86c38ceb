import json
import random

import pytest
from tokenizers import Tokenizer

from boletim.llm import token_counts

from .conftest import ODD_TEXTS, prose

LETTERS = "ab c  \n\t'slle12é ñ  \x1c\x85　.,!?aaaaaabbb<|endoftext|>"


@pytest.fixture(scope="module")
def merges():
    return token_counts.read_merges(token_counts.vocabulary_file())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(token_counts.vocabulary_file())


def test_counts_equal_the_library(merges, library, monkeypatch):
    draw = random.Random(5)
    texts = ["".join(draw.choices(LETTERS, k=draw.randint(0, 60))) for _ in range(4000)]
    texts += [prose(i, 60) for i in range(50)] + [t or "" for t in ODD_TEXTS]
    texts += ["<|endoftext|>", "a <|endoftext|><|endoftext|>  b", "<|endoftext|", "x  " * 500 + "<|endoftext|>" + " y" * 500]
    expected = [len(found.ids) for found in library.encode_batch(texts, add_special_tokens=False)]
    assert token_counts.Counter(merges).count(texts) == expected
    monkeypatch.setattr(token_counts, "BLOCK_CHARS", 7)
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 50)
    assert token_counts.Counter(merges).count(texts) == expected


def test_long_words_take_few_rounds(merges, library):
    draw = random.Random(6)
    words = ["-" * 200_000, "a" * 200_001, "".join(draw.choices("ACGT", k=50_000)), "é" * 30_000]
    assert token_counts.Counter(merges).count(words) == [len(library.encode(word, add_special_tokens=False).ids) for word in words]


def test_blocks_join_to_the_text():
    for text in ["", " a  b c ", "word " * 50, " " * 40, "x" * 40, "a\n b \n c d e f"]:
        for limit in (1, 3, 10):
            assert "".join(token_counts.blocks(text, limit)) == text


def test_counts_over_a_table(odd_documents, no_documents, merges, library):
    rows = token_counts.count_tokens(odd_documents, merges, "output").where("doc_id is not null").collect()
    assert len(rows) == 2 * len(ODD_TEXTS)
    for row in rows:
        text = ODD_TEXTS[row["doc_id"]] or ""
        assert row["output"]["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert row["output"]["n_bytes"] == len(text.encode())
    assert token_counts.count_tokens(no_documents, merges).count() == 0


def test_other_vocabularies_are_refused(tmp_path):
    with open(token_counts.vocabulary_file(name="word_bpe_49k.json"), encoding="utf-8") as file:
        settings = json.load(file)
    (tmp_path / "other.json").write_text(json.dumps(settings), encoding="utf-8")
    with pytest.raises(ValueError):
        token_counts.read_merges(str(tmp_path / "other.json"))
