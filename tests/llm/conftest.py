"""Small documents that the tests make up, odd ones included."""

import random

import pytest

SYLLABLES = ["the", "ra", "mon", "ti", "sel", "or", "and", "ve", "ing", "ku", "pa", "lo"]


def prose(seed, words):
    draw = random.Random(seed)
    made = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]
    return " ".join(made)


ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "é　ß\x85 \x1c  two  spaces \n\n",
    "1234 5678",
    "x" * 5000,
    "a b c " * 700,
    "\\<turn user>\n</turn>",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Every odd text twice under one id, NULL in all other columns, and a column name that clashes."""
    rows = [(i, text, None, "kept") for i, text in enumerate(ODD_TEXTS)] * 2 + [(None, prose(1, 80), None, "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, output string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
