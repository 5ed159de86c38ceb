import hashlib
import os
import random

import numpy as np
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boletim.llm import byte_pairs, token_files

from .conftest import ODD_TEXTS, prose

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTERS = "ab c  \n\t'slle12é ñ  \x1c\x85　.,!?aaaaaabbb<|endoftext|>"


def random_texts(count):
    draw = random.Random(5)
    return ["".join(draw.choices(LETTERS, k=draw.randint(0, 40))) for _ in range(count)]


def test_merge_replay_equals_tiktoken():
    ranks = byte_pairs.read_ranks(byte_pairs.rank_file())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks.ids, special_tokens={})
    texts = random_texts(4000) + [t or "" for t in ODD_TEXTS] + [prose(i, 50) for i in range(100)]
    encoder, decoder = byte_pairs.Encoder(ranks), byte_pairs.Decoder(ranks)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids == ",".join(map(str, library.encode_ordinary(text)))
        assert decoder.decode(ids) == text.encode()


def test_long_words_are_merged_in_few_turns():
    ranks = byte_pairs.read_ranks(byte_pairs.rank_file())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks.ids, special_tokens={})
    draw = random.Random(8)
    words = ["-" * 100_000, "a" * 100_001, "".join(draw.choices("ACGT", k=100_000)), "".join(draw.choices("aeinrst", k=20_000)), "ab" * 30_000]
    for word, ids in zip(words, byte_pairs.Encoder(ranks).encode(words), strict=True):
        assert ids == ",".join(map(str, library.encode_ordinary(word)))


def test_round_trip_over_a_table(odd_documents, no_documents):
    ranks = byte_pairs.read_ranks(byte_pairs.rank_file())
    digests = byte_pairs.round_trip(odd_documents, ranks, "output")
    encoded = byte_pairs.encode(odd_documents, ranks, "output")
    for row in digests.where("doc_id is not null").collect():
        assert row["output"]["decoded_sha256"] == hashlib.sha256((ODD_TEXTS[row["doc_id"]] or "").encode()).hexdigest()
    decoded = encoded.withColumn("again", byte_pairs.decode(F.col("output.tokens"), ranks)).collect()
    assert all(row["output"]["n_tokens"] == len(row["output"]["tokens"]) for row in decoded)
    assert all(row["again"] == (row["text"] or "").encode() for row in decoded)
    assert byte_pairs.encode(no_documents, ranks).count() == 0


def test_code_lengths_are_optimal_and_limited():
    draw = np.random.default_rng(2)
    for size, longest in ((1, 4), (2, 4), (3, 4), (40, 6), (40, 18), (300, 9)):
        counts = (draw.pareto(0.7, size) * 10 + 1).astype(np.int64)
        lengths = token_files.code_lengths(counts, longest).astype(int)
        assert lengths.max() <= longest and (0.5**lengths).sum() <= 1
        if longest == 18:
            heap, total = sorted(counts.tolist()), 0
            while len(heap) > 1:
                pair = heap.pop(0) + heap.pop(0)
                total += pair
                heap = sorted([*heap, pair])
            assert (counts * lengths).sum() == total


def test_token_files_read_back(spark, odd_documents, no_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = dict(enumerate(ODD_TEXTS + random_texts(200)))
    more = spark.createDataFrame([(i, t) for i, t in texts.items() if i >= len(ODD_TEXTS)], "doc_id long, text string")
    documents = odd_documents.select("doc_id", "text").unionAll(more)
    folder = token_files.token_file_folder(spark)
    token_files.write_token_files(documents, token_files.library_encoder(path), 50_257, folder)
    found = token_files.read_token_files(spark, folder, "x", "ids array<int>", lambda ids: {"ids": ids}).collect()
    found.sort(key=lambda row: row["start"])
    assert [row["doc_id"] for row in found] == sorted([r[0] for r in documents.collect()], key=lambda i: (i is not None, i))
    start = 0
    for row in found:
        assert row["start"] == start and row["n_tokens"] == len(row["x"]["ids"])
        start += row["n_tokens"]
        if row["doc_id"] is not None:
            assert row["x"]["ids"] == [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
    folder = token_files.token_file_folder(spark)
    token_files.write_token_files(no_documents, token_files.library_encoder(path), 50_257, folder)
    assert token_files.read_token_files(spark, folder, "x", "n long", lambda ids: {"n": len(ids)}).count() == 0


def test_split_parts_have_the_ids_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = token_files.LibraryEncoder(path, known_parts=50).encode
    draw = np.random.default_rng(5)
    pieces = ["a", "Word", "\u00e9t\u00e9", "\u00df", "\u00d7", "'s", "'", "...", "$$$", "7", "\n", "\n\n", "\t", " ", " ", " ", "\u4e16", "\u00a0", "<|endoftext|>"]
    texts = ["".join(draw.choice(pieces, draw.integers(0, 12))) for _ in range(4000)]
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    for start in range(0, len(texts), 100):
        for text, ids in zip(texts[start : start + 100], encode(texts[start : start + 100]), strict=True):
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_later_tasks_know_the_words_of_earlier_ones():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shipped = cloudpickle.dumps(token_files.library_encoder(path))
    first, second = (cloudpickle.loads(shipped)() for _ in range(2))
    ids = first(["Some words"])
    assert second.__self__ is first.__self__ and "words" in second.__self__.words
    assert second(["Some words"])[0].tolist() == ids[0].tolist()
    assert token_files.library_encoder(path)().__self__ is not first.__self__
