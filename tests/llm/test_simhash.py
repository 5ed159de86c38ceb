import random

import numpy as np
import xxhash

from boletim.llm import components, simhash

from .conftest import ODD_TEXTS, prose


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(prints):
    """Smallest id that each id reaches over links of at most four bits."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_ROWS", 16)
    draw = random.Random(9)
    texts = [t for t in ODD_TEXTS]
    for i in range(60):
        words = prose(i, 300).split()
        texts.append(" ".join(words))
        for _ in range(i % 4):
            words[draw.randrange(300)] = "changed"
            texts.append(" ".join(words))
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, leaf string")
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    wanted = groups_of(prints)
    found = simhash.near_duplicates(documents)
    rows = found.collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {i: (f"{prints[i]:016x}", wanted[i]) for i in prints}
    assert len(set(wanted.values())) < len(texts) - 20
    kept = simhash.keep_one_of_each(documents, found)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(wanted.values()))


def test_tree_search_finds_every_pair():
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    own = np.unique(np.concatenate([c ^ (np.uint64(1) << draw.integers(0, 64, 30).astype(np.uint64)) for c in centres]))
    tree = simhash.plant(own[:200], 5)
    homes, seen = {}, {}
    for leaf, rows, home in simhash.route(tree, own, 4):
        for row, at_home in zip(rows.tolist(), home.tolist(), strict=True):
            seen.setdefault(row, set()).add(leaf)
            if at_home:
                assert homes.setdefault(row, leaf) == leaf
    assert len(homes) == len(own) and len(set(homes.values())) > 8
    close = np.argwhere(np.bitwise_count(own[:, None] ^ own) <= 4)
    assert all(homes[b] in seen[a] or homes[a] in seen[b] for a, b in close.tolist())


def test_leaves_keep_their_size():
    draw = np.random.default_rng(4)
    for count in (2_000, 64_000):
        own = np.unique(draw.integers(0, 1 << 63, count, dtype=np.uint64))
        tree = simhash.plant(draw.permutation(own)[: count // 20], 16)
        sizes = [int(home.sum()) for _, _, home in simhash.route(tree, own, 0)]
        assert sum(sizes) == len(own) and max(sizes) < 1_000


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(60, 90)] + [(7, 7), (5, 4)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 60 for i in [*range(61, 90), 100]}


def test_repeated_and_missing_ids(odd_documents, no_documents):
    found = simhash.near_duplicates(odd_documents)
    assert found.count() == odd_documents.count()
    kept = simhash.keep_one_of_each(odd_documents, found)
    assert kept.columns == odd_documents.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 0 in ids and 1 not in ids
    assert simhash.near_duplicates(no_documents).count() == 0
