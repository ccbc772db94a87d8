import random

import numpy as np
import xxhash

from indimart.llm.components import connected_components
from indimart.llm.simhash import drop_near_duplicates, link_shards, near_duplicates


def fingerprint(text, size=3):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in lowered.replace("\t", " ").replace("\n", " ").split(" ") if w]
    runs = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or [" ".join(words)]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def groups(nodes, linked):
    """Smallest reachable node for each node, by comparing all pairs."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_matches_brute_force(spark):
    # The texts are made up for the test.
    rng = random.Random(5)
    base = [" ".join(f"w{rng.randrange(900)}" for _ in range(300)) for _ in range(4)]
    texts = []
    for text in base:
        for changes in (0, 0, 1, 1, 2, 3, 5):
            words = text.split(" ")
            for _ in range(changes):
                words[rng.randrange(300)] = "other"
            texts.append(" ".join(words))
    texts += [None, "", " \t\n", "one", "ONE", "one two", "é à ü", "É à ü", "a b c " * 5000]
    rows = [(100 - i, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    expected = {i: fingerprint(t) for i, t, _ in rows}
    least = groups(list(expected), lambda a, b: (expected[a] ^ expected[b]).bit_count() <= 2)
    found = near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == expected
    assert {r.doc_id: r.component_id for r in found} == least
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))


def test_null_ids_and_repeated_rows(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (None, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.component_id or -1) for r in near_duplicates(docs).collect())
    assert found == [-1, 3, 3, 3, 3]
    assert sorted((r.doc_id or -1) for r in drop_near_duplicates(docs).collect()) == [-1, 3]
    assert near_duplicates(docs.limit(0)).count() == 0
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_bk_trees_find_every_near_pair_of_a_shard():
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 2**63, dtype=np.uint64)
    flips = rng.integers(0, 24, (1500, 4)).astype(np.uint64)
    points = np.unique(centre ^ np.bitwise_xor.reduce(np.uint64(1) << flips, axis=1))
    rng.shuffle(points)
    shard = np.repeat([0, 1, 2], [len(points) // 2, 1, len(points) - len(points) // 2 - 1])
    least = link_shards(points, shard, 2, chunk=100)
    near = np.bitwise_count(points[:, None] ^ points[None]) <= 2
    near &= shard[:, None] == shard[None]
    labels = np.arange(len(points))
    while True:
        lower = np.where(near, labels, len(points)).min(axis=1)
        if (lower == labels).all():
            break
        labels = lower
    assert (least == labels).all()


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201)]
    frame = spark.createDataFrame(edges + edges[:9], "a long, b long")
    found = {r.node: r.component for r in connected_components(frame).collect()}
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}
    assert found == expected
    assert connected_components(frame.limit(0)).count() == 0
