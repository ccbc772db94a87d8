import hashlib
import random
import re
from collections import defaultdict

from indimart.llm.prefix_trie import ENDS_PER_ROW, prefix_trie, turn_sequences


def expected_nodes(turns):
    """Every node from a plain walk over all prefixes."""
    talks = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, said in talks.items():
        path = tuple(x[2:] for x in sorted(said))
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
            if d:
                children[path[: d - 1]].add(path[:d])
    below, rows = {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves = sum(below[x][0] for x in children[node]) or 1
        saved = sum(below[x][1] for x in children[node]) + (len(members[node]) - 1) * words
        below[node] = leaves, saved
        above = min(members[node[:-1]]) if node else None
        ids = ",".join(map(str, sorted(ends[node])))
        digest = hashlib.sha256(ids.encode()).hexdigest()
        rows.append((min(members[node]), len(node), above, len(members[node]), len(children[node]), leaves, saved, digest))
    return sorted(rows, key=repr)


def test_nodes_match_a_plain_walk(spark):
    # Made-up chats over few texts, so that many share their first turns; some rows are odd.
    rng, texts = random.Random(5), ["hi", "a b\tc", "", None, " x y", "long " * 5000]
    turns = [
        (conv, turn, rng.choice(["user", "user", None]), rng.choice(texts[:3]) if turn < 2 else rng.choice(texts))
        for conv in range(300)
        for turn in range(rng.randrange(1, 6))
    ]
    turns += [(7, None, "system", "first"), (7, 0, "user", "same turn"), (8, 0, "user", "hi"), (8, 0, "user", "hi"), (None, 0, "user", "x")]
    turns += [(1000 + i, t, "user", "copy") for i in range(200) for t in range(3)] + [(-5, 0, "user", "hi")]
    frame = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, path string")
    for shards in (1, 7, 40):
        found = prefix_trie(turn_sequences(frame), shards)
        assert sorted(map(tuple, found.collect()), key=repr) == expected_nodes(turns)


def test_members_listed_over_many_rows_and_shards(spark):
    turns = spark.range(3 * ENDS_PER_ROW).selectExpr("id AS conv_id", "0L AS turn", "'user' AS role", "'hi' AS text")
    found = prefix_trie(turn_sequences(turns), 5).orderBy("depth").collect()
    digest = hashlib.sha256(",".join(map(str, range(3 * ENDS_PER_ROW))).encode()).hexdigest()
    assert [(r.depth, r.n_convs, r.n_leaves) for r in found] == [(0, 3 * ENDS_PER_ROW, 1), (1, 3 * ENDS_PER_ROW, 1)]
    assert found[1].ends_sha256 == digest and found[0].ends_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_turns_or_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turn_sequences(turns)).count() == 0
    silent = spark.sql("SELECT 4L AS conv_id, CAST(array() AS array<struct<key: string, words: long>>) AS steps")
    assert [tuple(r)[:7] for r in prefix_trie(silent).collect()] == [(4, 0, None, 1, 0, 1, 0)]
