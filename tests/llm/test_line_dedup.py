from collections import Counter

from indimart.llm.line_dedup import LineRuns, drop_shared_lines


def key(line):
    stripped = line.strip(" \t\n\x0b\x0c\r")
    return "".join(c.lower() if c.isascii() else c for c in stripped)


def brute_force(texts, min_docs):
    counts = Counter(k for text in texts for k in {key(x) for x in (text or "").split("\n")} if k)
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if counts[key(x)] < min_docs]
        out.append((text and "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_matches_brute_force(spark):
    # The texts are made up for the test.
    texts = [f"own {i}\n  Shared LINE \t\nÉcole\n" + "pair\n" * (i % 2) for i in range(6)]
    texts += [None, "", "\n\n", "shared line", "école\nécole\n\x0b", " shared line", "own 1"]
    texts += ["long\n" * 3000 + "pair", "shared line"]
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)] + [(None, "pair\nx", "clash", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string, places int")
    for min_docs, batches in ((2, 4), (4, 1), (5, 7)):
        kept = drop_shared_lines(docs, min_docs=min_docs, batches=batches)
        assert sorted(kept.columns) == sorted(docs.columns)
        got = [(r.text, r.lines.total, r.lines.dropped) for r in kept.collect()]
        assert sorted(got, key=repr) == brute_force([r[1] for r in rows], min_docs)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_shared_lines(docs).count() == 0


def test_runs_merge_into_higher_levels(spark):
    runs = LineRuns(frequent_from=3, runs_per_level=2)
    for i in range(5):
        runs.add(spark.createDataFrame([(b"a", 1), (bytes([i]), 1)], "line binary, n_docs long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [bytes(r.line) for r in runs.frequent().collect()] == [b"a"]
    assert runs.totals().count() == 6
