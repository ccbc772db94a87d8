import re

from indimart.llm.decontamination import contamination, drop_contaminated

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
DOCS = "doc_id long, text string, span string, `left` int"


def words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return WORD.findall(lowered)


def brute_force(docs, items, span=10):
    """Compare every window of every item with every place of every document."""
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            theirs = words(item)
            size = min(span, len(theirs))
            windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else ()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item_id)
        out.append((doc_id, len(own), len(hit), sorted(x for x in found if x is not None)))
    return sorted(out, key=repr)


def alphabet(start, n, step=1):
    return " ".join(f"w{(start + i * step) % 97}" for i in range(n))


def test_matches_brute_force(spark):
    # The texts are made up for the test.
    items = [
        (1, alphabet(0, 30)),
        (2, alphabet(15, 25)),
        (3, alphabet(3, 10, 7)),
        (4, "Only three Words"),
        (5, ""),
        (6, None),
        (7, "É tudo IGUAL"),
        (8, "the the the the the the the the the the the the"),
        (None, alphabet(50, 12)),
    ]
    docs = [
        (1, f"x y {alphabet(2, 10)}, z"),
        (2, f"x {alphabet(2, 9)} z"),
        (3, f"{alphabet(5, 14)} gap {alphabet(20, 12)} {alphabet(20, 12)}"),
        (4, "only THREE-words; é tudo igual"),
        (4, "only THREE-words; é tudo igual"),
        (5, None),
        (6, ""),
        (7, "the " * 40),
        (8, f"{alphabet(0, 97)} " * 30),
        (None, alphabet(50, 12)),
        (None, "É TUDO igual"),
        (9, alphabet(3, 10, 7).upper()),
    ]
    frame = spark.createDataFrame([(*d, "clash", 1) for d in docs], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(frame, benchmark).collect()
    got = [(r.doc_id, r.n_words, r.n_hit, sorted(r.item_ids)) for r in found]
    assert sorted(got, key=repr) == brute_force(docs, items)
    for r in found:
        assert r.n_hit == sum(s.end - s.start for s in r.spans)
    clean = drop_contaminated(frame, benchmark)
    assert clean.columns == frame.columns
    assert sorted(r.doc_id for r in clean.collect()) == [2, 5, 6]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert contamination(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in contamination(docs, items.limit(0)).collect()] == [0]
    assert drop_contaminated(docs, items.limit(0)).count() == 1
