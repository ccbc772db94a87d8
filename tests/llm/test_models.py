import random
from collections import Counter
from math import isclose, log10

import numpy as np

from indimart.llm import language, scoring, top_k, toxicity, url_filter
from indimart.llm.text import word_ids


def sample(rng, stems, n):
    return " ".join(rng.choice(stems) + rng.choice(stems) for _ in range(n))


def test_language_of_held_out_texts(spark):
    # Two invented languages.
    rng, stems = random.Random(2), {"aa": ["ba", "lo", "mi", "ru"], "bb": ["sch", "enk", "ort", "ü"]}
    rows = [(sample(rng, stems[x], rng.randrange(3, 40)), x) for x in ("aa", "bb") for _ in range(60)]
    train = spark.createDataFrame([*rows[:50], *rows[60:110], (None, "aa"), ("12", None)], "text string, lang string")
    model = language.train(train)
    odd = [(None, "und"), ("", "und"), ("12 _ !", "und"), ("½ ①② ²", "und"), ("LOMI " * 20000, "aa"), ("schenkortsch", "bb")]
    test = spark.createDataFrame([*rows[50:60], *rows[110:], *odd], "text string, lang string")
    found = test.select("lang", language.identify(model)("text").alias("found")).collect()
    assert [r.found.language for r in found] == [r.lang for r in found]
    assert all(0 <= r.found.score <= 1 for r in found)
    nothing = language.identify(language.train(train.limit(0)))
    assert {r[0].language for r in test.select(nothing("text")).collect()} == {"und"}


def test_rare_language_keeps_its_texts_and_words(spark):
    # Two invented languages, one with a hundred times the texts of the other.
    rng, stems = random.Random(3), ["ba", "lo", "mi", "ru", "ta", "ke"]
    rows = [(sample(rng, stems, 20), "aa") for _ in range(1000)] + [("schenk ortsch", "bb")] * 10
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), max_docs=10, max_words=5, max_parts=50)
    assert model.languages == ["aa", "bb"] and (model.words.rows(["schenk", "ortsch", "other"]) >= 0).tolist() == [True, True, False]
    test = spark.createDataFrame([("ortsch",), ("balo",)], "text string")
    assert [r[0].language for r in test.select(language.identify(model)("text")).collect()] == ["bb", "aa"]


def test_word_ids_follow_the_words():
    texts = [b"", b" \t", b"Ab aB\x0bba\n", "É é a\0 a".encode(), b"x" * 300_000 + b" y " * 9, b"ab"]
    ids, sizes = word_ids(texts, words=3)
    words = [w for text in texts for w in text.lower().split()]
    assert sizes.tolist() == [len(text.split()) for text in texts] and (ids < 0).all()
    assert len(set(zip(words, ids.tolist(), strict=True))) == len(set(words)) == len(set(ids.tolist()))


def test_words_are_scored_by_the_longest_known_runs():
    rng, letters = np.random.default_rng(1), "abcd"
    parts = sorted({"".join(rng.choice(list(letters + "<>"), rng.integers(1, 5))) for _ in range(60)} - {"a"})
    logs = {x: rng.normal(size=2).astype(np.float32) for x in [*parts, "abba", "dd"]}
    table = lambda items: language.Frequencies(items, np.array([logs[x] for x in items]).reshape(-1, 2))
    model = language.LanguageModel(["aa", "bb"], 4, table(["abba", "dd"]), table(parts))
    words = ["abba", "dd", "x", "a", *("".join(rng.choice(list(letters), rng.integers(1, 9))) for _ in range(200))]
    for word, found in zip(words, model.word_scores(words), strict=True):
        marked = f"<{word}>"
        by_length = [[logs[marked[i : i + n]] for i in range(len(marked) - n + 1) if marked[i : i + n] in parts] for n in (4, 3, 2, 1)]
        expected = logs[word] if word in ("abba", "dd") else next((np.mean(x, axis=0) for x in by_length if x), np.zeros(2))
        assert np.allclose(found, expected, atol=1e-5), word


def test_toxicity_of_held_out_texts(spark):
    # Invented words; "zug" marks a made-up insult in several forms.
    rng, stems = random.Random(4), ["ba", "lo", "mi", "ru", "ten", "ka"]
    rows = []
    for i in range(400):
        words = sample(rng, stems, rng.randrange(20, 200)).split(" ")
        if toxic := i % 4 == 0:
            words[rng.randrange(len(words))] = "zug" + rng.choice(stems)
        rows.append((i, " ".join(words), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = frame.filter("doc_id < 300").select("doc_id", "toxic")
    odd = spark.createDataFrame([(None, 1), (7000, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.train(frame.select("doc_id", "text"), labels.union(odd))
    scored = frame.filter("doc_id >= 300").select("toxic", toxicity.toxicity(model)("text").alias("score"))
    right = [(r.score >= 0.3) == r.toxic for r in scored.collect()]
    assert sum(right) >= 97
    blank = spark.createDataFrame([(None,), ("",), ("x" * 300_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in blank.select(toxicity.toxicity(model)("text")).collect())
    untrained = toxicity.train(frame.select("doc_id", "text"), labels.limit(0))
    assert {r[0] for r in blank.select(toxicity.toxicity(untrained)("text")).collect()} == {0.5}


def test_scores_of_texts(spark):
    # Words follow one another by a made-up rule, which the model can learn.
    rng = random.Random(6)
    texts = [None, "", "new Words only", "w1 w2\tW3 \n w4"]
    for _ in range(300):
        at = rng.randrange(40)
        texts.append(" ".join(f"w{(at + i) % 40}" for i in range(rng.randrange(5, 60))) + f" once{rng.random()}")
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, rare int")
    train = texts[20:]
    counts = Counter(w for t in train for w in [*(t or "").lower().split(), None])
    total, size = sum(counts.values()), len(counts)
    for table_size in (1000, 10, 0):
        model, words = scoring.train(docs.filter("doc_id >= 20"), table_size=table_size, rate=0.5)
        assert (model.n_tokens, model.n_words) == (total, size)
        found = scoring.score(docs, model, words).collect()
        assert len(found) == len(texts)
        for r in found:
            own = [*(texts[r.doc_id] or "").lower().split(), None]
            base = sum(log10((counts[w] + 1) / (total + size + 1)) for w in own)
            assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own))
            assert isclose(r.base_score, base, rel_tol=1e-9) and r.score <= 0
        if table_size == 1000:
            held = [r for r in found if 4 <= r.doc_id < 20]
            assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)
    empty, words = scoring.train(docs.limit(0))
    assert scoring.score(docs, empty, words).count() == len(texts)


def test_scores_hardly_depend_on_the_table_size(spark):
    # Made-up words: some frequent, many seen once or twice, and gibberish that training never sees.
    rng = random.Random(8)
    rare = [f"r{i}" for i in range(4000)] + [f"s{i}" for i in range(1000)] * 2
    rng.shuffle(rare)
    texts = [" ".join([*rng.choices([f"w{i}" for i in range(50)], k=40), *rare[i : i + 10]]) for i in range(0, 6000, 10)]
    train = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = [texts[0], " ".join(rare[:50]), " ".join(f"zz{i}" for i in range(50))]
    docs = spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string")
    found = []
    for table_size in (100_000, 100):
        rows = scoring.score(docs, *scoring.train(train, table_size=table_size)).collect()
        found.append([r.score / r.n_tokens for r in sorted(rows, key=lambda r: r.doc_id)])
        assert found[-1][0] > found[-1][1] > found[-1][2]
    assert np.allclose(*found, atol=0.15), found


def test_class_and_word_chances_sum_to_one():
    model = scoring.LanguageModel(np.arange(-9, -1), np.array([9, 8, 7, 6, 5, 4, 3, 2]), 50, 12, 6, 2)
    inside = np.bincount(model.classes, 10**model.inside, scoring.CLASSES)
    assert np.allclose(inside[inside > 0], 1)


def test_chances_of_all_words_sum_to_one_in_any_context():
    rng = np.random.default_rng(5)
    words, counts = np.sort(rng.choice(10**6, 3000, replace=False)) - 2 * 10**6, rng.integers(2, 400, 3000)
    model = scoring.LanguageModel(words, counts, int(counts.sum()) + 90, 3050, 90, 50)
    model.weights += rng.normal(size=model.weights.shape)
    model.inner_weights += rng.normal(size=model.inner_weights.shape)
    tokens = np.append(np.arange(3000), np.arange(-256, 0))  # and one word of each group of rare ones
    for _ in range(3):
        before = np.repeat(rng.integers(0, 2**63, (3, 1)).astype(np.uint64), len(tokens), axis=1)
        assert isclose((10 ** model.token_scores(tokens, before)).sum(), 1, rel_tol=1e-4)


def test_words_of_one_class_are_told_apart_by_the_words_before(spark):
    # 620 made-up words of the same frequency, about 20 a class, each followed by the same next one.
    texts = [" ".join(f"w{(31 * i + j) % 620}" for j in range(62)) for i in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = scoring.score(docs, *scoring.train(docs, rate=0.5)).collect()
    by_frequency_in_class = -log10(20) * 62
    assert all(r.score > by_frequency_in_class for r in found)


def test_nearest_matches_brute_force(spark):
    rng = random.Random(9)
    rows = [(i, [rng.choice([-1.0, -0.5, 0.013, 0.5, 1.0]) for _ in range(6)], "clash") for i in range(150)]
    rows += [(150 + i, [rng.gauss(0, 1) * 10**i for _ in range(6)], "clash") for i in range(9)]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows += [(200 + i, x, "clash") for i, x in enumerate(odd)] + [(None, [1.0] * 6, "clash"), rows[3]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    usable = {i: [int(np.floor(64 * x)) for x in v] for i, v, _ in rows if i is not None and i < 200}
    expected = []
    for q in [i for i in usable if i % 7 == 0]:
        scores = [(-sum(a * b for a, b in zip(usable[q], v, strict=True)), i) for i, v in usable.items() if i != q]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:12], 1)]
    found = top_k.nearest(frame, "vec_id % 7 = 0", k=12, query_block=5, candidate_block=40)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_k.nearest(frame.limit(0), "vec_id % 7 = 0").count() == 0


def test_repeated_ids_give_the_same_vector_in_any_order(spark):
    rows = [(0, [1.0, 1.0]), *((1, [float(i), 2.0]) for i in (3, 1, 2))]
    for order in (rows, rows[::-1]):
        frame = spark.createDataFrame(order, "vec_id long, embedding array<double>").coalesce(1)
        assert [tuple(r) for r in top_k.nearest(frame, "vec_id = 0").collect()] == [(0, 1, 1, 3 * 64 * 64)]


RULES = [("com", "/", "allow"), ("bad.com", "/x/", "block"), ("evil.org", "/", "block")]


def test_urls_are_judged_by_rules_then_links(spark):
    # Made-up hosts: one links to a blocked host only, one is linked from an allowed host.
    link = '<a href="https://{}/">x</a>'
    rows = [
        (1, "http://A.bad.COM/x/1?q", ""), (2, "http://bad.com/y", link.format("good.net")),
        (3, "http://notbad.com", ""), (4, "https://evil.org/?a://b", ""), (5, "http://farm.net/p#://", link.format("EVIL.org")),
        (6, "http://good.net/", link.format("evil.org") + "<a href='/own'>"), (7, None, None), (8, "no scheme", "<"),
        (8, "no scheme", "<"), (None, "http://com/", ""),
    ]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, host string")
    found = [(r.page_id or 0, r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, RULES, threshold=0.2).collect()]
    assert sorted(found, key=repr) == sorted([
        (1, "a.bad.com", "/x/1", "bad.com/x/", "block"), (2, "bad.com", "/y", "com/", "allow"),
        (3, "notbad.com", "", None, "allow"), (4, "evil.org", "/", "evil.org/", "block"),
        (5, "farm.net", "/p", None, "block"), (6, "good.net", "/", None, "allow"),
        (7, "", "", None, "allow"), (8, "", "", None, "allow"), (8, "", "", None, "allow"), (0, "com", "/", "com/", "allow"),
    ], key=repr)
    assert url_filter.judge(pages.limit(0), RULES).count() == 0


def test_all_linkers_to_a_blocked_host_are_blocked(spark):
    # Made-up hosts: a hundred link to the blocked one only, one mostly to others.
    link = '<a href="https://{}/">x</a>'
    rows = [(i, f"http://farm{i}.net/", link.format("evil.org")) for i in range(100)]
    rows += [(100, "http://evil.org/", ""), (101, "http://list.net/", "".join(link.format(f"h{i}.net") for i in range(9)) + link.format("evil.org"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = url_filter.judge(pages, RULES).collect()
    assert {r.page_id for r in found if r.verdict == "allow"} == {101}
    assert all(0 <= r.distrust <= 1 for r in found)
