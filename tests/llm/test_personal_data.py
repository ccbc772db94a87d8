import random
import re

import numpy as np

from indimart.llm.personal_data import (
    KINDS, Span, _made_up, find_spans, labelled_windows, passes_luhn, patterned, personal_data, possible, reconcile, train, training_windows,
)
from indimart.llm.span_tagger import SpanTagger

#: The patterns as plain expressions; too slow for very long texts.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def test_patterns_match_plain_expressions():
    rng = random.Random(1)
    for letters in ("a@.@b-1 ", "0123.456 ", "12 -4", "+1 ()-23", "a1@.+ -é"):
        for _ in range(3000):
            text = "".join(rng.choices(letters, k=rng.randrange(30)))
            expected = [Span(kind, *m.span()) for kind, p in PLAIN.items() for m in re.finditer(p, text)]
            assert patterned(text, checked=False) == expected, text


def test_values_are_checked():
    # Made-up numbers.
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    text = "é 4111 1111-1111 1111, 4111111111111112, 1.2.3.256 0001.2.3.255 +1 (555) 010-99 +12 3456 a.b@c.d@e.f"
    kinds = [(s.kind, text[s.start : s.end]) for s in patterned(text)]
    assert kinds == [("email", "a.b@c.d"), ("ip", "0001.2.3.255"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-99")]
    assert not possible("ip", "9" * 5000 + ".1.1.1")


def test_gradients_match_small_steps():
    rng = np.random.default_rng(0)
    tagger = SpanTagger(3, hidden=4)
    codes, tags = rng.integers(40, 60, (5, 9)), rng.integers(0, 3, (5, 9))
    _, grads = tagger.loss(codes, tags)
    for name, weight in tagger.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weight.shape)
        losses = []
        for step in (0.01, -0.01):
            weight[at] += step
            losses.append(tagger.loss(codes, tags)[0])
            weight[at] -= step
        assert np.isclose((losses[0] - losses[1]) / 0.02, grads[name][at], rtol=0.02, atol=1e-3), name


def test_decoding_finds_the_likeliest_tags():
    tagger = SpanTagger(2, hidden=3, seed=2)
    tagger.weights["moves"] = np.array([[0.5, -1], [-1, 0.7]], np.float32)
    codes = np.random.default_rng(3).integers(40, 90, (4, 6))
    every = np.array([[i >> t & 1 for t in range(6)] for i in range(64)])
    best = [every[np.argmin([tagger.loss(row[None], tags[None])[0] for tags in every])] for row in codes]
    assert (tagger.decode(codes) == best).all()


def test_overlapping_spans_are_reconciled():
    base = [Span("card", 10, 20)]
    added = {Span("phone", 12, 15): 2, Span("email", 30, 40): 1, Span("phone", 38, 44): 1, Span("ip", 40, 45): 1, Span("ip", 20, 22): 1}
    assert reconcile(base, added) == [Span("email", 30, 40), Span("ip", 20, 22), Span("ip", 40, 45), *base]


def test_tagger_finds_other_notations_and_leaves_clean_texts_alone(spark):
    # Invented words and made-up personal data.
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choices("aeinrstl", k=rng.randrange(2, 9))) for _ in range(n))
    clean = [words(80) + f" {rng.randrange(10**6)} " + words(40) for _ in range(150)]
    docs = spark.createDataFrame([(x, 1) for x in [*clean[:100], None, "", clean[0]]], "text string, spans int")
    windows = training_windows(docs, most=600)
    assert len(set(windows)) == len(windows) <= 600
    tagger = train(*labelled_windows(windows, copies=4))
    tests, places = [], []
    for kind in KINDS * 40:
        before, value = words(30) + " ", _made_up(rng, kind)
        tests.append(before + value + " " + words(30))
        places.append((kind, len(before), len(before) + len(value)))
    found = find_spans(tests, tagger)
    hits = sum(any(s.start < end and s.end > start for s in every) for (_, every), (_, start, end) in zip(found, places, strict=True))
    assert hits >= 0.8 * len(tests)
    assert sum(len(every) for _, every in find_spans(clean[100:], tagger)) <= 1
    odd = [None, "", "9" * 200_000, "a" * 200_000 + "@", "(at)", "1", *["x +1 (555) 010-9999 y"] * 2]
    rows = spark.createDataFrame([(x, 1) for x in odd], "text string, spans int").select(personal_data(tagger)("text").alias("found")).collect()
    assert [len(r.found.base) for r in rows] == [0, 0, 0, 0, 0, 0, 1, 1]
    assert all(set(r.found.base) <= set(r.found.spans) for r in rows)
