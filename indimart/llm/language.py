"""Language identification: whole words first, shorter and shorter character runs next.

A word seen in training is scored by its log frequency in each language. An unseen
word is scored by its character runs of the greatest length of which at least one
was seen. A text's language is the one with the highest mean score over its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from indimart.storage import save

#: Signs such as 1/2 that count as word characters but are neither letters nor digits.
NUMBER_SIGNS = "".join(c for c in map(chr, range(0x20000)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
LETTERS = re.compile(rf"[^\W\d_{NUMBER_SIGNS}]+")
#: Much faster, and the same for texts without such signs.
LETTERS_OR_SIGNS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Words whose scores a task remembers before it starts anew, and characters that it takes at once.
REMEMBERED = 100_000
LETTERS_AT_ONCE = 500_000


def words_of(text: str) -> list[str]:
    """The runs of letters in a text, in lower case."""
    text = text.lower()
    words = LETTERS_OR_SIGNS.findall(text)
    return words if "".join(words).isalpha() else LETTERS.findall(text)


def runs(word: str, length: int) -> list[str]:
    """The character runs of a word between word marks; none where it is too short."""
    marked = f"<{word}>"
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


class Frequencies:
    """Log frequencies by language of items, found by their 64-bit hashes in sorted order."""

    def __init__(self, items: list[str], logs: np.ndarray) -> None:
        hashes = _hashes(items)
        order = np.argsort(hashes)
        self.hashes, self.logs = hashes[order], logs[order].astype(np.float32)

    def rows(self, items: list[str]) -> np.ndarray:
        """The row of each item in ``logs``, -1 where it is unknown."""
        if not len(self.hashes):
            return np.full(len(items), -1)
        wanted = _hashes(items)
        found = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return np.where(self.hashes[found] == wanted, found, -1)


def _hashes(items: list[str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


@dataclass
class LanguageModel:
    """Frequencies in each language of words and of character runs."""

    languages: list[str]
    longest: int
    words: Frequencies
    parts: Frequencies

    @cached_property
    def memo(self) -> dict[str, bytes]:
        """Scores of the words met last, for all batches of a task."""
        return {}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row of scores by language for each word."""
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        rows = self.words.rows(words)
        scores[rows >= 0] = self.words.logs[rows[rows >= 0]]
        unseen = np.flatnonzero(rows < 0)
        for length in range(self.longest, 0, -1):
            split = [runs(words[i], length) for i in unseen]
            owners = np.repeat(np.arange(len(unseen)), [len(x) for x in split])
            rows = self.parts.rows(list(chain.from_iterable(split)))
            owners, rows = owners[rows >= 0], rows[rows >= 0]
            count = np.bincount(owners, minlength=len(unseen))
            firsts = np.flatnonzero(np.diff(owners, prepend=-1))
            if len(rows):
                known = np.flatnonzero(count)
                scores[unseen[known]] = np.add.reduceat(self.parts.logs[rows], firsts) / count[known, None]
            unseen = unseen[count == 0]
        return scores

    def identify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Each text's language and its share of the mean word likelihoods."""
        split = [words_of(text) if text and self.languages else [] for text in texts]
        if len(self.memo) > REMEMBERED:
            self.memo.clear()
        new = list(set(chain.from_iterable(split)).difference(self.memo))
        self.memo.update(zip(new, map(np.ndarray.tobytes, self.word_scores(new)), strict=True))
        return [self._decide(words) for words in split]

    def _decide(self, words: list[str]) -> tuple[str, float]:
        if not words:
            return UNKNOWN, 0.0
        total = b"".join(map(self.memo.__getitem__, words))
        mean = np.frombuffer(total, np.float32).reshape(len(words), -1).mean(axis=0, dtype=np.float64)
        shares = np.exp(mean - mean.max())
        best = int(shares.argmax())
        return self.languages[best], float(shares[best] / shares.sum())


def _groups(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in groups of about LETTERS_AT_ONCE characters; a longer one is a group of its own."""
    group, size = [], 0
    for text in (x.as_py() for x in texts):
        group.append(text)
        size += len(text or "")
        if size >= LETTERS_AT_ONCE:
            yield group
            group, size = [], 0
    yield group


def train(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    max_docs: int = 20_000,
    max_words: int = 200_000,
    max_parts: int = 100_000,
    longest: int = 4,
) -> LanguageModel:
    """Learn a model from texts with a language.

    Of each language, at most about ``max_docs`` texts are used, chosen by a hash of
    the text, and its most frequent ``max_words`` words and ``max_parts`` character
    runs are kept. So the model's size has a bound for each language, and a common
    language takes nothing from a rare one. Rows without a text or a language are
    ignored.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    share = labelled.groupBy("language").agg((max_docs / F.count("*")).alias("share"))
    labelled = labelled.join(F.broadcast(share), "language")
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= F.col("share") * 1_000_003
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
    words = labelled.filter(chosen).select("language", word.alias("item"))
    words = save(words.groupBy("language", "item").agg(F.count("*").alias("n")), "language-words")
    marked, size = F.concat(F.lit("<"), "item", F.lit(">")), F.length("item") + 2
    part = F.explode(
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.least(F.lit(longest), size)),
                lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.substr(marked, i, n)),
            )
        )
    )
    parts = words.select("language", "n", part.alias("item")).groupBy("language", "item")
    tables = [_frequencies(words, max_words), _frequencies(parts.agg(F.sum("n").alias("n")), max_parts)]
    languages = sorted({x for table in tables for x in table["language"].to_pylist()})
    found = []
    for table in tables:
        items = {x: i for i, x in enumerate(dict.fromkeys(table["item"].to_pylist()))}
        counts = np.zeros((len(items), len(languages)))
        at = [items[x] for x in table["item"].to_pylist()]
        counts[at, [languages.index(x) for x in table["language"].to_pylist()]] = table["n"].to_numpy()
        logs = np.log(counts + 0.5) - np.log(counts.sum(axis=0) + 0.5 * len(items) + 1)
        found.append(Frequencies(list(items), logs))
    return LanguageModel(languages, longest, *found)


def _frequencies(counts: DataFrame, most: int) -> pa.Table:
    """Counts in all languages of the ``most`` most frequent items of each."""
    counts = save(counts, "language-counts")
    languages = [r["language"] for r in counts.select("language").distinct().collect()]
    top = [counts.filter(F.col("language") == x).orderBy(F.desc("n"), "item").limit(most).select("item") for x in languages]
    return counts.join(reduce(DataFrame.union, top), "item", "left_semi").toArrow() if top else counts.toArrow()


def identify(model: LanguageModel):
    """UDF from text to its ``language`` and ``score``.

    A null text and one without letters are ``und`` with score 0.
    """

    @F.arrow_udf("struct<language: string, score: double>")
    def of(texts: pa.Array) -> pa.Array:
        found = [x for group in _groups(texts) for x in model.identify(group)]
        names, scores = zip(*found, strict=True) if found else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"]
        )

    return of
