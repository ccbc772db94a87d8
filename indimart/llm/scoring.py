"""Log-probabilities of texts under a hashed maximum-entropy language model.

Tokens are runs of non-white-space in ASCII lower case and an end mark. The softmax
is factored: first a class of words of similar frequency is predicted, then the word
within its class, both from hashed features of the two tokens before (the last one, the
pair, and the one skipped to). In a class of more than 16 words, groups of words are
predicted before the words, so that no softmax within a class has more than 16 choices.
Words too rare for the bounded word table share the last class; there 256 groups are
predicted, and a word within its group has its frequency.

The chance of words never seen in training is that of words seen once (Good-Turing),
shared among as many words as the words seen once and twice let expect (Chao). Both
come from the counts of all words, whatever the size of the table.

Word counts are exact for any vocabulary: the most frequent words travel to every
task in a table of bounded size, and the counts of the others are joined in. The
feature weights are trained in rounds; in each, every task makes gradient steps on
its own texts and the changes are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indimart.llm.text import as_bytes, word_ids
from indimart.storage import save

CLASSES = 32
#: Hashed values of each of the three kinds of features, for classes and within them.
FEATURES = 8192
INNER_FEATURES = 32_768
#: Bits of a choice within a class, and choices that groups of rare words take.
BITS = 4
RARE_STEPS = 2
SLICES = 256
#: Training tokens for each task, whose changes take the same room however few it has.
TASK_TOKENS = 5_000_000
#: Tokens predicted at a time: enough that frequent features are updated once for many, few enough for the cache.
BLOCK = 16_384
#: The end mark's number; a word's is negative too, while places in the word table are not.
END = -1


def _few(texts: list[bytes], size: int = 1_000_000) -> Iterator[list[bytes]]:
    """The texts in groups of about ``size`` bytes."""
    found, total = [], 0
    for text in texts:
        found.append(text)
        total += len(text)
        if total >= size:
            yield found
            found, total = [], 0
    if found:
        yield found


def _parts(texts: list[bytes], model: LanguageModel) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token ids of a few texts at a time, each text led by two end marks, and the texts' sizes."""
    end = model.places(np.array([END]))[0]
    for few in _few(texts):
        words, n = word_ids(few)
        ids = np.full(len(words) + 3 * len(few), end)
        ids[np.arange(len(words)) + np.repeat(3 * np.arange(len(few)) + 2, n)] = model.places(words)
        yield ids, n + 1


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its id) and ``n`` over all rows of the column ``text``, end marks included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_ids(few)[0] for few in _few(as_bytes(batch["text"]))]
            found, n = np.unique(np.concatenate([*words, np.full(len(batch), END)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["word", "n"])

    counts = texts.select("text").mapInArrow(count, "word long, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """``words`` are the sorted ids of the word table, ``counts`` their training counts."""

    words: np.ndarray
    counts: np.ndarray
    #: Tokens and different words in training.
    n_tokens: int
    n_words: int
    #: Training tokens of words outside the table.
    n_rare: int
    #: How many of all words occur once and twice.
    n_once: int
    n_twice: int = 0
    #: Training tokens of each group of words outside the table; by default all alike.
    rare: np.ndarray | None = None
    classes: np.ndarray = field(init=False)
    #: Log10 share of each word in its class, which training starts from.
    inside: np.ndarray = field(init=False)
    bias: np.ndarray = field(init=False)
    inner_bias: np.ndarray = field(init=False)
    weights: np.ndarray = field(init=False)
    inner_weights: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        order = np.argsort(-self.counts, kind="stable")
        reached = np.cumsum(self.counts[order]) - self.counts[order] / 2
        self.classes = np.empty(len(self.words), np.int64)
        self.classes[order] = reached * (CLASSES - 1) // max(1, self.counts.sum())
        mass = np.bincount(self.classes, self.counts, CLASSES)
        self.inside = np.log10(self.counts / mass[self.classes])
        mass[-1] = self.n_rare
        self.bias = np.log((mass + 1) / (mass.sum() + CLASSES)).astype(np.float32)
        self.weights = np.zeros((3, FEATURES, CLASSES), np.float32)
        self.inner_weights = np.zeros((3, INNER_FEATURES, 1 << BITS), np.float32)
        self._divide_classes(order)

    def _divide_classes(self, order: np.ndarray) -> None:
        """Number the words of each class by frequency; the digits of the number are the choices that lead to a word."""
        sizes = np.bincount(self.classes, minlength=CLASSES)
        self.ranks = np.empty(len(order), np.int64)
        self.ranks[order] = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        sizes[-1] = 1 << BITS * RARE_STEPS
        self.steps = np.array([-(-int(n - 1).bit_length() // BITS) if n else 0 for n in sizes])
        nodes = np.array([[((n - 1) >> BITS * (steps - i)) + 1 if i < steps else 0 for i in range(16)] for n, steps in zip(sizes, self.steps, strict=True)])
        self.first_nodes = (np.cumsum(nodes) - nodes.ravel()).reshape(nodes.shape)
        if self.rare is None:
            self.rare = np.full(sizes[-1], self.n_rare / sizes[-1])
        classes = np.append(self.classes, np.full(sizes[-1], CLASSES - 1))
        ranks = np.append(self.ranks, np.arange(sizes[-1]))
        # Without rare words their groups are alike.
        mass = np.append(10**self.inside, (self.rare + 1e-9) / (self.rare + 1e-9).sum())
        shares = np.zeros((int(nodes.sum()), 1 << BITS))
        for at, node, choice in self.choices(classes, ranks):
            np.add.at(shares, (node, choice), mass[at])
        with np.errstate(divide="ignore"):
            self.inner_bias = np.log(shares / shares.sum(axis=1, keepdims=True)).astype(np.float32)

    def choices(self, classes: np.ndarray, ranks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each step within a class: which words take it, from which node, and their choice there."""
        steps = self.steps[classes]
        for i in range(steps.max(initial=0)):
            at = np.flatnonzero(steps > i)
            path = ranks[at] >> BITS * (steps[at] - i - 1)
            yield at, self.first_nodes[classes[at], i] + (path >> BITS), path & (1 << BITS) - 1

    def unseen_share(self) -> float:
        """Chance that a token is a word never seen in training."""
        return (self.n_once + 1) / (self.n_tokens + 2)

    def unseen_chance(self) -> float:
        """Chance of one word never seen, at most that of a word seen once."""
        share = self.unseen_share()
        words = max(1.0, self.n_once * (self.n_once - 1) / (2 * (self.n_twice + 1)))
        return min(share / words, (1 - share) / max(1, self.n_tokens))

    @cached_property
    def _starts(self) -> np.ndarray:
        """Where the words with the same first 20 bits start in the table."""
        return np.searchsorted(self.words, np.arange(-1 << 20, 0) << 43)

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Each word's place in the word table; words outside it keep their ids."""
        words = np.append(self.words, np.iinfo(np.int64).max)
        at = self._starts[(ids >> 43) + (1 << 20)]
        left = np.flatnonzero(words[at] < ids)
        while len(left):
            at[left] += 1
            left = left[words[at[left]] < ids[left]]
        return np.where(words[at] == ids, at, ids)

    def examples(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the tokens to predict, and three numbers for the tokens before each."""
        first = np.cumsum(sizes + 2) - sizes
        at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        last, skipped = mixed[at - 1], mixed[at - 2]
        pair = (last ^ (skipped >> np.uint64(7))) * np.uint64(0xBF58476D1CE4E5B9)
        return at, np.stack([last, pair, skipped])

    def predictions(self, tokens: np.ndarray, before: np.ndarray) -> Iterator[tuple[np.ndarray | slice, tuple]]:
        """The softmaxes that lead to the tokens: those of the classes, then those within them.

        Each comes with the tokens it is for, as (weights, features, bias, choices).
        """
        classes = self.class_of(tokens)
        yield slice(None), (self.weights, _hashed(before, FEATURES), self.bias, classes)
        ranks = np.where(tokens >= 0, self.ranks[np.maximum(tokens, 0)] if len(self.words) else 0, rare_group(tokens))
        if steps := list(self.choices(classes, ranks)):
            at, nodes, choices = map(np.concatenate, zip(*steps, strict=True))
            mixed = (before[:, at] ^ (nodes.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(0x9E3779B97F4A7C15)
            yield at, (self.inner_weights, _hashed(mixed, INNER_FEATURES), self.inner_bias[nodes], choices)

    def token_scores(self, tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Log10 chance of each token, or of its group if it is outside the table."""
        found = np.empty(len(tokens))
        for start in range(0, len(tokens), BLOCK):
            part = slice(start, start + BLOCK)
            (_, classes), *inner = self.predictions(tokens[part], before[:, part])
            found[part] = _log_chances(*classes)
            for at, group in inner:
                found[part] += np.bincount(at, _log_chances(*group), len(found[part]))
        return found

    def class_of(self, ids: np.ndarray) -> np.ndarray:
        return np.where(ids >= 0, self.classes[np.maximum(ids, 0)] if len(self.words) else 0, CLASSES - 1)

    def step(self, ids: np.ndarray, sizes: np.ndarray, squares: list[np.ndarray], rate: float) -> None:
        """Gradient steps on a few texts, scaled by the squares of earlier gradients."""
        at, before = self.examples(ids, sizes)
        tokens = ids[at]
        for start in range(0, len(at), BLOCK):
            part = slice(start, start + BLOCK)
            predicted = self.predictions(tokens[part], before[:, part])
            for (_, (all_weights, features, bias, choices)), all_squares in zip(predicted, squares, strict=False):
                slope = _chances(all_weights, features, bias)
                slope[np.arange(len(slope)), choices] -= 1
                for weights, square, feature in zip(all_weights, all_squares, features, strict=True):
                    rows, change = _row_sums(feature, slope)
                    total = square.take(rows, axis=0)
                    total += change * change
                    square[rows] = total
                    change /= np.sqrt(total, out=total)
                    change *= -rate
                    change += weights.take(rows, axis=0)
                    weights[rows] = change


def rare_group(ids: np.ndarray) -> np.ndarray:
    """The group of each word outside the table; ``_rare_tokens`` counts the same groups."""
    return ids & (1 << BITS * RARE_STEPS) - 1


def _hashed(numbers: np.ndarray, size: int) -> np.ndarray:
    return (numbers >> np.uint64(65 - size.bit_length())).astype(np.uint16)


def _chances(weights: np.ndarray, features: np.ndarray, bias: np.ndarray) -> np.ndarray:
    scores = weights[0].take(features[0], axis=0)
    scores += weights[1].take(features[1], axis=0)
    scores += weights[2].take(features[2], axis=0)
    scores += bias
    np.clip(scores, -80, 80, out=scores)  # the range in which single precision holds the sum
    np.exp(scores, out=scores)
    scores /= (scores @ np.ones(scores.shape[1], np.float32))[:, None]
    return scores


def _log_chances(weights: np.ndarray, features: np.ndarray, bias: np.ndarray, choices: np.ndarray) -> np.ndarray:
    chances = _chances(weights, features, bias)
    return np.log10(chances[np.arange(len(chances)), choices])


def _row_sums(feature: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different features and the sum of the rows of each; most have few rows, added one after another."""
    order = np.argsort(feature, kind="stable")
    sorted_ = feature[order]
    starts = np.flatnonzero(np.r_[True, sorted_[1:] != sorted_[:-1]])
    sizes = np.diff(starts, append=len(order))
    found = slope.take(order[starts], axis=0)
    few = np.flatnonzero((sizes > 1) & (sizes <= 6))
    for i in range(1, 6):
        found[few] += slope.take(order[starts[few] + i], axis=0)
        few = few[sizes[few] > i + 1]
    if len(many := np.flatnonzero(sizes > 6)):
        sizes = sizes[many]
        ends = np.cumsum(sizes)
        rows = np.repeat(starts[many] - ends + sizes, sizes) + np.arange(ends[-1])
        found[many] = np.add.reduceat(slope.take(order[rows], axis=0), ends - sizes, axis=0)
    return sorted_[starts], found


def _train_round(texts: DataFrame, model: LanguageModel, rate: float) -> None:
    """Let every task train on its texts and average the changes by the tokens behind them."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = (model.weights, model.inner_weights), 0
        model.weights, model.inner_weights = (x.copy() for x in both)
        squares = [np.ones_like(x) for x in both]
        for batch in batches:
            for found, sizes in _parts(as_bytes(batch["text"]), model):
                model.step(found, sizes, squares, rate)
                n += int(sizes.sum())
        change = np.concatenate([model.weights - both[0], model.inner_weights - both[1]], axis=None)
        change = np.split(change * np.float32(n), SLICES)
        model.weights, model.inner_weights = both
        columns = [pa.array(range(SLICES), pa.int32()), pa.array([x.tobytes() for x in change]), pa.array([n] * SLICES)]
        yield pa.RecordBatch.from_arrays(columns, ["slice", "change", "n"])

    def total(parts: pa.Table) -> pa.Table:
        change = sum(np.frombuffer(x, np.float32).astype(np.float64) for x in parts["change"].to_pylist())
        mean = (change / max(1, sum(parts["n"].to_pylist()))).astype(np.float32)
        return pa.table({"slice": parts["slice"][:1], "change": [mean.tobytes()]})

    changes = texts.select("text").mapInArrow(local, "slice int, change binary, n long")
    rows = changes.groupBy("slice").applyInArrow(total, "slice int, change binary").collect()
    if rows:
        joined = b"".join(bytes(r.change) for r in sorted(rows, key=lambda r: r.slice))
        change = np.split(np.frombuffer(joined, np.float32), [model.weights.size])
        model.weights = model.weights + change[0].reshape(model.weights.shape)
        model.inner_weights = model.inner_weights + change[1].reshape(model.inner_weights.shape)


def _rare_tokens(counts: DataFrame, least: int) -> np.ndarray:
    """Training tokens in each group of words of a lower count than ``least``."""
    found = np.zeros(1 << BITS * RARE_STEPS)
    group = F.col("word").bitwiseAND(len(found) - 1).alias("group")
    sums = counts.filter(F.col("n") < least).groupBy(group).agg(F.sum("n").alias("n")).toArrow()
    found[sums["group"].to_numpy()] = sums["n"].to_numpy()
    return found


def train(
    texts: DataFrame, text: str = "text", table_size: int = 500_000, rounds: int = 2, rate: float = 0.2
) -> tuple[LanguageModel, DataFrame]:
    """Learn a model from all rows; also returns the exact counts of all words.

    The word table holds the words of at least the lowest count at which no more
    than ``table_size`` qualify. Each round trains on another share of the texts.
    """
    texts = texts.select(F.coalesce(text, F.lit("")).alias("text"))
    counts = save(count_words(texts), "word-counts")
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toArrow().sort_by([("n", "descending")])
    n, words = (sizes[x].to_numpy().astype(np.int64) for x in ("n", "words"))
    kept = n[np.cumsum(words) <= table_size]
    least = int(kept[-1]) if len(kept) else int(n.max(initial=0)) + 1
    table = counts.filter(F.col("n") >= least).toArrow().sort_by("word")
    rare = n < least
    model = LanguageModel(
        table["word"].to_numpy(), table["n"].to_numpy(), int((n * words).sum()), int(words.sum()),
        int((n * words)[rare].sum()), int(words[n == 1].sum()), int(words[n == 2].sum()),
        _rare_tokens(counts, least),
    )
    share = F.pmod(F.xxhash64("text"), F.lit(rounds))
    texts = texts.coalesce(max(texts.sparkSession.sparkContext.defaultParallelism, model.n_tokens // TASK_TOKENS))
    for i in range(rounds):
        _train_round(texts.filter(share == i), model, rate)
    return model, counts


def score(docs: DataFrame, model: LanguageModel, counts: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every row of ``docs``.

    Returns ``id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score``
    under the model and ``base_score`` under add-one smoothed word frequencies. A
    null or empty text has the end mark alone. Repeated rows each get a row.
    """
    kind = "struct<tokens: bigint, known: bigint, base: double, score: double, rare: array<struct<word: bigint, class: double>>>"

    @F.arrow_udf(kind)
    def parts(texts: pa.Array) -> pa.Array:
        columns, rare, ends = [[], [], [], []], [], [np.zeros(1, np.int64)]
        log_counts, seen, rare_classes = np.log10(model.counts + 1.0), np.log10(1 - model.unseen_share()), []
        log_groups = np.log10(np.maximum(model.rare, 1))
        for found, sizes in _parts(as_bytes(texts), model):
            at, before = model.examples(found, sizes)
            tokens = found[at]
            chances = model.token_scores(tokens, before) + seen
            known = tokens >= 0
            base = np.zeros(len(at))
            base[known] = log_counts[tokens[known]]
            rare_classes.append(chances[~known] - log_groups[rare_group(tokens[~known])])
            chances[~known] = 0  # added once their counts are joined in
            starts = np.cumsum(sizes) - sizes
            for column, x in zip(columns, (sizes, *(np.add.reduceat(x, starts) for x in (known.astype(np.int64), base, chances))), strict=True):
                column.append(x)
            rare.append(tokens[~known])
            ends.append(ends[-1][-1] + np.cumsum(sizes - columns[1][-1]))
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate(ends), pa.int32()),
            pa.StructArray.from_arrays(
                [pa.array(np.concatenate([*rare, np.empty(0, np.int64)])), pa.array(np.concatenate([*rare_classes, np.empty(0)]))],
                ["word", "class"],
            ),
        )
        kinds = [np.int64, np.int64, np.float64, np.float64]
        arrays = [pa.array(np.concatenate(x or [np.empty(0)]).astype(k)) for x, k in zip(columns, kinds, strict=True)]
        return pa.StructArray.from_arrays([*arrays, lists], ["tokens", "known", "base", "score", "rare"])

    rows = docs.select(F.col(id).alias("id"), parts(F.coalesce(text, F.lit(""))).alias("found"))
    rows = save(rows.select("id", F.monotonically_increasing_id().alias("row"), "found.*"), "scored-parts")
    rare = (
        rows.select("row", F.inline("rare"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("more_known"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more_base"),
            F.sum(F.coalesce(F.log10("n") + F.col("class"), F.log10(F.lit(model.unseen_chance())))).alias("more_score"),
        )
    )
    more = lambda name: F.coalesce(name, F.lit(0))
    return rows.join(rare, "row", "left").select(
        F.col("id").alias(id),
        F.col("tokens").alias("n_tokens"),
        (F.col("known") + more("more_known")).alias("n_known"),
        (F.col("base") + more("more_base") - F.col("tokens") * F.log10(F.lit(float(model.n_tokens + model.n_words + 1)))).alias("base_score"),
        (F.col("score") + more("more_score")).alias("score"),
    )
