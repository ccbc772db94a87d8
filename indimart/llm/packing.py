"""Packs tokenized documents into as few fixed-size sequences as possible.

Pieces of the same length are interchangeable, so the packing is planned on the
number of pieces of each length, which has at most ``capacity`` entries whatever
the size of the corpus. Best-fit decreasing gives a first plan; if it uses more
sequences than needed, so does filling each sequence as tightly as possible, and the
better one is taken. While that uses more sequences than needed, bin completion takes a pool of its sequences
and looks for a packing of their pieces into fewer, which then replaces all repeats
of that pool in the plan; where it finds none, it goes on to other pools. It fills a
sequence around the longest piece left, tries only fillings that no other filling
dominates, and turns back once the wasted room exceeds what one sequence less
allows. Every piece then finds its place from its length and its rank among the
pieces of that length.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indimart.llm.text import as_bytes
from indimart.llm.tokens import encoder
from indimart.storage import save

#: Equal sequences: how many, and the lengths in each with their number of copies.
Plan = list[tuple[int, tuple[tuple[int, int], ...]]]


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing over piece counts by length, many equal sequences at a time."""
    groups: dict[int, list] = {capacity: []}  # by free room
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            copies = room // length
            times, held = groups[room].pop() if at < len(rooms) else (-(-left // copies), ())
            full = min(times, left // copies)
            rest = left - full * copies if full < times else 0
            left -= full * copies + rest
            parts = [(full, copies), (int(rest > 0), rest), (times - full - (rest > 0), 0)]
            if at < len(rooms) and not groups[room]:
                rooms.pop(at)
            for n, placed in parts:
                if n:
                    free = room - placed * length
                    if free and free < capacity and not groups.get(free):
                        insort(rooms, free)
                    groups.setdefault(free, []).append((n, held + ((length, placed),) * (placed > 0)))
    return [group for room in sorted(groups) for group in groups[room]]


def tightest_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Fill sequence after sequence around the longest piece left, wasting as little of each as possible.

    A filling is repeated as long as there are pieces for it.
    """
    left, plan = dict(sorted(counts.items(), reverse=True)), []
    while left:
        longest = next(iter(left))
        room = capacity - longest
        # Bit i of a set of sums says whether some of the pieces looked at so far add up to i.
        sums, steps = 1, []
        for length, n in left.items():
            if sums >> room & 1:
                break
            most = min(n - (length == longest), room // length)
            if most > 0:
                steps.append((length, most, sums))
                for _ in range(most):
                    more = sums | sums << length & (2 << room) - 1
                    if more == sums:
                        break
                    sums = more
        total, held = sums.bit_length() - 1, Counter([longest])
        for length, _, before in reversed(steps):
            while not before >> total & 1:
                held[length] += 1
                total -= length
        times = min(left[length] // n for length, n in held.items())
        plan.append((times, tuple(sorted(held.items(), reverse=True))))
        for length, n in held.items():
            left[length] -= times * n
            if not left[length]:
                del left[length]
    return plan


def _dominated(filling: tuple[int, ...], room: int, others: Counter) -> bool:
    """Whether a piece left out could replace pieces of the filling that are no longer in sum."""
    one = many = 0
    for length in filling:
        many |= (one | many) << length
        one |= 1 << length
    for length in others:
        sums = one | many | 1
        below = (sums >> max(0, length - room)) & ((1 << (length - max(0, length - room))) - 1)
        if below or many >> length & 1:
            return True
    return False


def _fillings(
    left: Counter, room: int, spare: int, tries: Iterator[int]
) -> Iterator[tuple[tuple[int, ...], int]]:
    """Undominated ways to fill ``room`` that waste at most ``spare``, long pieces first."""
    lengths = sorted((x for x in left if x <= room), reverse=True)
    tails = list(accumulate((x * left[x] for x in reversed(lengths)), initial=0))[::-1]

    def extend(i: int, chosen: tuple[int, ...], room: int) -> Iterator[tuple[tuple[int, ...], int]]:
        if room - tails[i] > spare or next(tries, None) is None:
            return
        if i == len(lengths):
            if not _dominated(chosen, room, left - Counter(chosen)):
                yield chosen, room
            return
        length = lengths[i]
        for copies in range(min(left[length], room // length), -1, -1):
            yield from extend(i + 1, chosen + (length,) * copies, room - copies * length)

    yield from extend(0, (), room)


def complete_bins(
    lengths: list[int], bins: int, capacity: int, steps: int
) -> list[tuple[int, ...]] | None:
    """Pack ``lengths`` into ``bins`` sequences; None if impossible or not found in ``steps``."""
    tries = iter(range(steps))

    def search(left: Counter, spare: int) -> list[tuple[int, ...]] | None:
        if not left:
            return []
        longest = max(left)
        rest = left - Counter([longest])
        for filling, room in _fillings(rest, capacity - longest, spare, tries):
            more = search(rest - Counter(filling), spare - room)
            if more is not None:
                return [(longest, *filling), *more]
        return None

    spare = bins * capacity - sum(lengths)
    return search(Counter(lengths), spare) if spare >= 0 else None


def _pools(plan: Plan, size: int, tries: int) -> Iterator[list[tuple[int, int]]]:
    """Places in ``plan`` and numbers of sequences to repack together, about ``size`` in all.

    First the emptiest sequences, then mixes of different kinds in the proportions in
    which the plan holds them: of all kinds, if they are few, and of changing choices.
    """
    emptiest, taken = [], 0
    for i, (times, _) in enumerate(plan):
        if taken < size:
            emptiest.append((i, min(times, size - taken)))
            taken += emptiest[-1][1]
    yield emptiest
    rng = random.Random(len(plan))
    for n in range(tries):
        most = min(len(plan), size if n == 0 else rng.randint(2, size))
        near = plan if n % 2 else plan[: 4 * size]
        kinds = sorted(rng.sample(range(len(near)), min(most, len(near))))
        total = sum(plan[i][0] for i in kinds)
        yield [(i, min(plan[i][0], max(1, plan[i][0] * size // total))) for i in kinds]


def _repacked(plan: Plan, pool: list[tuple[int, int]], capacity: int, steps: int) -> Plan | None:
    """``plan`` with a better packing of the pool in place of all its repeats; None if none is found."""
    lengths = [x for i, use in pool for x, n in plan[i][1] for _ in range(n * use)]
    taken, least = sum(use for _, use in pool), -(-sum(lengths) // capacity)
    for bins in dict.fromkeys((least, taken - 1)):
        if least <= bins < taken and (better := complete_bins(lengths, bins, capacity, steps)) is not None:
            repeats, used = min(plan[i][0] // use for i, use in pool), dict(pool)
            kinds = Counter()
            for i, (times, held) in enumerate(plan):
                kinds[held] += times - repeats * used.get(i, 0)
            for filling in better:
                kinds[tuple(sorted(Counter(filling).items(), reverse=True))] += repeats
            return [(times, held) for held, times in kinds.items() if times]
    return None


def plan_sequences(
    counts: dict[int, int], capacity: int, pool: int = 12, steps: int = 20_000, tries: int = 40
) -> Plan:
    """A packing of ``counts`` pieces by length into as few sequences as found.

    ``pool`` is how many sequences bin completion repacks at a time, ``steps`` how
    far it searches, and ``tries`` how many further pools it looks at after the last
    gain; all bound effort, not data.
    """
    size = lambda plan: sum(times for times, _ in plan)
    plan = best_fit(counts, capacity)
    needed = -(-sum(length * n for length, n in counts.items()) // capacity)
    needed = max(needed, sum(n for length, n in counts.items() if 2 * length > capacity))
    if size(plan) > needed:
        plan = min(plan, tightest_fit(counts, capacity), key=size)
    while size(plan) > needed:
        plan.sort(key=lambda group: sum(x * n for x, n in group[1]))
        found = (_repacked(plan, chosen, capacity, steps) for chosen in _pools(plan, pool, tries))
        better = next((x for x in found if x is not None), None)
        if better is None:
            break
        plan = better
    return plan


def token_pieces(
    docs: DataFrame,
    definition: str,
    end_id: int,
    capacity: int,
    id: str = "doc_id",
    text: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenize each text, end it with ``end_id`` and cut what exceeds ``capacity`` ids.

    Returns per piece: ``id``, ``piece`` (from 0), ``start`` (ids before it in its
    document), ``length``, ``crc32`` of the ids as little-endian unsigned 32-bit
    integers and, with ``keep_ids``, these ``ids`` as bytes. A null or empty text
    gives one piece with the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()
    fields = [("start", pa.int64()), ("length", pa.int32()), ("crc32", pa.int64()), ("ids", pa.binary())]
    kind = pa.list_(pa.struct(fields if keep_ids else fields[:3]))
    names = "start: bigint, length: int, crc32: bigint" + ", ids: binary" * keep_ids

    @F.arrow_udf(f"array<struct<{names}>>")
    def pieces(texts: pa.Array) -> pa.Array:
        encode, step, rows = encoder(definition).encode, 4 * capacity, []
        for text in as_bytes(texts):
            ids = encode(text) + end
            cuts = [(i, ids[i : i + step]) for i in range(0, len(ids), step)]
            rows.append([(i // 4, len(x) // 4, zlib.crc32(x), *[x] * keep_ids) for i, x in cuts])
        return pa.array(rows, kind)

    return docs.select(F.col(id), F.posexplode(pieces(text)).alias("piece", "cut")).select(
        id, "piece", "cut.*"
    )


def _places(plan: Plan, capacity: int):
    """UDF from a piece's length and rank to its ``sequence_id`` and ``offset``."""
    runs, used, sequence = [], Counter(), 0
    for times, held in plan:
        offset = 0
        for length, copies in held:
            runs.append((length, used[length], sequence, copies, offset))
            used[length] += times * copies
            offset += length * copies
        sequence += times
    runs.sort()
    lengths, ranks, sequences, copies, offsets = np.array(runs, np.int64).reshape(-1, 5).T
    keys = (lengths << 45) + ranks

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy().astype(np.int64), rank.to_numpy()
        run = np.searchsorted(keys, (length << 45) + rank, "right") - 1
        nth = rank - ranks[run]
        found = [sequences[run] + nth // copies[run], offsets[run] + nth % copies[run] * length]
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    return place


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every row of ``pieces`` a place: adds ``sequence_id`` and ``offset``.

    ``pieces`` has an int column ``length`` between 1 and ``capacity``; all other
    columns are kept, and columns named like the two added ones are replaced.
    Places in a sequence follow one another without gaps, from 0.
    """
    rows = pieces.drop("sequence_id", "offset")
    rows = rows.select(F.struct(*rows.columns).alias("piece"), F.monotonically_increasing_id().alias("row"))
    rows = save(rows.select("piece", "row", F.col("piece.length").alias("length")), "pieces")
    part = F.shiftright("row", 33).alias("part")
    counts = save(rows.groupBy("length", part).agg(F.count("*").alias("n")), "piece-counts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    place = _places(plan_sequences(totals, capacity), capacity)
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    ranked = rows.select("piece", "row", "length", part).withColumn("own", own).join(counts, ["length", "part"])
    found = ranked.select("piece", place("length", F.col("own") + F.col("before")).alias("place"))
    return found.select("piece.*", "place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that kept their ``ids``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b"").cast("binary"), lambda ids, x: F.concat(ids, x["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
