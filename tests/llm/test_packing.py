import os
import random
import zlib
from functools import cache
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from indimart.llm.packing import best_fit, complete_bins, pack, plan_sequences, sequences, token_pieces
from indimart.llm.token_files import ids_crc32, read_tokens, with_starts, write_tokens
from indimart.llm.tokens import encoder, read_definition

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Made up for the test: white space of all kinds, punctuation, marks that look like special tokens.
TEXTS = [
    None,
    "",
    " ",
    "Hello, World!  it's\n\n a\ttest... don't  ",
    "Été ÀÉ naïve été \xa0 x\xa0　 y  z",
    "a!\x1c b\x1c\x1d !\x1f?",
    "<|endoftext|> and <|startoftext|>",
    "日本語 テキスト 123456 a1b2 ###$$$ word%%% it's.",
    "ΣΟΦΟΣ σοφοσ İstanbul ǅ",
    "long words " * 3000,
]


def path_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def whole_text_tokenizer(name):
    tokenizer = Tokenizer.from_file(path_of(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def expected_ids(name, text, end):
    return [*whole_text_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("name", FILES)
def test_chunks_encode_like_whole_texts(name):
    encode = encoder(read_definition(path_of(name))).encode
    rng = random.Random(3)
    signs = "ab Z.,'!_1é\n\t \xa0\x1ćßÉ-s"
    for text in [t or "" for t in TEXTS] + ["".join(rng.choices(signs, k=60)) for _ in range(400)]:
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == expected_ids(name, text, 0)[:-1], text


def check_plan(plan, counts, capacity):
    placed = {}
    for times, held in plan:
        assert times > 0 and sum(x * n for x, n in held) <= capacity
        for length, n in held:
            placed[length] = placed.get(length, 0) + times * n
    assert placed == counts


def test_plans_hold_every_piece_once():
    rng = random.Random(1)
    for capacity in (10, 100, 4096):
        for _ in range(5):
            lengths = rng.sample(range(1, capacity + 1), min(capacity, 9))
            counts = {x: rng.choice([1, 2, 7, 1000]) for x in lengths}
            check_plan(best_fit(counts, capacity), counts, capacity)
            check_plan(plan_sequences(counts, capacity), counts, capacity)


def test_bin_completion_beats_best_fit():
    counts = {36: 2, 59: 1, 17: 1, 49: 1, 27: 4, 28: 1, 42: 1, 50: 1, 25: 1, 33: 1}
    assert sum(n for n, _ in best_fit(counts, 100)) == 6
    planned = plan_sequences(counts, 100)
    check_plan(planned, counts, 100)
    assert sum(n for n, _ in planned) == 5
    assert complete_bins([60, 60, 50], 2, 100, 1000) is None


@pytest.mark.parametrize("copies", [1, 1000])
def test_groups_of_equal_lengths_are_packed_tightly(copies):
    counts = {2058: 12 * copies, 1044: 12 * copies, 1034: 12 * copies, 1004: 24 * copies}
    planned = plan_sequences(counts, 4096)
    check_plan(planned, counts, 4096)
    assert sum(n for n, _ in planned) == 18 * copies


def test_pieces_fill_sequences_without_gaps(spark):
    definition = read_definition(path_of(FILES[0]))
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "x", "clash"), (3, "x", "clash")]
    docs = spark.createDataFrame(rows * 3, "doc_id long, text string, length string")
    packed = pack(token_pieces(docs, definition, 1, 64, keep_ids=True), 64)
    found = sorted(packed.collect(), key=lambda r: (r.sequence_id, r.offset))
    for _, held in groupby(found, key=lambda r: r.sequence_id):
        end = 0
        for r in held:
            assert r.offset == end and r.crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4
            end += r.length
        assert end <= 64
    for i in (0, 9):
        own = sorted((r.piece, r.start, bytes(r.ids)) for r in found if r.doc_id == i)[::3]
        ids = np.frombuffer(b"".join(x for _, _, x in own), "<u4").tolist()
        assert ids == expected_ids(FILES[0], TEXTS[i], 1)
        assert [s for _, s, _ in own] == [64 * p for p, _, _ in own]
    whole = sequences(packed).collect()
    assert sum(len(r.ids) for r in whole) == 4 * sum(r.length for r in found)
    needed = -(-sum(r.length for r in found) // 64)
    assert len(whole) == needed
    assert pack(token_pieces(docs.limit(0), definition, 1, 64), 64).count() == 0


def test_token_files_round_trip(spark, tmp_path):
    rows = [(50 - i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "x y", ""), (None, "z", ""), (45, "w", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    write_tokens(docs, str(tmp_path / "tokens"), read_definition(path_of(FILES[1])), 0)
    tokens = read_tokens(spark, str(tmp_path / "tokens"))
    found = with_starts(tokens.withColumn("crc32", ids_crc32()("ids"))).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted([r[0] for r in rows], key=lambda x: (x is not None, x))
    start = 0
    texts = dict((i, t) for i, t, _ in rows if i not in (None, 45))
    for r in found:
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        assert r.crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        if r.doc_id in texts:
            assert list(r.ids) == expected_ids(FILES[1], texts[r.doc_id], 0)
        start += r.n_tokens
    assert tokens.filter("doc_id = 44").count() == 1
    write_tokens(docs.limit(0), str(tmp_path / "none"), read_definition(path_of(FILES[1])), 0)
    assert with_starts(read_tokens(spark, str(tmp_path / "none"))).count() == 0
