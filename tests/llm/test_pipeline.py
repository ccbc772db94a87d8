import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    # The texts are made up for the test.
    shared = "\n".join(["subscribe to our letter"])
    leak = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    own = [" ".join(f"{'abcdefghij'[i]}{'klmnopqrst'[(i + j) % 10]}word{'uvwxyz'[j % 6]}" for j in range(40)) for i in range(10)]
    texts = [f"{text}\n{shared}" for text in own] + [own[0], None, "", "12 34 !!", f"before {leak} after"]
    rows = [(i, t, "en" if i % 2 else None, "src", len(t or "")) for i, t in enumerate(texts)]
    rows += [(None, None, None, None, None), (3, texts[3], "en", "src", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept, ids = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.dtypes == docs.dtypes, name
        ids.append(sorted(r.doc_id for r in kept.collect()))
    assert ids[0] == ids[1] == sorted([*range(11), 14, 3])
    assert ids[2] == [*range(10), 14]
    assert ids[3] == [*range(10)]
    assert {r.text for r in kept.collect()} == set(own)
    assert all(r.n_chars == len(r.text) for r in kept.collect())
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == [*range(10)]
    assert len({r.sequence_id for r in packed}) == 1
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, str(tmp_path)) if "text" in empty.columns else empty
    assert empty.count() == 0


def test_documents_without_any_language_are_kept(spark, tmp_path):
    rows = [(1, "plain words"), (2, "Été"), (3, None), (4, ""), (5, "12 34 !!")]
    docs = spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_documents_in_unwanted_or_unclear_languages_go(spark, tmp_path):
    # Two invented languages; the last text is of neither.
    rows = [(i, " ".join(("balo rumi lora" if i % 2 else "schenk ortsch üren").split() * 4), ("aa", "bb")[1 - i % 2]) for i in range(40)]
    docs = spark.createDataFrame([*rows, (40, "ξψω", None)], "doc_id long, text string, lang string")
    keep = corpus_pipeline.keep_known_languages
    ids = lambda kept: sorted(r.doc_id for r in kept.collect())
    assert ids(keep(spark, docs, str(tmp_path), wanted=["aa"], least_score=0.6)) == list(range(1, 40, 2))
    assert ids(keep(spark, docs, str(tmp_path), least_score=0.6)) == list(range(40))
    assert ids(keep(spark, docs, str(tmp_path))) == list(range(41))
