"""The training-data operators applied to whole tables.

Each job takes the session and the folder of the Parquet tables, runs one
operator over all rows and returns a compact digest of its result for every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indimart.llm import language, personal_data, scoring, top_k, toxicity, url_filter, whitening
from indimart.llm.decontamination import contamination
from indimart.llm.line_dedup import drop_shared_lines
from indimart.llm.packing import pack, token_pieces
from indimart.llm.prefix_trie import prefix_trie, turn_sequences
from indimart.llm.simhash import near_duplicates
from indimart.llm.token_files import ids_crc32, read_tokens, with_starts, write_tokens
from indimart.llm.tokens import read_definition
from indimart.storage import new_work_dir, read_table


def decontaminate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and of which items."""
    found = contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    items = F.array_sort(F.transform("item_ids", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many are shared by 10 documents, and a digest of the rest."""
    kept = drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id",
        F.col("lines.total").alias("n_lines"),
        F.col("lines.dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest document id of its group."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def pack_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per piece of a tokenized document: its place in one of the 4096-token sequences."""
    definition = read_definition(_tokenizer("word_bpe_49k.json", tokenizer_dir))
    docs = read_table(spark, tables_dir, "documents")
    packed = pack(token_pieces(docs, definition, end_id=1, capacity=4096), capacity=4096)
    return packed.withColumn("length", F.col("length").cast("long")).withColumnRenamed("crc32", "ids_crc32")


def store_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, read back from its token file: position, size and digest of its ids."""
    definition = read_definition(_tokenizer("byte_bpe_50k.json", tokenizer_dir))
    path = new_work_dir(spark, "token-files")
    write_tokens(read_table(spark, tables_dir, "documents"), path, definition, end_id=0)
    tokens = read_tokens(spark, path).withColumn("ids_crc32", ids_crc32()("ids")).drop("ids")
    return with_starts(tokens).select("doc_id", "start", "n_tokens", "ids_crc32")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _held_out(modulus: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models must not learn from."""
    return (F.crc32(F.col("doc_id").cast("string")) % modulus) == fold


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: a toxicity score learned from the labels of three quarters of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(~_held_out(4, 2))
    score = toxicity.toxicity(toxicity.train(docs, labels))
    scored = docs.select("doc_id", _held_out(4, 2).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector by integer inner product."""
    return top_k.nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0", k=20)


#: Host, path and verdict of the rules that pages are judged by.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: the url rule that fits it and whether rule or link graph allow it."""
    judged = url_filter.judge(read_table(spark, tables_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its log10 probability under a model of six sevenths of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    model, counts = scoring.train(docs.filter(~_held_out(7, 2)))
    return scoring.score(docs, model, counts).select(
        "doc_id",
        _held_out(7, 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its language, learned from the labelled texts of four fifths of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train(docs.filter(~_held_out(5, 0)))
    found = docs.select(
        "doc_id", _held_out(5, 0).alias("held_out"), language.identify(model)("text").alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def build_prefix_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shared beginning of conversations: its members, branches and the words it saves.

    Conversations branch here from the first of their block of 20: each takes over up to
    three of its first turns, as many as a checksum of the id says, in place of its own.
    """
    own = turn_sequences(read_table(spark, tables_dir, "conversations"))
    block = F.col("conv_id") - F.col("conv_id") % 20
    heads = own.filter("conv_id % 20 = 0").select(F.col("conv_id").alias("block"), F.slice("steps", 1, 3).alias("head"))
    taken = (F.crc32(F.col("conv_id").cast("string")) % 4).cast("int")
    head = F.coalesce(F.slice("head", F.lit(1), taken), F.slice("steps", 1, 0))
    rest = F.slice("steps", taken + 1, F.size("steps"))
    branched = own.withColumn("block", block).join(heads, "block", "left")
    return prefix_trie(branched.select("conv_id", F.concat(head, rest).alias("steps")))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector and component: its whitened value, after fitting on all distinct vectors.

    Vectors are taken in whole 64ths, shifted to be positive. Left out are null vectors,
    those with null or non-finite entries or entries from 2**40 on, and those of another
    length than most.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**40))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = read_table(spark, tables_dir, "embeddings").filter(usable).select("vec_id", x.alias("x"))
    lengths = vectors.groupBy(F.size("x").alias("length")).count()
    length = lengths.filter("length > 0").orderBy(F.desc("count"), "length").first()
    vectors = vectors.filter(F.size("x") == (length["length"] if length else 0))
    found, error = whitening.fit(vectors)
    rows = whitening.whitened(vectors, found).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(float(share)) for share in found.explained]).cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much personal data the usual patterns find, and where all of it stands."""
    docs = read_table(spark, tables_dir, "documents")
    tagger = personal_data.train(*personal_data.labelled_windows(personal_data.training_windows(docs)))
    found = docs.select("doc_id", personal_data.personal_data(tagger)("text").alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(listed("found.base").cast("binary"), 256).alias("base_sha256"),
        listed("found.spans").alias("spans"),
    )
