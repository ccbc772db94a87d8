"""Turns a raw document table into packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents its
predecessor kept and the folder of the source tables. All but the last return
documents with the same columns.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indimart.llm import language
from indimart.llm.decontamination import drop_contaminated
from indimart.llm.line_dedup import drop_shared_lines
from indimart.llm.packing import pack, token_pieces
from indimart.llm.simhash import drop_near_duplicates
from indimart.llm.tokens import read_definition
from indimart.storage import read_table, save


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    wanted: Collection[str] | None = None,
    least_score: float = 0.3,
) -> DataFrame:
    """Keep documents whose text is in one of the ``wanted`` languages, by default any of the table's.

    Dropped are documents without a text or without letters, those in other languages and
    those whose language scores below ``least_score``, which fits none. Where no document
    has a language to learn from, all with letters are kept.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.filter(F.rlike("text", F.lit(r"\p{L}")))
    found = language.identify(model)("text")
    accepted = [x for x in model.languages if wanted is None or x in wanted]
    fits = F.when(found["language"].isin(accepted), found["score"] >= least_score).otherwise(False)
    return docs.filter(fits)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that 10 or more documents share; ``n_chars`` follows the text."""
    kept = drop_shared_lines(docs, min_docs=10)
    return kept.select(
        *[F.length("text").cast(kind).alias(c) if c == "n_chars" else c for c, kind in docs.dtypes]
    )


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in a 4096-token sequence."""
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack(token_pieces(docs, definition, end_id=1, capacity=4096), capacity=4096)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs
