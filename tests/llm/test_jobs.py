"""Every job returns the promised columns for every row, odd ones included."""

import pytest

from indimart.llm import jobs
from indimart.storage import read_table

COLUMNS = {
    "decontaminate": "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
    "deduplicate_lines": "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    "pack_sequences": "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    "score_toxicity": "doc_id bigint, held_out boolean, score double, predicted int",
    "search_embeddings": "query_id bigint, rank int, vec_id bigint, score bigint",
    "store_tokens": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "judge_urls": "page_id bigint, host string, path string, rule string, verdict string",
    "score_texts": "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    "identify_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "group_near_duplicates": "doc_id bigint, fingerprint string, component_id bigint",
    "build_prefix_trie": "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, ends_sha256 string",
    "find_personal_data": "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    "whiten_embeddings": "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
}
PER_DOCUMENT = {
    "decontaminate", "deduplicate_lines", "score_toxicity", "store_tokens", "score_texts", "identify_languages",
    "group_near_duplicates", "find_personal_data",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_columns_and_rows(spark, odd, name):
    found = getattr(jobs, name)(spark, odd)
    assert ", ".join(f"{c} {kind}" for c, kind in found.dtypes) == COLUMNS[name]
    if name in PER_DOCUMENT:
        assert found.count() == read_table(spark, odd, "documents").count()
