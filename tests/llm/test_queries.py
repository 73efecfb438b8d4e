"""Tests for the built-in corpus queries against sample and empty tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

from fundspark.llm import queries, statements
from fundspark.llm.__main__ import main
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    PAGES_SCHEMA,
    collect_by_doc_id,
    collect_records,
    write_table,
)
from tests.llm.embeddings import assert_whitened_like_numpy, make_embedding_table
from tests.support import CODEGEN_CONF, assert_same_table, configured, values

SQL_BY_QUERY = {
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS,
    queries.deduplicated_lines: statements.DEDUPLICATED_LINES,
    queries.quality_verdicts: statements.QUALITY_VERDICTS,
    queries.embedding_clusters: statements.EMBEDDING_CLUSTERS,
    queries.archived_pages: statements.ARCHIVED_PAGES,
}


def run_all_queries(spark, input_dir):
    """Return each query's result, running them concurrently since one leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        tables = pool.map(
            lambda query: query(spark, input_dir).toArrow(), queries.ALL_QUERIES
        )
        return dict(zip(queries.ALL_QUERIES, map(spark.createDataFrame, tables)))


@pytest.fixture(scope="module")
def results(spark, sample_folder):
    with configured(spark, CODEGEN_CONF):
        return run_all_queries(spark, sample_folder)


@pytest.fixture(scope="module")
def sample(sample_folder):
    rows = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_duckdb_reference_sql(results, sample_folder, query):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages"):
        connection.read_parquet(f"{sample_folder}/{name}.parquet").to_view(name)
    assert_same_table(
        results[query], connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    )


def test_stored_and_packed_token_checksums_match_tokenizer(results, sample, encode):
    def checksum(token_ids):
        return zlib.crc32(b"".join(n.to_bytes(4, "little") for n in token_ids))

    expected_stored = []
    expected_pieces = []
    offset = 0
    for doc_id, row in sorted(sample.items()):
        token_ids = encode(row["text"], 0)
        expected_stored.append(
            (doc_id, offset, len(token_ids), checksum([*token_ids[:-1], 2]))
        )
        expected_pieces += [
            (doc_id, start, checksum(token_ids[start : start + 2048]))
            for start in range(0, len(token_ids), 2048)
        ]
        offset += len(token_ids)
    packed_df = results[queries.packed_pieces]
    assert values(results[queries.stored_tokens]) == expected_stored
    assert values(packed_df, "doc_id", "start", "ids_crc32") == expected_pieces
    assert len(set(values(packed_df, "sequence_id"))) <= offset // 2048 + 2


def test_language_predictions_are_accurate_on_held_out_documents(results, sample):
    records_by_id = collect_by_doc_id(results[queries.predicted_languages])
    held_out_ids = [n for n in sample if zlib.crc32(str(n).encode()) % 3 == 1]
    assert sorted(n for n, row in records_by_id.items() if row["held_out"]) == sorted(
        held_out_ids
    )
    assert sum(
        records_by_id[n]["lang_pred"] == sample[n]["lang"] for n in held_out_ids
    ) >= 0.98 * len(held_out_ids)


def test_flags_exactly_the_documents_containing_benchmark_items(
    results, sample, sample_folder
):
    items = pq.read_table(f"{sample_folder}/benchmark.parquet")["text"].to_pylist()
    contaminated_ids = {
        n for n, row in sample.items() if any(item in row["text"] for item in items)
    }
    records = collect_records(results[queries.benchmark_contamination])
    assert (
        contaminated_ids
        == {row["doc_id"] for row in records if row["contaminated"]}
        != set()
    )


def test_shards_are_balanced_and_contain_each_document_once(results, sample):
    assignments_df = results[queries.shard_assignments]
    texts = sorted((doc_id, row["text"].encode()) for doc_id, row in sample.items())
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert values(assignments_df, "doc_id", "size", "text_crc32") == expected
    shard_sizes = [
        size for _, size in values(assignments_df.groupBy("shard").sum("size"))
    ]
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.01 * min(shard_sizes)


def test_whitened_embeddings_match_numpy_reference(results, sample_folder):
    table = pq.read_table(f"{sample_folder}/embeddings.parquet").to_pydict()
    rows = list(zip(table["vec_id"], table["embedding"]))
    assert_whitened_like_numpy(results[queries.whitened_embeddings], rows)


def test_cli_writes_query_result(spark, results, sample_folder, tmp_path):
    output_path = str(tmp_path / "chats")
    main(
        ["formatted_conversations", "--tables", sample_folder, "--output", output_path]
    )
    assert values(spark.read.parquet(output_path)) == values(
        results[queries.formatted_conversations]
    )


def test_empty_tables_return_empty_results_with_same_schema(spark, results, tmp_path):
    write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
    write_table(tmp_path, "benchmark", BENCHMARK_SCHEMA, [])
    conversations_schema = "conv_id bigint, turn bigint, role string, text string"
    write_table(tmp_path, "conversations", conversations_schema, [])
    write_table(tmp_path, "pages", PAGES_SCHEMA, [])
    pq.write_table(make_embedding_table([]), tmp_path / "embeddings.parquet")
    for query, result_df in run_all_queries(spark, str(tmp_path)).items():
        assert result_df.isEmpty()
        assert result_df.dtypes == results[query].dtypes
