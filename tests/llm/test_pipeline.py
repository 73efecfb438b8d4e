from unittest import mock

import numpy as np
import pytest

import corpus_pipeline
from fundspark.session import pin
from tests.llm import corpus
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    make_documents_df,
    random_text,
    collect_records,
    write_table,
)


def test_each_stage_drops_expected_documents_from_previous_output(
    spark, tmp_path, encode
):
    item = random_text("item", 30)
    original = random_text("original", 200)
    rows = [
        (n, f"{random_text(n, 60, lang)}\nfooter", lang)
        for n, lang in enumerate(["aa", "bb"] * 6)
    ]
    rows += [
        (20, None, "aa"),
        (21, "", None),
        (22, "12 34", "bb"),
        (23, random_text("long", 5000), None),
    ]
    rows += [(n, random_text("copied"), "aa") for n in range(30, 45)]
    rows += [(50, original, "aa"), (50, original, "aa"), (51, f"{original} end", "aa")]
    rows += [
        (None, random_text("no id"), "aa"),
        (60, f"{random_text(60)}\n{item}", "aa"),
    ]
    write_table(tmp_path, "benchmark", BENCHMARK_SCHEMA, [(1, item)])
    rows_with_n_chars = [(*row, None, len(row[1] or "")) for row in rows]
    docs_df = make_documents_df(spark, rows_with_n_chars, clashing=True)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    stage_outputs = []

    def capture_stage_output(df):
        stage_outputs.append(pin(df))
        return stage_outputs[-1]

    with mock.patch.object(corpus_pipeline, "pin", capture_stage_output):
        packed_pieces = collect_records(corpus_pipeline.run(spark, str(tmp_path)))

    remaining_ids = {row[0] for row in rows}
    dropped_ids_by_stage = []
    for stage_df in stage_outputs[:-1]:
        assert stage_df.dtypes == docs_df.dtypes
        records = collect_records(stage_df)
        corpus.assert_clashing_columns_preserved(records[0])
        dropped_ids_by_stage.append(remaining_ids - {row["doc_id"] for row in records})
        remaining_ids -= dropped_ids_by_stage[-1]
    assert dropped_ids_by_stage == [{20, 21, 22}, set(range(31, 45)), {51, None}, {60}]

    assert len(records) == len(remaining_ids)
    assert [row["doc_id"] for row in records if "footer" in row["text"]] == [0]
    for row in records:
        pieces = sorted(
            (p["piece"], p["ids"])
            for p in packed_pieces
            if p["doc_id"] == row["doc_id"]
        )
        token_ids = np.frombuffer(
            b"".join(id_bytes for _, id_bytes in pieces), "<u2"
        ).tolist()
        assert (token_ids, row["n_chars"]) == (encode(row["text"], 0), len(row["text"]))


def test_keeps_one_document_per_near_duplicate_group_of_any_size(spark):
    rows = []
    for group_size in (9, 20, 200):
        lines = [random_text(f"{group_size} {i}", 20) for i in range(30)]
        for variant in range(group_size):
            edited_lines = lines.copy()
            edited_lines[variant % 30] += f" edit{variant}"
            rows.append((1000 * group_size + variant, "\n".join(edited_lines)))
    line_deduped_df = pin(
        corpus_pipeline.drop_repeated_lines(spark, make_documents_df(spark, rows), "")
    )
    records = collect_records(
        corpus_pipeline.drop_near_duplicates(spark, line_deduped_df, "")
    )
    assert sorted((row["doc_id"], row["text"]) for row in records) == [
        rows[0],
        rows[9],
        rows[29],
    ]


def test_rejects_corpus_without_language_labels(spark):
    with pytest.raises(ValueError, match="no language was learned"):
        corpus_pipeline.keep_known_languages(
            spark, make_documents_df(spark, [(1, random_text(1))]), ""
        )


def test_empty_corpus_writes_empty_output(spark, tmp_path):
    write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
    write_table(tmp_path, "benchmark", BENCHMARK_SCHEMA, [(1, random_text("item"))])
    corpus_pipeline.write_sequences(spark, str(tmp_path), str(tmp_path / "sequences"))
    sequences_df = spark.read.parquet(str(tmp_path / "sequences"))
    assert sequences_df.isEmpty() and "ids" in sequences_df.columns
