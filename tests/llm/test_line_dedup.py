import random
from collections import Counter

import pytest

from fundspark.llm import line_dedup
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    with_ids,
    collect_records,
)
from tests.support import values


def brute_force(rows, min_documents, min_chars, keep_first):
    def normalize(line):
        return line.encode().strip().lower().decode()

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in rows}
    doc_counts = Counter(
        key for lines in lines_by_doc.values() for key in set(map(normalize, lines))
    )
    seen, result = set(), {}
    for doc_id, lines in sorted(lines_by_doc.items()):
        kept_lines = []
        for line in lines:
            is_frequent = (
                len(normalize(line)) >= min_chars
                and doc_counts[normalize(line)] >= min_documents
            )
            if not is_frequent or keep_first and normalize(line) not in seen:
                kept_lines.append(line)
            seen.add(normalize(line))
        result[doc_id] = (
            "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return result


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    line_pool = [f"line {n}" for n in range(40)] + [
        "hot",
        " HOT\r",
        "\x0bHot",
        "é",
        "É",
        "",
    ] * 6
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 20))) for _ in range(70)]
    long_text = "\n".join(f"own {i}\nhot" for i in range(400))
    return with_ids([*EDGE_CASE_TEXTS, *texts, long_text], first=-20)


@pytest.mark.usefixtures("as_if_large", "tiny_batches")
@pytest.mark.parametrize("rule", [(10, 1, False), (3, 2, True)])
def test_dedup_matches_brute_force_across_batch_and_task_boundaries(spark, rows, rule):
    docs_df = make_documents_df(spark, rows, clashing=True)
    records_by_id = collect_by_doc_id(
        line_dedup.apply_bitmaps(docs_df, line_dedup.build_keep_bitmaps(docs_df, *rule))
    )
    actual = {
        doc_id: (row["text"] or "", row["n_lines"], row["n_dropped"])
        for doc_id, row in records_by_id.items()
    }
    assert actual == brute_force(rows, *rule)
    assert records_by_id[-20]["text"] is None
    corpus.assert_clashing_columns_preserved(records_by_id[0])


@pytest.mark.usefixtures("tiny_batches")
def test_duplicate_and_null_ids_count_as_one_document(spark):
    rows = [
        *[(1, "a\nb")] * 20,
        (None, "b\nc"),
        (None, "c\nd"),
        (2, "a"),
        (3, ""),
        (4, None),
    ]
    docs_df = make_documents_df(spark, rows)
    bitmaps_df = line_dedup.build_keep_bitmaps(
        docs_df, min_documents=2, keep_first=True
    )
    deduped_df = line_dedup.remove_lines(docs_df, bitmaps_df)
    assert deduped_df.columns == docs_df.columns
    expected = [*[(1, "a")] * 20, (3, ""), (4, None), (None, "b\nc"), (None, "c\nd")]
    assert values(deduped_df, "doc_id", "text") == expected


def test_bitmaps_are_compact_and_only_built_for_documents_with_dropped_lines(spark):
    docs_df = make_documents_df(spark, [(1, "x\n" * 20_000 + "y"), (2, "x"), (3, "z")])
    bitmaps_by_id = {
        row["key"]["doc_id"]: row
        for row in collect_records(line_dedup.build_keep_bitmaps(docs_df, 2))
    }
    assert {doc_id: row["n_dropped"] for doc_id, row in bitmaps_by_id.items()} == {
        1: 20_000,
        2: 1,
    }
    assert len(bitmaps_by_id[1]["bitmap"]) < 40


@pytest.mark.parametrize(
    ("n_chars", "expected"),
    [
        ("int(length(text))", [1, 3]),
        ("99L", [99, 99]),
        ("string(length(text))", ["3", "3"]),
    ],
)
def test_n_chars_is_updated_only_when_it_holds_numeric_text_length(
    spark, n_chars, expected
):
    docs_df = make_documents_df(spark, [(1, "a\nb"), (2, "a\nc")]).select(
        "doc_id", "text"
    )
    bitmaps_df = line_dedup.build_keep_bitmaps(
        docs_df, min_documents=2, keep_first=True
    )
    assert line_dedup.remove_lines(docs_df, bitmaps_df).columns == docs_df.columns
    with_n_chars_df = docs_df.selectExpr("*", f"{n_chars} AS n_chars")
    deduped_df = line_dedup.remove_lines(with_n_chars_df, bitmaps_df)
    assert (deduped_df.dtypes, values(deduped_df, "n_chars")) == (
        with_n_chars_df.dtypes,
        list(zip(expected)),
    )
