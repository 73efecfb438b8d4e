import random

import pytest

from fundspark.llm import decontamination
from fundspark.llm.tiling import greedy_string_tiling
from tests.llm import corpus
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_ids,
    random_text,
    collect_records,
    random_words,
)
from tests.support import make_df, values


def brute_force(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def match_length(i, j):
        matches = (
            a is not None and a == b
            for a, b in zip([*item[i:], None], [*text[j:], None])
        )
        return list(matches).index(False)

    while item and text:
        positions = ((i, j) for i in range(len(item)) for j in range(len(text)))
        neg_length, i, j = min((-match_length(i, j), i, j) for i, j in positions)
        if -neg_length < min_match:
            break
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length] = text[j : j - neg_length] = [None] * -neg_length
    return tiles


def test_greedy_string_tiling_matches_brute_force():
    rng = random.Random(9)
    for _ in range(200):
        item, text = (
            rng.choices(range(rng.randint(1, 3)), k=rng.randint(0, 25)) for _ in "ab"
        )
        min_match = rng.randint(1, 4)
        assert greedy_string_tiling(item, text, min_match) == brute_force(
            item, text, min_match
        )


def test_detects_copied_reordered_and_scattered_items(spark):
    item = random_words("item", 40)
    chunks = [" ".join(item[start : start + 5]) for start in range(0, 40, 5)]
    contaminated_texts = {
        1: f"{random_text(1, 30_000)} {' '.join(item)} {random_text(2)}",
        2: "\n".join(reversed(chunks)).upper(),
        3: " ".join(
            f"{random_text(i, 9)} “{chunk}”," for i, chunk in enumerate(chunks[:6])
        ),
        4: " ".join(item[:20]),
        5: "他说天气今天非常好吧",
        None: " ".join(item),
    }
    clean_rows = with_ids(
        [*EDGE_CASE_TEXTS, random_text(7), " ".join(item[:19]), f"{chunks[0]} x " * 20],
        first=10,
    )
    rows = [
        *contaminated_texts.items(),
        (4, contaminated_texts[4]),
        (4, "another text"),
        *clean_rows,
    ]
    items = [(7, " ".join(item))] * 2 + [
        (8, None),
        (9, ""),
        (10, "one"),
        (None, "天气今天非常好"),
    ]
    docs_df = make_documents_df(spark, rows, clashing=True)
    leaks_df = decontamination.find_leaks(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, items)
    )

    assert values(leaks_df, "doc_id", "item_id", "coverage") == [
        (1, 7, 1.0),
        (2, 7, 1.0),
        (3, 7, 0.75),
        (4, 7, 0.5),
        (5, None, 1.0),
        (None, 7, 1.0),
    ]
    assert values(leaks_df.where("doc_id = 1"), "tiles") == [([(0, 30_000, 40)],)]
    marked_records = collect_records(
        decontamination.mark_contamination(docs_df, leaks_df)
    )
    assert (
        len(marked_records),
        sum(row["contaminated"] for row in marked_records),
    ) == (len(rows), 7)
    corpus.assert_clashing_columns_preserved(marked_records[0])
    clean_df = decontamination.drop_contaminated(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id", "text") == [(4, "another text"), *clean_rows]


@pytest.mark.usefixtures("as_if_large", "tiny_batches")
def test_leaks_match_brute_force_for_items_with_shared_template(spark):
    rng = random.Random(4)
    template = random_words("template", 9)
    items = [
        template + random_words(f"item {n}", rng.choice([2, 9, 10, 16]))
        for n in range(24)
    ]
    texts = []
    for item in items:
        cuts = sorted(rng.sample(range(len(item) + 1), 2))
        texts.append(
            item[cuts[1] :] + ["between"] + item[: cuts[0]] + rng.choice([[], template])
        )
    expected = [
        (doc_id, item_id, n_covered / len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if 2 * (n_covered := sum(tile[2] for tile in brute_force(item, text, 4)))
        >= len(item)
    ]
    docs, benchmark = (
        with_ids(map(" ".join, word_lists)) for word_lists in (texts, items)
    )
    docs = make_documents_df(spark, docs)
    benchmark = make_df(spark, BENCHMARK_SCHEMA, benchmark)
    leaks_df = decontamination.find_leaks(docs, benchmark, itemised=True)
    assert values(leaks_df, "doc_id", "item_id", "coverage") == expected

    aggregated_leaks_df = decontamination.find_leaks(docs, benchmark)
    marked_df = decontamination.mark_contamination(docs, aggregated_leaks_df)
    coverages_by_doc = [
        [coverage for doc_id, _, coverage in expected if doc_id == n]
        for n in range(len(texts))
    ]
    assert values(marked_df, "doc_id", "contaminated", "n_items", "coverage") == [
        (n, bool(coverages), len(coverages), max(coverages, default=0.0))
        for n, coverages in enumerate(coverages_by_doc)
    ]
    assert aggregated_leaks_df.count() < len(expected)


def test_detects_long_verbatim_passage_regardless_of_item_length(spark):
    short_item = random_words("short", 59)
    long_item = random_words("long", 250)
    phrases = [
        word
        for start in range(0, 100, 10)
        for word in [*long_item[start : start + 4], "and"]
    ]
    passages = [
        short_item[10:39],
        long_item[70:170],
        long_item[-20:],
        long_item[-19:],
        phrases,
    ]
    texts = (
        f"{random_text(1)} {' '.join(passage)} {random_text(2)}" for passage in passages
    )
    docs_df = make_documents_df(spark, with_ids(texts))
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, with_ids(map(" ".join, [short_item, long_item]))
    )
    leaks_df = decontamination.find_leaks(docs_df, benchmark_df)
    assert values(leaks_df, "doc_id", "item_id", "coverage") == [
        (0, 0, 29 / 59),
        (1, 1, 100 / 250),
        (2, 1, 20 / 250),
    ]
    assert values(decontamination.drop_contaminated(docs_df, leaks_df), "doc_id") == [
        (3,),
        (4,),
    ]


def test_shared_passage_matches_every_item_containing_it(spark):
    items = with_ids(
        f"{random_text('shared', 25)} {random_text(seed, 80)}" for seed in range(24)
    )
    docs_df = make_documents_df(spark, with_ids([random_text("shared", 25)]))
    leaks_df = decontamination.find_leaks(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, items), itemised=True
    )
    assert values(leaks_df, "item_id") == [(item_id,) for item_id, _ in items]


def test_shared_prompt_does_not_cause_row_explosion(spark):
    prompt = random_text("shared", 25)
    items = with_ids(
        f"{prompt} own{n} {random_text(n, 9 + n % 7)}" for n in range(2000)
    )
    texts = [f"{random_text(f'text {n}', 5)} {prompt}" for n in range(1999)]
    docs_df = make_documents_df(spark, with_ids([*texts, items[3][1]]))
    leaks_df = decontamination.find_leaks(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert leaks_df.count() == 2001
    marked_df = decontamination.mark_contamination(docs_df, leaks_df)
    assert values(marked_df.groupBy("n_items", "coverage").count()) == [
        (2000, 1.0, 1),
        (2000, 25 / 35, 1999),
    ]
