import itertools
import random
from unittest import mock

import numpy as np
import pytest

from fundspark.llm import near_duplicates
from fundspark.llm.arrays import intersection_sizes
from fundspark.llm.components import connected_components
from fundspark.llm.linking import compare_with_pivots
from fundspark.llm.minhash import MinHasher, SimilarityConfig
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    collect_records,
    random_words,
)
from tests.support import make_df, values

SIMILARITY_CONFIG = SimilarityConfig(shingle_words=3, min_percent=85)


def least_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(rows, config):
    shingle_sets = {}
    shingle_size = config.shingle_words
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(
            shingle_sets.items(), 2
        )
        if a and 100 * len(a & b) >= config.min_percent * len(a | b)
    ]
    group_ids = least_reachable(shingle_sets, edges)
    return sorted(
        (doc, len(shingle_sets[doc]), group_ids[doc], doc == group_ids[doc])
        for doc in shingle_sets
    )


def generate_near_duplicates(seed, count, length, max_edits):
    rng = random.Random(seed)
    base_words = random_words(seed, length)
    for variant in range(count):
        edit_positions = rng.sample(range(length), rng.randint(0, max_edits))
        yield " ".join(
            f"x{variant}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )


def with_random_ids(texts):
    return list(zip(random.Random(1).sample(range(-50, 10**6), len(texts)), texts))


def test_groups_match_brute_force_with_edge_cases_chains_and_threshold_ties(spark):
    long_doc_words = random_words("long", 30_000)
    chain_words = random_words("river", 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc_words),
        " ".join(long_doc_words[:28_000]),
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 6)]
    # Sharing 17 of 20 shingles is exactly at the 85% threshold; 16 of 20 is below it.
    texts += [
        random_text("tie", 22),
        random_text("tie", 19),
        random_text("under", 22),
        random_text("under", 18),
    ]
    texts += [
        text for seed in range(20) for text in generate_near_duplicates(seed, 5, 80, 4)
    ]
    rows = with_random_ids([*texts, *[random_text("hot")] * 80])
    groups_df = near_duplicates.find_duplicate_groups(
        make_documents_df(spark, rows, clashing=True), SIMILARITY_CONFIG
    )
    assert values(groups_df.drop("n_rows", "digest")) == brute_force(
        rows, SIMILARITY_CONFIG
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_bucket_with_shared_passage_is_regrouped_without_losing_matches(spark):
    passage = random_text("passage", 100)
    texts = [f"{passage} {random_text(seed, 25)}" for seed in range(120)]
    texts += [f"{text} more" for text in texts[::10]]
    rows = with_random_ids([*texts, *generate_near_duplicates("few", 6, 80, 4)])
    regroup_patch = mock.patch.object(
        near_duplicates,
        "_by_rarest_shingles",
        wraps=near_duplicates._by_rarest_shingles,
    )
    with regroup_patch as spy:
        groups_df = near_duplicates.find_duplicate_groups(
            make_documents_df(spark, rows), SIMILARITY_CONFIG, block_rows=8
        )
    assert spy.called
    assert values(groups_df.drop("n_rows", "digest")) == brute_force(
        rows, SIMILARITY_CONFIG
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text("kept", 200)
    rows = [
        (5, text),
        (5, text),
        (9, f"{text} end"),
        (None, text),
        (7, None),
        (8, None),
    ]
    rows += [(3, random_text("short", 9)), (3, random_text("longer", 30))]
    docs_df = make_documents_df(spark, rows, clashing=True)
    deduped_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    records = collect_records(deduped_df)
    assert sorted(row["doc_id"] for row in records) == [3, 5, 7, 8]
    assert {row["text"] for row in records} == {text, None, random_text("longer", 30)}
    corpus.assert_clashing_columns_preserved(records[0])


def test_tiled_comparison_matches_all_pairs_components_with_fewer_edges(spark):
    positions = dict(enumerate(random.Random(4).choices(range(250), k=150)))

    def are_close(left, right):
        return (
            abs(
                np.subtract.outer(
                    [feature[0] for feature in left], [feature[0] for feature in right]
                )
            )
            <= 3
        )

    members_df = make_df(
        spark,
        "group bigint, doc_id bigint, pivot bigint",
        [(1, n, 0) for n in positions],
    )
    features = [(doc_id, bytes([position])) for doc_id, position in positions.items()]
    features = spark.createDataFrame(features, "doc_id long, feature binary")
    groups = compare_with_pivots(members_df, features, are_close, block_rows=40)
    edges = values(groups.core_links().union(groups.tile_links()))
    pairs = itertools.combinations(positions, 2)
    close_pairs = [(a, b) for a, b in pairs if abs(positions[a] - positions[b]) <= 3]
    assert least_reachable(positions, edges) == least_reachable(positions, close_pairs)
    assert len(edges) < len(close_pairs)


def test_connected_components_handles_chains_hubs_self_loops_and_duplicate_edges(spark):
    chain = random.Random(7).sample(range(40), 40)
    edges = [*itertools.pairwise(chain), *((999, spoke) for spoke in range(500, 530))]
    edges_df = make_df(
        spark, "a bigint, b bigint", [*edges, *edges, (77, 77), (None, 5)]
    )
    nodes = {node for edge in edges for node in edge}
    assert dict(values(connected_components(edges_df))) == least_reachable(nodes, edges)


def test_pairs_at_threshold_share_an_lsh_band_and_pass_signature_check():
    hasher = MinHasher(SIMILARITY_CONFIG)
    rng = np.random.default_rng(3)
    agreement_rates = []
    for _ in range(300):
        union = rng.integers(0, 1 << 64, 200, np.uint64)
        (bands, signature), (other_bands, other_signature) = hasher.sign(
            union[15:]
        ), hasher.sign(union[:-15])
        assert set(bands) & set(other_bands)
        assert hasher.signatures_agree([signature], [other_signature]).item()
        agreement_rates.append(
            np.mean([a == b for a, b in zip(signature, other_signature)])
        )
    assert np.mean(agreement_rates) == pytest.approx(0.85, abs=0.01)
    assert not hasher.signatures_agree([signature], [hasher.sign(union[:60])[1]]).item()


def test_intersection_sizes_are_exact_across_column_blocks():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 90, size)) for size in (0, 1, 30, 60, 200)]
    with mock.patch("fundspark.llm.arrays._MATRIX_CELLS", 35):
        sizes = intersection_sizes(sets, sets[1:])
    assert sizes.tolist() == [[len(set(a) & set(b)) for b in sets[1:]] for a in sets]
