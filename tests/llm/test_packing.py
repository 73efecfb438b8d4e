import itertools
import random
from functools import cache
from operator import itemgetter

import numpy as np
import pytest

from fundspark.llm import bin_completion, packing
from fundspark.llm.queries import load_word_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_ids,
    random_text,
    collect_records,
)
from tests.support import make_df, values

LENGTHS_SCHEMA = "doc_id bigint, piece int, length bigint, sequence_id string"


def min_bin_count(lengths, capacity):
    @cache
    def min_extra_bins(remaining, free_space):
        options = (
            (length > free_space, remaining[:i] + remaining[i + 1 :], length)
            for i, length in enumerate(remaining)
        )
        counts = (
            opens_bin
            + min_extra_bins(rest, (capacity if opens_bin else free_space) - n)
            for opens_bin, rest, n in options
        )
        return min(counts, default=0)

    return min_extra_bins(tuple(sorted(lengths)), 0)


def collect_sequences(packed_pieces, capacity):
    sorted_pieces = sorted(packed_pieces, key=itemgetter("sequence_id", "offset"))
    sequences = [
        list(group)
        for _, group in itertools.groupby(sorted_pieces, itemgetter("sequence_id"))
    ]
    for pieces in sequences:
        end_offsets = list(itertools.accumulate(piece["length"] for piece in pieces))
        assert [piece["offset"] for piece in pieces] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] <= capacity
    return sequences


def test_bin_completion_is_optimal_and_improves_on_best_fit():
    rng, n_improved = random.Random(6), 0
    for _ in range(300):
        lengths = rng.choices(range(rng.choice([5, 18]), rng.choice([45, 70])), k=9)
        initial_bins = bin_completion.best_fit_decreasing(lengths, 100)
        bins = bin_completion.improve_packing(lengths, 100, initial_bins, steps=10**6)
        assert sorted(item for items in bins for item in items) == list(range(9))
        assert all(sum(lengths[item] for item in items) <= 100 for items in bins)
        assert len(bins) == min_bin_count(lengths, 100)
        assert bin_completion.bin_count_lower_bound(lengths, 100) <= len(bins)
        n_improved += len(bins) < len(initial_bins)
    assert n_improved > 5


def test_returns_initial_packing_when_step_budget_is_exhausted():
    lengths = [40, 40, 30, 30, 30, 30]
    initial_bins = bin_completion.best_fit_decreasing(lengths, 100)
    assert (
        bin_completion.improve_packing(lengths, 100, initial_bins, steps=3)
        == initial_bins
    )
    assert (
        len(initial_bins),
        len(bin_completion.improve_packing(lengths, 100, initial_bins, steps=100)),
    ) == (3, 2)


def test_packed_sequences_preserve_all_document_tokens(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, seed) for seed in range(1, 40)),
        random_text("long", 3000),
    ]
    rows = [*with_ids([*texts, "a " * 63, "a " * 64]), (None, "no id"), (4, "one")]
    pieces_df = packing.tokenize_and_split(
        make_documents_df(spark, rows, clashing=True), load_word_vocabulary(0), 64
    )
    packed_df = packing.pack_pieces(pieces_df, 64, pool_size=48)
    records = collect_records(packed_df)

    expected = [
        (doc_id, start // 64, start, token_ids[start : start + 64])
        for doc_id, text in rows
        for token_ids in [encode(text, 0)]
        for start in range(0, len(token_ids), 64)
    ]
    actual = [
        (
            row["doc_id"],
            row["piece"],
            row["start"],
            np.frombuffer(row["ids"], "<u2").tolist(),
        )
        for row in records
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    sequences = collect_sequences(records, 64)
    assert (
        len(sequences)
        <= len(
            bin_completion.best_fit_decreasing([row["length"] for row in records], 64)
        )
        + 1
    )
    assembled = sorted(
        row["ids"] for row in collect_records(packing.assemble_sequences(packed_df))
    )
    assert assembled == sorted(
        b"".join(piece["ids"] for piece in sequence) for sequence in sequences
    )


def test_pooled_packing_beats_best_fit_and_is_independent_of_partitioning(spark):
    lengths = random.Random(8).choices(range(400, 900), k=1500)
    pieces_df = make_df(
        spark,
        LENGTHS_SCHEMA,
        [(n, 0, length, "old") for n, length in enumerate(lengths)],
    )
    packed_df, repartitioned_packed_df = (
        packing.pack_pieces(df, pool_size=500)
        for df in (pieces_df, pieces_df.repartition(3))
    )
    assert values(packed_df) == values(repartitioned_packed_df)
    assert len(collect_sequences(collect_records(packed_df), 2048)) < len(
        bin_completion.best_fit_decreasing(lengths, 2048)
    )


@pytest.mark.parametrize(("steps", "sequences", "gap"), [(0, 3, 1), (None, 2, 0)])
def test_pool_gap_reports_truncated_search(spark, steps, sequences, gap):
    lengths = [40, 40, 30, 30, 30, 30]
    pieces_df = make_df(
        spark, LENGTHS_SCHEMA, [(n, 0, length) for n, length in enumerate(lengths)]
    )
    packed_df = packing.pack_pieces(pieces_df, 100, steps_per_piece=steps)
    assert values(
        packed_df.selectExpr("count(DISTINCT sequence_id)", "max(pool_gap)")
    ) == [(sequences, gap)]


def test_rejects_pieces_with_oversized_or_null_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            make_df(spark, LENGTHS_SCHEMA, [(1, 0, 65), (2, 0, None), (3, 0, 64)]), 64
        )
