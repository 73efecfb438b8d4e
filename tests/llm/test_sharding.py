import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from fundspark.llm import sharding
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_ids,
    random_text,
    collect_records,
)
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def weighed(spark):
    """Skewed, weighted documents: a third share one text, and most other texts appear twice."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n // 2, 5 + n // 2 % 40) for n in range(2000)),
    ]
    rows = with_ids(
        [*texts, *[random_text("hot", 25)] * 1000, random_text("long", 2000)]
    )
    rows += [(None, "no id"), (None, "no id"), rows[20]]
    return sharding.with_weights(make_documents_df(spark, rows, clashing=True))


def compute_shard_loads(rows):
    loads = Counter()
    for row in rows:
        loads[row["shard"]] += row["size"]
    return loads


@pytest.mark.usefixtures("as_if_large")
def test_shards_are_balanced_and_contiguous_and_only_oversized_group_is_split(
    weighed, tmp_path
):
    slot_map = sharding.rebalance(weighed, str(tmp_path), n_shards=8)
    sharded_df = sharding.with_shard_positions(
        sharding.assign_shards(weighed, slot_map)
    )
    rows = collect_records(sharded_df)
    assert len(rows) == weighed.count()
    assert all(row["size"] == len((row["text"] or "").encode()) + 1 for row in rows)
    assert max(compute_shard_loads(rows).values()) < 1.01 * min(
        compute_shard_loads(rows).values()
    )

    positions_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        positions_by_shard[row["shard"]].append(row["position"])
        shards_by_text[row["text"] or ""].add(row["shard"])
    assert sorted(positions_by_shard) == list(range(8))
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        random_text("hot", 25)
    ]
    assert len(shards_by_text[random_text("hot", 25)]) == 3
    assert all(
        row["is_parted"] == (row["text"] == random_text("hot", 25)) for row in rows
    )
    corpus.assert_clashing_columns_preserved(rows[0])
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(sharded_df))


def test_rebalance_limits_data_movement_and_retains_all_versions(
    spark, weighed, tmp_path
):
    slot_maps = [
        sharding.rebalance(weighed, str(tmp_path), n_shards)
        for n_shards in (8, 8, 9, 7)
    ]
    assert [slot_map.version for slot_map in slot_maps] == [1, 2, 3, 4]
    assert slot_maps[0].shards == slot_maps[1].shards
    before, scaled_up, scaled_down = (
        collect_records(sharding.assign_shards(weighed, m)) for m in slot_maps[1:]
    )
    moved_bytes = sum(
        a["size"] for a, b in zip(before, scaled_up) if a["shard"] != b["shard"]
    )
    assert moved_bytes < 1.2 * compute_shard_loads(before).total() / 9
    for rows, n_shards in ((scaled_up, 9), (scaled_down, 7)):
        assert len(compute_shard_loads(rows)) == n_shards
        assert max(compute_shard_loads(rows).values()) < 1.01 * min(
            compute_shard_loads(rows).values()
        )

    # An incomplete version left by an interrupted job is skipped.
    (tmp_path / "version=5").mkdir()
    assert sharding.read_slot_map(spark, str(tmp_path)) == slot_maps[3]
    assert sharding.read_slot_map(spark, str(tmp_path), version=1) == slot_maps[0]


def test_slot_and_shard_assignment_matches_reference_implementation(spark, tmp_path):
    texts = (random_text(i, i % 50) for i in range(300))
    weighted_df = sharding.with_weights(make_documents_df(spark, with_ids(texts)))
    slot_map = sharding.rebalance(
        weighted_df, str(tmp_path), n_shards=5, n_slots=64, tolerance=1
    )
    rows = collect_records(sharding.assign_shards(weighted_df, slot_map))
    slot_weights = Counter()
    for row in rows:
        slot_weights[row["group_hash"] % 64] += len(row["text"].encode()) + 1
    shard_loads, shard_by_slot = [0] * 5, {}
    for slot in sorted(slot_weights, key=lambda slot: (-slot_weights[slot], slot)):
        shard_by_slot[slot] = shard_loads.index(min(shard_loads))
        shard_loads[shard_by_slot[slot]] += slot_weights[slot]
    for row in rows:
        slot = row["group_hash"] % 64
        assert (row["virtual_slot"], row["shard"]) == (slot, shard_by_slot[slot])


def test_group_is_split_only_while_oversized_and_other_groups_keep_their_slots(
    spark, tmp_path
):
    texts = [*(f"text {i:03d}" for i in range(170)), *["the same"] * 30]
    weighted_df = sharding.with_weights(make_documents_df(spark, with_ids(texts)))
    for n_shards, expected in ((8, {"the same": 2}), (4, {})):
        slot_map = sharding.rebalance(weighted_df, str(tmp_path), n_shards, n_slots=32)
        rows = collect_records(sharding.assign_shards(weighted_df, slot_map))
        shard_counts = Counter(
            text for text, _ in {(row["text"], row["shard"]) for row in rows}
        )
        assert {
            text: count for text, count in shard_counts.items() if count > 1
        } == expected
        unsplit_rows = [row for row in rows if not row["is_parted"]]
        assert all(
            row["virtual_slot"] == row["group_hash"] % 32 for row in unsplit_rows
        )


def test_write_shards_partitions_output_by_shard(spark, weighed, tmp_path):
    slot_map = sharding.rebalance(weighed, str(tmp_path / "map"), n_shards=2)
    sharding.write_shards(
        sharding.assign_shards(weighed, slot_map), str(tmp_path / "out")
    )
    assert {path.name for path in Path(tmp_path, "out").glob("shard=*")} == {
        "shard=0",
        "shard=1",
    }
    assert spark.read.parquet(str(tmp_path / "out")).count() == weighed.count()
