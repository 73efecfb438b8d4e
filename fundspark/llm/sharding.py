"""Sharding over a fixed set of virtual slots, using only built-in Spark functions.

A record's slot is derived from its content and never changes. A persisted, versioned map assigns
each slot to a shard. Rebalancing updates that map, so only records in reassigned slots move.

Every row is assigned a shard, including duplicates and rows with a null id or text. Rows are never
split, so a row larger than the target shard size overfills its shard by the excess. Ties resolve to
the lowest slot and shard. Output columns overwrite existing columns of the same name, and an empty
table still produces a balanced map.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundspark.llm.rows import unique_column_name, text_or_empty
from fundspark.sources import files

_SLOT_MAP_SCHEMA = "n_shards int, shards array<int>, heavy_groups array<long>, piece_slots array<array<int>>"
# Heavy groups are salted by id into this many buckets, then packed into as few slots as possible.
NUM_SALT_BUCKETS = 1024
# A group in an overloaded slot is heavy if it exceeds this fraction of the target shard size.
# The threshold bounds the number of heavy groups.
_HEAVY_GROUP_FRACTION = 0.25


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map, with the slots of each heavy group's salt buckets.

    A group gets dedicated slots if its default slot would overload a shard. It spans multiple slots
    only while the group alone would overload a shard, as with a very large set of duplicates.
    """

    version: int
    n_shards: int
    shards: list[int]
    heavy_groups: list[int]
    piece_slots: list[list[int]]


def with_weights(documents: DataFrame) -> DataFrame:
    """Add the `size` and `group_hash` columns required by the other functions in this module.

    `size` is the text's length in UTF-8 bytes plus one. Identical texts form a group, with null
    treated as empty. A group stays on one shard unless it is too large to fit.
    """
    size = F.octet_length(text_or_empty()).cast("long") + 1
    return documents.withColumns(
        {"size": size, "group_hash": F.xxhash64(text_or_empty())}
    )


def rebalance(
    df: DataFrame,
    map_dir: str,
    n_shards: int,
    n_slots: int = 4096,
    tolerance: float = 0.005,
) -> SlotMap:
    """Compute slot weights and write the next version of the slot map to `map_dir`.

    Slots move from heavier to lighter shards only while their loads differ by more than `tolerance`
    times the target shard size. `n_slots` applies only to the first version. The driver collects
    one total per slot and one per salt bucket of each heavy group; there are fewer than four heavy
    groups per shard.
    """
    spark = df.sparkSession
    current_map = read_slot_map(spark, map_dir) or SlotMap(
        0, 0, [n_shards] * n_slots, [], []
    )
    n_slots = len(current_map.shards)
    if not 1 <= n_shards <= n_slots:
        raise ValueError(f"{n_slots} slots make 1 to {n_shards} shards, not {n_shards}")
    bytes_by_slot = dict(
        df.groupBy(_default_slot(n_slots)).agg(F.sum("size")).collect()
    )
    weights = [bytes_by_slot.get(slot, 0) for slot in range(n_slots)]
    target_size = sum(weights) / n_shards
    heavy_groups = _find_heavy_groups(df, weights, target_size)
    for group, bucket_sizes in heavy_groups.items():
        weights[group % n_slots] -= sum(bucket_sizes)

    prev_slots = dict(zip(current_map.heavy_groups, current_map.piece_slots))
    used_slots = {slot for group in heavy_groups for slot in prev_slots.get(group, ())}
    spare_slots = cycle(
        sorted(range(n_slots), key=lambda slot: (slot in used_slots, weights[slot]))
    )
    capacity = (1 + tolerance) * target_size
    bucket_slots = []
    for group, bucket_sizes in heavy_groups.items():
        bucket_slots.append(
            _assign_salt_buckets(
                bucket_sizes, prev_slots.get(group), capacity, spare_slots
            )
        )
        for slot, weight in zip(bucket_slots[-1], bucket_sizes):
            weights[slot] += weight

    shards = _balance_slots(
        current_map.shards, weights, n_shards, tolerance * target_size
    )
    version = max(_list_versions(spark, map_dir), default=0) + 1
    new_map = SlotMap(version, n_shards, shards, list(heavy_groups), bucket_slots)
    map_df = spark.range(1, numPartitions=1).select(
        _typed_literal(vars(new_map), _SLOT_MAP_SCHEMA).alias("map")
    )
    map_df.select("map.*").write.parquet(f"{map_dir}/version={version}")
    return new_map


def read_slot_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> SlotMap | None:
    """Read the given version, or the latest committed one. Return None if none exists."""
    for candidate in (
        [version] if version else sorted(_list_versions(spark, map_dir), reverse=True)
    ):
        path = f"{map_dir}/version={candidate}"
        if files.exists(spark, f"{path}/{files.SUCCESS_MARKER}"):
            return SlotMap(
                candidate, *spark.read.schema(_SLOT_MAP_SCHEMA).parquet(path).first()
            )
    return None


def assign_shards(df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add `virtual_slot`, `shard` and `is_parted` (the group spans shards) without a shuffle."""
    heavy_groups = _typed_literal(slot_map.heavy_groups, "array<long>")
    heavy_index = (F.array_position(heavy_groups, F.col("group_hash")) - 1).cast("int")
    salted_slot = F.get(
        F.get(_typed_literal(slot_map.piece_slots, "array<array<int>>"), heavy_index),
        _salt_bucket(),
    )
    slot = F.coalesce(salted_slot, _default_slot(len(slot_map.shards)))
    spans_shards = [
        len({slot_map.shards[slot] for slot in slots}) > 1
        for slots in slot_map.piece_slots
    ]
    return df.withColumns(
        {
            "virtual_slot": slot,
            "shard": F.get(_typed_literal(slot_map.shards, "array<int>"), slot),
            "is_parted": F.get(
                _typed_literal(spans_shards, "array<boolean>"), heavy_index
            ).eqNullSafe(True),
        }
    )


def with_shard_positions(sharded_df: DataFrame, n_buckets: int = 1024) -> DataFrame:
    """Add `position`, a contiguous zero-based row index within each shard, in pseudorandom order.

    Each shard is hashed by id into `n_buckets` buckets that are numbered independently and then
    offset, so no task sorts an entire shard. Duplicate rows get consecutive positions.
    """
    key_col = unique_column_name(sharded_df, "cell")
    offset_col = unique_column_name(sharded_df, "rows_before")
    bucket = F.pmod(F.xxhash64("doc_id", "group_hash"), F.lit(n_buckets))
    bucketed_df = sharded_df.withColumn(
        key_col, F.struct("shard", bucket.alias("lane"))
    )
    shard_window = Window.partitionBy(f"{key_col}.shard").orderBy(f"{key_col}.lane")
    offsets_df = (
        bucketed_df.groupBy(key_col)
        .count()
        .select(
            key_col,
            (F.sum("count").over(shard_window) - F.col("count")).alias(offset_col),
        )
    )
    row_in_bucket = F.row_number().over(
        Window.partitionBy(key_col).orderBy("doc_id", "group_hash")
    )
    numbered_df = bucketed_df.join(offsets_df, key_col).withColumn(
        "position", F.col(offset_col) + row_in_bucket - 1
    )
    return numbered_df.drop(key_col, offset_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by `shard`. Large shards are split across tasks."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _list_versions(spark: SparkSession, map_dir: str) -> list[int]:
    name_parts = (name.partition("=") for name in files.list_names(spark, map_dir))
    return [int(value) for key, _, value in name_parts if key == "version"]


def _default_slot(n_slots: int) -> Column:
    return F.pmod("group_hash", F.lit(n_slots)).cast("int")


def _salt_bucket() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(NUM_SALT_BUCKETS)).cast("int")


def _find_heavy_groups(
    df: DataFrame, weights: list[int], target_size: float
) -> dict[int, list[int]]:
    """Return bytes per salt bucket for each heavy group in an overloaded slot, ordered by hash."""
    overloaded_slots = [
        slot for slot, weight in enumerate(weights) if weight > target_size
    ]
    if not overloaded_slots:
        return {}
    bucket_sizes_df = (
        df.where(_default_slot(len(weights)).isin(overloaded_slots))
        .groupBy("group_hash", _salt_bucket())
        .agg(F.sum("size").alias("bytes"))
        .withColumn("total", F.sum("bytes").over(Window.partitionBy("group_hash")))
        .where(F.col("total") > _HEAVY_GROUP_FRACTION * target_size)
    )
    sizes_by_group = defaultdict(lambda: [0] * NUM_SALT_BUCKETS)
    for group, bucket, size, _ in sorted(bucket_sizes_df.collect()):
        sizes_by_group[group][bucket] = size
    return dict(sizes_by_group)


def _assign_salt_buckets(
    sizes: list[int],
    prev_slots: list[int] | None,
    capacity: float,
    spare_slots: Iterator[int],
) -> list[int]:
    """Assign each salt bucket of a heavy group to a slot.

    A bucket keeps its previous slot if it fits within `capacity`. Otherwise it goes to the group's
    least-loaded slot, or to a spare slot if the group needs another.
    """
    nonempty_buckets = sorted(
        filter(sizes.__getitem__, range(NUM_SALT_BUCKETS)),
        key=lambda bucket: -sizes[bucket],
    )
    loads, assignments = Counter(), {}
    min_slots = min(math.ceil(sum(sizes) / capacity), len(nonempty_buckets))
    for bucket in nonempty_buckets if prev_slots else ():
        slot = prev_slots[bucket]
        if (
            loads[slot] + sizes[bucket] <= capacity
            if slot in loads
            else len(loads) < min_slots
        ):
            assignments[bucket] = slot
            loads[slot] += sizes[bucket]
    for bucket in (bucket for bucket in nonempty_buckets if bucket not in assignments):
        lightest_slot = min(loads, key=loads.get, default=None)
        can_reuse_slot = (
            len(loads) >= min_slots and loads[lightest_slot] + sizes[bucket] <= capacity
        )
        assignments[bucket] = lightest_slot if can_reuse_slot else next(spare_slots)
        loads[assignments[bucket]] += sizes[bucket]
    group_slots = sorted(loads)
    return [
        assignments.get(bucket, group_slots[bucket % len(group_slots)])
        for bucket in range(NUM_SALT_BUCKETS)
    ]


def _balance_slots(
    prev_shards: Sequence[int],
    weights: Sequence[int],
    n_shards: int,
    max_imbalance: float,
) -> list[int]:
    """Keep assignments to existing shards, place unassigned slots, then even out shard loads."""
    shards, loads = list(prev_shards), [0] * n_shards
    for shard, weight in zip(shards, weights):
        if shard < n_shards:
            loads[shard] += weight
    unassigned_slots = [slot for slot, shard in enumerate(shards) if shard >= n_shards]
    for slot in sorted(unassigned_slots, key=lambda slot: -weights[slot]):
        shards[slot] = loads.index(min(loads)) if weights[slot] else slot % n_shards
        loads[shards[slot]] += weights[slot]

    load_floor = sum(loads) / n_shards - max_imbalance / 2
    while max(loads) - (min_load := min(loads)) > max_imbalance:
        # Half the reduction in the sum of squared loads if the slot moves to the lightest shard.
        gains = [
            weight * (loads[shard] - min_load - weight)
            for shard, weight in zip(shards, weights)
        ]
        if max(gains) <= 0:
            break
        # Prefer moves that do not underfill the source shard, which would force another move.
        priorities = [
            (gain > 0 and loads[shard] - weight >= load_floor, gain)
            for shard, weight, gain in zip(shards, weights, gains)
        ]
        slot, lightest_shard = priorities.index(max(priorities)), loads.index(min_load)
        loads[shards[slot]] -= weights[slot]
        loads[lightest_shard] += weights[slot]
        shards[slot] = lightest_shard
    return shards
