"""Pack documents into training sequences, splitting only those longer than one sequence."""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.llm import bin_completion
from fundspark.llm.arrays import releasing_memory, iter_values
from fundspark.llm.rows import left_join_as_struct, text_bytes, unique_column_name
from fundspark.llm.tokens import Vocabulary
from fundspark.session import checkpoint_with_metrics

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "key long, length long, sequence_id long, offset long, reopened boolean, pool_gap long"
_OUTPUT_BATCH_SIZE = 1024
# A pool carries at most 1 in N of its pieces into the next pass, which bounds the number of passes.
_REPACK_ONE_IN = 8


def tokenize_and_split(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document, including the end token, and split it every `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and the binary token `ids`. A null or
    empty text yields only the end token. Each row is treated as a separate document, even if its
    id is null or duplicated.
    """
    id_bytes = vocabulary.id_bytes
    get_encoder = vocabulary.share(documents.sparkSession)

    @releasing_memory
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces = get_encoder(), []
        for batch in batches:
            encoded = encoder.encode(iter_values(batch["text"]))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                for piece_index, start in enumerate(
                    range(0, len(ids) // id_bytes, capacity)
                ):
                    chunk = ids[start * id_bytes : (start + capacity) * id_bytes]
                    pieces.append(
                        (doc_id, piece_index, start, len(chunk) // id_bytes, chunk)
                    )
                if len(pieces) >= _OUTPUT_BATCH_SIZE:
                    yield _build_piece_batch(pieces)
                    pieces = []
        if pieces:
            yield _build_piece_batch(pieces)

    texts = documents.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def _build_piece_batch(pieces: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    columns = [pa.array(values, dtype) for values, dtype in zip(zip(*pieces), types)]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    pool_size: int = 8192,
    steps_per_piece: int | None = 50,
) -> DataFrame:
    """Bin-pack pieces into sequences, adding each piece's `sequence_id` and contiguous `offset`.

    Pieces are hash-partitioned into pools of about `pool_size`; their lengths are shuffled to the
    pools, not their token ids. Each pool starts from best-fit decreasing and is improved by bin
    completion until it is provably optimal or has used `steps_per_piece` search steps per piece
    (None means no limit). Its least-filled sequences are then repacked with those of other pools,
    until one pool remains. A third column, `pool_gap`, is the number of sequences by which the
    piece's final pool exceeds its lower bound; 0 proves that pool optimal.

    Pieces of equal length are ordered by a hash of `doc_id` and `piece`, so the result does not
    depend on partitioning.
    """
    key_col = unique_column_name(pieces, "piece_key")
    pieces, metrics = checkpoint_with_metrics(
        pieces.withColumn(key_col, F.monotonically_increasing_id()),
        waiting=F.count("*"),
        misfits=F.count_if(
            ~F.coalesce(F.col("length").between(1, capacity), F.lit(False))
        ),
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces are not 1 to {capacity} ids long"
        )
    # Start with each piece in its own sequence.
    pending = pieces.select(
        F.col(key_col).alias("key"),
        F.col("length").cast("long"),
        F.xxhash64("doc_id", "piece").alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    finalized = []
    for level in count():
        n_pools = max(1, -(-metrics["waiting"] // pool_size))
        pooled = pending.withColumn(
            "pool", F.pmod(F.xxhash64("sequence_id"), F.lit(n_pools))
        )
        pack_pool = _make_pool_packer(
            level, capacity, steps_per_piece, is_last=n_pools == 1
        )
        placements, metrics = checkpoint_with_metrics(
            pooled.groupBy("pool").applyInArrow(pack_pool, _PLACEMENT_SCHEMA),
            waiting=F.count_if("reopened"),
        )
        finalized.append(placements.where(~F.col("reopened")))
        pending = placements.where("reopened")
        if not metrics["waiting"]:
            break
    joined, placement_col = left_join_as_struct(
        pieces, reduce(DataFrame.union, finalized), F.col(key_col)
    )
    new_columns = {
        name: F.col(placement_col)[name]
        for name in ("sequence_id", "offset", "pool_gap")
    }
    return joined.withColumns(new_columns).drop(key_col, placement_col)


def _make_pool_packer(
    level: int, capacity: int, steps_per_piece: int | None, is_last: bool
):
    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("sequence_id", "offset", "length")]
        )
        lengths = pool["length"].to_pylist()
        bin_starts = np.flatnonzero(pool["offset"].to_numpy() == 0).tolist()
        input_bins = [
            list(range(a, b))
            for a, b in zip(bin_starts, [*bin_starts[1:], len(lengths)])
        ]
        incumbent = min(
            bin_completion.best_fit_decreasing(lengths, capacity), input_bins, key=len
        )
        max_steps = (
            math.inf if steps_per_piece is None else steps_per_piece * len(lengths)
        )
        bins = bin_completion.improve_packing(lengths, capacity, incumbent, max_steps)
        gap = len(bins) - bin_completion.bin_count_lower_bound(lengths, capacity)
        bins.sort(key=lambda items: sum(lengths[item] for item in items))

        base_sequence_id = level << 56 | pool["pool"][0].as_py() << 28
        repack_budget = 0 if is_last else len(lengths) // _REPACK_ONE_IN
        sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
        reopened = np.zeros(len(lengths), bool)
        for bin_index, items in enumerate(bins):
            end_offsets = np.cumsum([lengths[item] for item in items])
            repack_budget -= len(items)
            sequence_ids[items] = base_sequence_id + bin_index
            offsets[items[1:]] = end_offsets[:-1]
            reopened[items] = repack_budget >= 0 and end_offsets[-1] < capacity
        return pa.table(
            [
                pool["key"],
                pool["length"],
                sequence_ids,
                offsets,
                reopened,
                np.full(len(lengths), gap),
            ],
            ["key", "length", "sequence_id", "offset", "reopened", "pool_gap"],
        )

    return pack_pool


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its binary `ids` and its pieces' `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
        )
    )
