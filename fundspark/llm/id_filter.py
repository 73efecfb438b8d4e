"""Bloom filter on document ids, used to prune rows that cannot match before a join."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.llm.rows import unique_column_name
from fundspark.session import pin

# Each block is one `bitmap_construct_agg` bitmap, which caps the filter at 32 MiB.
_BLOCK_BITS = 1 << 15
_MAX_BLOCKS = 1 << 13
_BITS_PER_ID = 16
_MAX_PROBES = 4


@dataclass(frozen=True)
class IdFilter:
    """Blocked Bloom filter on `doc_id` with a false positive rate of about 1 in 400.

    Null is treated like any other id, and other columns pass through regardless of name. Beyond 16
    million ids the filter stops growing and false positives increase, so an exact join must follow.
    """

    blocks: DataFrame
    n_blocks: int
    n_probes: int

    @classmethod
    def of(cls, ids: DataFrame, max_blocks: int = _MAX_BLOCKS) -> "IdFilter":
        """Build a filter from `ids.doc_id`. `ids` is read twice, so it should be materialised."""
        n_ids = max(ids.count(), 1)
        n_blocks = min(math.ceil(n_ids * _BITS_PER_ID / _BLOCK_BITS), max_blocks)
        optimal_probes = round(n_blocks * _BLOCK_BITS / n_ids * math.log(2))
        n_probes = min(max(optimal_probes, 1), _MAX_PROBES)
        bits_df = ids.select(
            _block_index(n_blocks).alias("block"),
            F.explode(F.array(*_bit_positions(n_probes))).alias("bit"),
        )
        blocks_df = bits_df.groupBy("block").agg(
            F.bitmap_construct_agg("bit").alias("bitmap")
        )
        return cls(pin(blocks_df), n_blocks, n_probes)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows that pass the filter and rows that do not, without a shuffle."""
        block_col = unique_column_name(df, "block")
        bitmap_col = unique_column_name(df, "bitmap")
        blocks_df = F.broadcast(self.blocks.toDF(block_col, bitmap_col))
        joined_df = df.join(
            blocks_df, _block_index(self.n_blocks) == F.col(block_col), "left"
        )
        might_contain = F.col(bitmap_col).isNotNull()
        for bit in _bit_positions(self.n_probes):
            might_contain &= _is_bit_set(F.col(bitmap_col), bit)
        return joined_df.where(might_contain).drop(
            block_col, bitmap_col
        ), joined_df.where(~might_contain).drop(block_col, bitmap_col)

    def passing(self, df: DataFrame) -> DataFrame:
        return self.split(df)[0]


def _id_hash(seed: int, modulus: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), F.lit(modulus))


def _block_index(n_blocks: int) -> Column:
    return _id_hash(0, n_blocks)


def _bit_positions(n_probes: int) -> list[Column]:
    return [_id_hash(probe, _BLOCK_BITS) for probe in range(1, n_probes + 1)]


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = F.substring(bitmap, F.shiftright(bit, 3).cast("int") + 1, 1)
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
