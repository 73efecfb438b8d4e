"""A store of raw token ids sorted by `doc_id`, with a minimal perfect hash index for lookups.

In addition to the files described in `token_files`, the store has two Parquet tables: `catalog`
lists the documents, and `shards` holds each shard's global token offset.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundspark.llm.arrays import chunk_by_bytes, iter_values
from fundspark.llm.rows import text_bytes
from fundspark.llm.token_files import (
    INDEX_ENTRY_DTYPE,
    TokenFiles,
    compute_fingerprints,
)
from fundspark.llm.tokens import Encoder, Vocabulary
from fundspark.operators.ordering import with_running_total
from fundspark.sources import files

_CATALOG_COLUMNS = ["doc_id", "shard", "offset", "n_tokens"]
_CATALOG_SCHEMA = ", ".join(f"{name} long" for name in _CATALOG_COLUMNS)
_SHARDS_PER_TASK = 1_000_000
_BATCH_ROWS = 8192
_BATCH_BYTES = 1 << 22
# Documents that start in the same block of this many tokens are read by the same task.
_READ_TOKENS = 1 << 18


def write_store(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shard_tokens: int = 1 << 28,
    bucket_keys: int = 1 << 15,
) -> None:
    """Tokenize the documents and write them to a new store in `folder`, sorted by `doc_id`.

    A shard rolls over once it reaches `shard_tokens` tokens, and each index file covers about
    `bucket_keys` documents. Null or empty text is stored as just the end-of-document token. Rows
    with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`, keeping the text
    that sorts last.
    """
    spark = documents.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    store = TokenFiles(files.resolve_uri(spark, folder), vocabulary.id_type)
    dedup_window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    sorted_df = (
        documents.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
        .where(F.col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .withColumn("copy", F.row_number().over(dedup_window))
        .where("copy = 1")
        .sortWithinPartitions("doc_id")
    )
    write_shards = _make_shard_writer(store, vocabulary.share(spark), shard_tokens)
    sorted_df.mapInArrow(write_shards, _CATALOG_SCHEMA).write.parquet(
        f"{folder}/catalog"
    )

    catalog_df = _read_catalog(spark, folder)
    shard_sizes_df = catalog_df.groupBy("shard").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    shard_ends_df = with_running_total(
        shard_sizes_df, "end", F.col("n_tokens"), ["shard"], []
    )
    shard_starts_df = shard_ends_df.select(
        "shard", (F.col("end") - F.col("n_tokens")).alias("shard_start")
    )
    shard_starts_df.write.parquet(f"{folder}/shards")

    store = replace(store, n_buckets=max(1, -(-catalog_df.count() // bucket_keys)))
    _write_index(store, catalog_df)
    store.finish()


def read_store(
    spark: SparkSession, folder: str, id_type: str | None = None
) -> DataFrame:
    """Read all stored documents, with the same schema as `fetch`."""
    return fetch(_read_catalog(spark, folder), folder, id_type)


def fetch(keys: DataFrame, folder: str, id_type: str | None = None) -> DataFrame:
    """Look up each distinct `doc_id` in `keys` and read its token ids from the shards.

    Returns `doc_id`, `start` (the global token offset), `n_tokens` and the raw token `ids`. Token
    ids keep their stored dtype unless widened to the NumPy dtype `id_type`. Null and unknown keys
    produce no rows. Only document locations are shuffled, never token data.
    """
    spark = keys.sparkSession
    store = TokenFiles.open(files.resolve_uri(spark, folder))
    id_type = id_type or store.id_type
    if not np.can_cast(store.id_type, id_type):
        raise ValueError(f"ids that are stored as {store.id_type} do not fit {id_type}")

    def lookup_locations(key_table: pa.Table) -> pa.Table:
        doc_ids = key_table["doc_id"].to_numpy()
        is_stored, entries = store.find(key_table["bucket"][0].as_py(), doc_ids)
        location_columns = [entries[name].copy() for name in _CATALOG_COLUMNS[1:]]
        return pa.table([doc_ids[is_stored], *location_columns], _CATALOG_COLUMNS)

    def read_token_ids(batch: pa.RecordBatch) -> Iterator[bytes]:
        for shard, locations in groupby(batch.to_pylist(), itemgetter("shard")):
            with store.open_shard(shard) as file:
                for location in locations:
                    raw = store.read_ids(file, location["offset"], location["n_tokens"])
                    yield np.frombuffer(raw, store.id_type).astype(id_type).tobytes()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining = batch.select(["doc_id", "start", "n_tokens"])
            for chunk in chunk_by_bytes(read_token_ids(batch), _BATCH_BYTES):
                yield remaining[: len(chunk)].append_column(
                    "ids", pa.array(chunk, pa.binary())
                )
                remaining = remaining[len(chunk) :]

    distinct_keys_df = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
    shard_starts_df = spark.read.schema("shard long, shard_start long").parquet(
        f"{folder}/shards"
    )
    return (
        _with_bucket(store, distinct_keys_df)
        .groupBy("bucket")
        .applyInArrow(lookup_locations, _CATALOG_SCHEMA)
        .join(shard_starts_df, "shard")
        .withColumn("start", F.col("shard_start") + F.col("offset"))
        .repartition(F.floor(F.col("start") / _READ_TOKENS))
        .sortWithinPartitions("start")
        .mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, ids binary"
        )
    )


def _read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_CATALOG_SCHEMA).parquet(f"{folder}/catalog")


def _with_bucket(store: TokenFiles, df: DataFrame) -> DataFrame:
    @F.arrow_udf("long")
    def compute_bucket(doc_ids: pa.Array) -> pa.Array:
        return pa.array(store.buckets(doc_ids.to_numpy()))

    return df.withColumn("bucket", compute_bucket("doc_id"))


def _make_shard_writer(
    store: TokenFiles, get_encoder: Callable[[], Encoder], shard_tokens: int
):
    def encode_and_assign_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = get_encoder()
        id_bytes = np.dtype(store.id_type).itemsize
        shard = TaskContext.get().partitionId() * _SHARDS_PER_TASK
        offset = 0
        for batch in batches:
            encoded = encoder.encode(iter_values(batch["text"]))
            for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), encoded):
                if offset >= shard_tokens:
                    shard, offset = shard + 1, 0
                n_tokens = len(token_ids) // id_bytes
                yield doc_id, shard, offset, n_tokens, token_ids
                offset += n_tokens

    def write_shard_files(records: Iterable[tuple]) -> Iterator[list[int]]:
        for shard, shard_records in groupby(records, itemgetter(1)):
            with store.create_shard(shard) as file:
                for *entry, token_ids in shard_records:
                    file.write(token_ids)
                    yield entry

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in batched(
            write_shard_files(encode_and_assign_offsets(batches)), _BATCH_ROWS
        ):
            yield pa.record_batch(
                list(np.array(entries, np.int64).T.copy()), _CATALOG_COLUMNS
            )

    return write_partition


def _write_index(store: TokenFiles, catalog_df: DataFrame) -> None:
    """Write an index file for every bucket, even if empty, so a missing file is always an error."""

    def write_bucket(bucket_table: pa.Table, locations: pa.Table) -> pa.Table:
        entries = np.zeros(len(locations), INDEX_ENTRY_DTYPE)
        entries["fingerprint"] = compute_fingerprints(locations["doc_id"].to_numpy())
        for name in _CATALOG_COLUMNS[1:]:
            entries[name] = locations[name].to_numpy()
        store.write_index(bucket_table["bucket"][0].as_py(), entries)
        return bucket_table

    all_buckets = (
        catalog_df.sparkSession.range(store.n_buckets).toDF("bucket").groupBy("bucket")
    )
    cogrouped = all_buckets.cogroup(_with_bucket(store, catalog_df).groupBy("bucket"))
    cogrouped.applyInArrow(write_bucket, "bucket long").write.format("noop").mode(
        "append"
    ).save()
