"""Predefined corpus queries, each applying one operator to a whole table in `folder`."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm import (
    chat,
    clustering,
    decontamination,
    language,
    licenses,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    sharding,
    token_store,
    warc,
    whitening,
)
from fundspark.llm.minhash import SimilarityConfig
from fundspark.llm.rows import text_bytes
from fundspark.llm.tokens import WIDE_ID_DTYPE, Vocabulary, load_vocabulary
from fundspark.llm.vectors import QuantisationGrid
from fundspark.session import pin, scratch_path
from fundspark.sources.tables import table_path

SEQUENCE_TOKENS = 2048


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def load_word_vocabulary(end_id: int) -> Vocabulary:
    return load_vocabulary("word_bpe_49k.json", end_id, by_word=True)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (3-word shingles, Jaccard similarity >= 0.85)."""
    similarity = SimilarityConfig(shingle_words=3, min_percent=85)
    groups = near_duplicates.find_duplicate_groups(
        read_corpus_table(spark, folder), similarity
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop all lines found in ten or more documents; return per-document counts and a text hash."""
    documents = read_corpus_table(spark, folder).select("doc_id", "text")
    bitmaps = line_dedup.build_keep_bitmaps(documents, min_documents=10)
    return line_dedup.apply_bitmaps(documents, bitmaps).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_bytes(), 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece with a checksum of its token ids and its sequence placement."""
    vocabulary = replace(load_word_vocabulary(end_id=0), id_type=WIDE_ID_DTYPE)
    pieces = packing.tokenize_and_split(
        read_corpus_table(spark, folder), vocabulary, SEQUENCE_TOKENS
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack_pieces(checksummed.drop("ids"), SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail flags, using `source` as the host."""
    return quality.evaluate_quality(
        read_corpus_table(spark, folder), host="source"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of eight size-balanced shards, with its position as `slot`."""
    weighted = sharding.with_weights(read_corpus_table(spark, folder))
    checksum = F.crc32(text_bytes()).alias("text_crc32")
    records = pin(weighted.select("doc_id", "size", "group_hash", checksum))
    slot_map = sharding.rebalance(records, scratch_path(spark, "slot-map"), n_shards=8)
    return sharding.with_shard_positions(
        sharding.assign_shards(records, slot_map)
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and largest item overlap."""
    documents = read_corpus_table(spark, folder).select("doc_id", "text")
    leaks = decontamination.find_leaks(
        documents, read_corpus_table(spark, folder, "benchmark")
    )
    return decontamination.mark_contamination(documents, leaks).drop("text")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` third."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = read_corpus_table(spark, folder).withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    model = language.fit_language_model(documents.where(~F.col("held_out")))
    predictions = language.with_language(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses whose notice or text appears in each document."""
    documents = read_corpus_table(spark, folder).select("doc_id", "text")
    return licenses.with_licenses(documents, licenses.find_licenses(documents)).drop(
        "text"
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation as ChatML with valid roles, training spans and applied repairs."""
    return chat.format_conversations(read_corpus_table(spark, folder, "conversations"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write a token store, then read each document back through its index."""
    vocabulary = load_word_vocabulary(end_id=2)
    store_path = scratch_path(spark, "token-store")
    token_store.write_store(read_corpus_table(spark, folder), store_path, vocabulary)
    tokens = token_store.read_store(spark, store_path, id_type=WIDE_ID_DTYPE)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return a row per embedding and top-16 component, with whitened value and fit diagnostics."""
    embeddings = read_corpus_table(spark, folder, "embeddings").select(
        "vec_id", "embedding"
    )
    model = whitening.fit_whitening(
        embeddings, n_components=16, grid=QuantisationGrid(64, offset=1_000_000)
    )
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return (
        whitening.apply_whitening(embeddings, model)
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.mean.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, "place").alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's cluster (k=16, three iterations), inertias and centroid hash."""
    embeddings = read_corpus_table(spark, folder, "embeddings").select(
        "vec_id", "embedding"
    )
    centroids = clustering.fit_centroids(
        embeddings, n_clusters=16, dimension=64, rounds=3
    )
    assignments = pin(clustering.with_cluster(embeddings, centroids).drop("embedding"))
    cluster_stats = clustering.describe_clusters(assignments, centroids).selectExpr(
        "cluster",
        "cluster_inertia",
        "inertia",
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256",
    )
    return assignments.join(F.broadcast(cluster_stats), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as packaged web archives, then read each record back by byte range."""
    archive_path = scratch_path(spark, "web-archive")
    warc.write_packages(
        read_corpus_table(spark, folder, "pages"), archive_path, dt.datetime.now(dt.UTC)
    )
    index_entries = warc.read_index(
        warc.summarize_written_packages(spark, archive_path)
    )
    return warc.read_records(index_entries, with_payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ALL_QUERIES = (
    near_duplicate_groups,
    deduplicated_lines,
    packed_pieces,
    quality_verdicts,
    shard_assignments,
    benchmark_contamination,
    predicted_languages,
    document_licenses,
    formatted_conversations,
    stored_tokens,
    whitened_embeddings,
    embedding_clusters,
    archived_pages,
)
