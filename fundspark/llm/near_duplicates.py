"""Near-duplicate document detection with MinHash LSH.

1. Compute all signatures in one pass, and keep one representative per distinct shingle set.
2. Link representatives that share an LSH bucket and pass the signature check into candidate
   groups ("families").
3. Shuffle and re-shingle only the candidates' texts, and verify links by exact Jaccard similarity.
4. Return the connected components of the verified links as the duplicate groups.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.llm.arrays import chunk_by_bytes, releasing_memory, iter_values
from fundspark.llm.components import connected_components
from fundspark.llm.id_filter import IdFilter
from fundspark.llm.linking import compare_with_pivots
from fundspark.llm.minhash import MinHasher, SimilarityConfig
from fundspark.llm.rows import filter_by_keys, row_key, text_bytes
from fundspark.operators.joins import lookup
from fundspark.operators.ordering import latest_per_key
from fundspark.session import pin, checkpoint_result

_SIGNATURE_SCHEMA = "doc_id long, digest long, n_shingles long, set_hash binary, bands array<long>, feature binary"
_BATCH_BYTES = 1 << 22


def find_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 1024,
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the group's smallest id) and `kept` for each `doc_id`.

    Texts that are null, empty or without words are never linked; all others are shingled in full.
    Rows with a null id are dropped. If an id has several rows (counted in `n_rows`), the text with
    the most shingles is used, with ties broken by the larger text hash, `digest`. Other columns
    are ignored, and empty input returns no rows.

    `block_rows` limits how many documents one task compares and does not affect the result. An LSH
    bucket with more non-core members (those not matching the pivot) than that becomes one
    candidate group without further checks. A candidate group over the same limit is regrouped by
    its members' rarest shingles (prefix filtering), which loses no similar pair.
    """
    return checkpoint_result(
        documents.sparkSession,
        lambda: _compute_groups(documents, similarity, block_rows),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per duplicate group, the one with the smallest id. Drop rows with a null id.

    Uses an anti join on the ids to remove, since there are far fewer of them than ids to keep.
    """
    groups = find_duplicate_groups(documents, similarity)
    excluded_ids = pin(
        groups.where("NOT kept OR n_rows > 1").select(F.col("doc_id").alias("key"))
    )
    repeated_keys = pin(
        groups.where("kept AND n_rows > 1").selectExpr("struct(doc_id, digest) AS key")
    )
    unique_rows = filter_by_keys(
        documents.where("doc_id IS NOT NULL"),
        excluded_ids,
        F.col("doc_id"),
        "left_anti",
    )
    deduped_rows = filter_by_keys(
        documents, repeated_keys, row_key(), "left_semi"
    ).dropDuplicates(["doc_id"])
    return unique_rows.union(deduped_rows)


def _compute_groups(
    documents: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    hasher = MinHasher(similarity)
    texts = documents.select(row_key().alias("key"), text_bytes().alias("text"))
    texts = texts.select("key.*", "text").where("doc_id IS NOT NULL")
    row_signatures = texts.mapInArrow(
        _make_signature_mapper(similarity, hasher), _SIGNATURE_SCHEMA
    )
    longest = F.max_by(
        F.struct(*row_signatures.columns[1:]), F.struct("n_shingles", "digest")
    )
    by_id = row_signatures.groupBy("doc_id").agg(
        longest.alias("longest"), F.count("*").alias("n_rows")
    )
    signatures = pin(by_id.select("doc_id", "longest.*", "n_rows"))
    inverted_id = F.bitwise_not("doc_id")
    representatives = pin(
        latest_per_key(signatures.where("n_shingles > 0"), ["set_hash"], [inverted_id])
    )

    families = _build_candidate_groups(representatives, hasher, block_rows)
    candidate_keys = representatives.join(families, "doc_id", "left_semi").select(
        "doc_id", "digest"
    )
    shingle_sets = pin(
        IdFilter.of(families)
        .passing(texts)
        .dropDuplicates(["doc_id", "digest"])
        .join(candidate_keys, ["doc_id", "digest"], "left_semi")
        .mapInArrow(_make_shingler(similarity), "doc_id long, feature binary")
    )
    components = connected_components(
        _verify_links(families, shingle_sets, similarity, block_rows)
    )

    set_components = (
        representatives.select("set_hash", F.col("doc_id").alias("node"))
        .join(components, "node", "left")
        .select("set_hash", F.coalesce("component", "node").alias("component"))
    )
    component_id = F.coalesce("component", "doc_id")
    return lookup(signatures, set_components, "set_hash", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
        "n_rows",
        "digest",
    )


def _build_candidate_groups(
    representatives: DataFrame, hasher: MinHasher, block_rows: int
) -> DataFrame:
    """Return the members of each candidate group as `group`, `doc_id`, `centrality` and `pivot`."""
    banded = representatives.selectExpr(
        "explode(bands) AS group", "doc_id", "0 AS centrality"
    )
    bucketed = pin(_with_pivots(banded))
    # The text that the others are variants of falls in the largest buckets and is the best pivot.
    centrality = pin(
        bucketed.groupBy("doc_id").agg(F.sum("group_size").alias("centrality"))
    )
    signatures = IdFilter.of(centrality).passing(
        representatives.select("doc_id", "feature")
    )
    buckets = compare_with_pivots(
        bucketed, signatures, hasher.signatures_agree, block_rows
    )
    is_oversized = F.col("n_rest") > block_rows
    links = (
        buckets.core_links()
        .union(buckets.where(~is_oversized).tile_links())
        .union(buckets.where(is_oversized).open_members().select("doc_id", "pivot"))
    )
    members = (
        connected_components(links).toDF("doc_id", "group").join(centrality, "doc_id")
    )
    return pin(_with_pivots(members))


def _verify_links(
    families: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
) -> DataFrame:
    groups = compare_with_pivots(
        families, shingle_sets, similarity.sets_are_similar, block_rows
    )
    is_oversized = F.col("n_rest") > block_rows
    oversized = groups.where(is_oversized)
    if n_direct_pairs := oversized.open_pairs():
        members = families.join(oversized.shapes, "group", "left_semi").join(
            shingle_sets, "doc_id"
        )
        prefix_groups = pin(
            _with_pivots(_by_rarest_shingles(members, similarity.min_percent))
        )
        regrouped = compare_with_pivots(
            prefix_groups, shingle_sets, similarity.sets_are_similar, block_rows
        )
        if regrouped.open_pairs() < n_direct_pairs:
            direct_links = groups.core_links().union(
                groups.where(~is_oversized).tile_links()
            )
            return direct_links.union(regrouped.core_links()).union(
                regrouped.tile_links()
            )
    return groups.core_links().union(groups.tile_links())


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add `group_size` and `pivot` (the most central member), dropping single-member groups."""
    pivot = F.max_by("doc_id", F.struct("centrality", F.bitwise_not("doc_id")))
    groups = members.groupBy("group").agg(
        F.count("*").alias("group_size"), pivot.alias("pivot")
    )
    return lookup(members, groups.where("group_size > 1"), "group")


def _by_rarest_shingles(members: DataFrame, min_percent: int) -> DataFrame:
    """Regroup members by prefix filtering: similar sets must share one of their rarest shingles.

    This separates documents that only have a long passage in common.
    """

    @F.arrow_udf("array<long>")
    def unpack_shingles(features: pa.Array) -> pa.Array:
        shingle_sets = [np.frombuffer(raw, np.int64) for raw in iter_values(features)]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    set_size = F.floor(F.length("feature") / 8)
    shingles = members.select(
        "doc_id",
        "centrality",
        (set_size - F.ceil(set_size * min_percent / 100) + 1).alias("prefix"),
        F.explode(unpack_shingles("feature")).alias("group"),
    )
    rarest_first = Window.partitionBy("doc_id").orderBy("count", "group")
    return (
        lookup(shingles, shingles.groupBy("group").count(), "group")
        .withColumn("rank", F.row_number().over(rarest_first))
        .where("rank <= prefix AND count > 1")
        .select("group", "doc_id", "centrality")
    )


def _make_signature_mapper(similarity: SimilarityConfig, hasher: MinHasher):
    def compute_signature(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        return len(shingles), xxhash.xxh3_128_digest(shingles), *hasher.sign(shingles)

    @releasing_memory
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_names = [
            "doc_id",
            "digest",
            "n_shingles",
            "set_hash",
            "bands",
            "feature",
        ]
        for batch in filter(len, batches):
            signature_columns = map(
                pa.array, zip(*map(compute_signature, iter_values(batch["text"])))
            )
            yield pa.record_batch(
                [batch["doc_id"], batch["digest"], *signature_columns], column_names
            )

    return compute_signatures


def _make_shingler(similarity: SimilarityConfig):
    @releasing_memory
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for texts in chunk_by_bytes(iter_values(batch["text"]), _BATCH_BYTES):
                shingle_sets = pa.array(
                    [similarity.shingles(text).tobytes() for text in texts]
                )
                yield pa.record_batch(
                    [ids[: len(texts)], shingle_sets], ["doc_id", "feature"]
                )
                ids = ids[len(texts) :]

    return shingle_batches
