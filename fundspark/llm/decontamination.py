"""Finding benchmark items in documents, even where their passages are reordered or scattered.

A seed is a window of `min_match` words. One pass keeps of each document only the words under seeds
that the benchmark may have. Those excerpts are joined with the items on their seeds, and each pair
that could reach the limit is tiled. No text passes a shuffle.

Many items may share a *prompt*: passages that are long enough to leak by themselves. A document
that has nothing else of an item gets the same tiles from the item as from its prompt. It is
therefore tiled with the prompt once, and the items that this leaks are counted and not listed.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.llm.arrays import distinct, iter_values, hash_windows, hash_words
from fundspark.llm.rows import (
    ROW_KEY_TYPE,
    left_join_as_struct,
    filter_by_keys,
    row_key,
    text_bytes,
)
from fundspark.llm.tiling import greedy_string_tiling
from fundspark.operators.joins import lookup
from fundspark.session import pin, checkpoint_with_metrics

# Kana and Han are written without spaces, so each of their characters counts as a word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_ASCII_TRANSLATION_TABLE = bytes(
    byte if chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower()
)
# The seed filter has this many 64-bit words, 16 MB, whatever the size of the benchmark.
_FILTER_WORDS = 1 << 21
# A seed in more items than this is a template, and is not joined on where that loses nothing.
_TEMPLATE_ITEMS = 16
# Stands between the passages of a prompt, and is the hash of no word.
_GAP_TOKEN = 0
_TILES_TYPE = "array<struct<item_start: int, text_start: int, length: int>>"


@dataclass(frozen=True)
class LeakRule:
    """An item has leaked if tiles of at least `min_match` words cover `min_percent` of it.

    It has also leaked, however long it is, if a single tile has `min_passage` words. Short tiles
    do not add up to such a passage, as long texts share stock phrases by chance.

    Words are runs of letters and digits, compared without case. An item with fewer than
    `min_match` words is no evidence and matches nothing.
    """

    min_match: int = 4
    min_percent: int = 50
    min_passage: int = 20


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    itemised: bool = False,
) -> DataFrame:
    """The leaks of the items of `benchmark` (`item_id`, `text`) in each text; repeats count once.

    Columns: the document's `key` and `doc_id`, `item_id`, `n_items`, `coverage` from 0 to 1, and
    the `tiles`, longest first, whose places count words from 0. Of equal matches the earliest is
    tiled. A row is one item, or else all `n_items` that leak through one prompt alone: it then has
    the id and coverage of the best covered, or of one as long, and no tiles. `itemised` gives those
    a row each too, which may be as many rows as documents times items.

    Null and empty texts, in either table, match nothing, and an empty table gives no rows. Null
    ids are returned as they are. A text of any length is searched whole; other columns are ignored.
    """
    items = pin(_prepare_benchmark_items(benchmark, rule))
    texts = documents.select(row_key().alias("key"), text_bytes().alias("text"))
    excerpts = pin(
        texts.mapInArrow(
            _make_excerpt_extractor(
                _build_seed_filter(_explode_seeds(items)), rule.min_match
            ),
            f"key {ROW_KEY_TYPE}, seeds array<long>, places array<long>, words binary",
        )
    )
    probes, prompted = _build_probes(items, rule.min_match)
    tiled = pin(_tile_candidate_pairs(excerpts, probes, items, rule.min_match))
    leaks = tiled.where(_has_leaked(rule)).selectExpr(
        "key", "item_id", "1L AS n_items", "covered / n_words AS coverage", "tiles"
    )
    if prompted is not None:
        shared = _find_prompt_leaks(excerpts, prompted, tiled, rule, itemised)
        leaks = pin(leaks.unionByName(shared, allowMissingColumns=True))
    return leaks.select("key", "key.doc_id", *leaks.columns[1:])


def mark_contamination(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Every row with `contaminated`, `n_items` and the best `coverage` (0 if it is clean)."""
    totals = F.sum("n_items").alias("n"), F.max("coverage").alias("coverage")
    worst = leaks.groupBy("key").agg(*totals)
    joined, name = left_join_as_struct(documents, worst, row_key())
    return joined.withColumns(
        {
            "contaminated": F.col(name).isNotNull(),
            "n_items": F.coalesce(F.col(name)["n"], F.lit(0)),
            "coverage": F.coalesce(F.col(name)["coverage"], F.lit(0.0)),
        }
    ).drop(name)


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """The rows in which no item was found, those with a null id or text included."""
    return filter_by_keys(documents, leaks, row_key(), "left_anti")


def _tokenize(text: bytes) -> np.ndarray:
    if text.isascii():
        return hash_words(text.translate(_ASCII_TRANSLATION_TABLE).split())
    words = _WORD_PATTERN.findall(text.decode(errors="replace").casefold())
    return hash_words(" ".join(words).encode().split())


def _prepare_benchmark_items(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Each distinct item under a number, `item`, with its words and seeds.

    `needed` is the fewest of its words that a leak of either kind covers.
    """

    def needed(n_words: int) -> int:
        return max(1, min(-(-n_words * rule.min_percent // 100), rule.min_passage))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            items = [_tokenize(text) for text in iter_values(batch["text"])]
            columns = {
                "item_words": [words.tobytes() for words in items],
                "seeds": [
                    hash_windows(words, rule.min_match).view(np.int64)
                    for words in items
                ],
                "needed": [needed(len(words)) for words in items],
            }
            yield pa.record_batch({"item_id": batch["item_id"], **columns})

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, item_words binary, seeds array<long>, needed long"
    return (
        benchmark.select("item_id", text_bytes().alias("text"))
        .distinct()
        .mapInArrow(describe, schema)
        .withColumn("item", F.monotonically_increasing_id())
    )


def _explode_seeds(items: DataFrame) -> DataFrame:
    return items.select("item", "needed", F.posexplode("seeds").alias("place", "seed"))


def _build_seed_filter(item_seeds: DataFrame) -> pa.Table:
    """The words that are not zero of a bit array in which every seed sets one bit."""
    word = F.shiftrightunsigned("seed", 6) % _FILTER_WORDS
    bits = F.bit_or(F.expr("shiftleft(1L, int(seed & 63))"))
    return item_seeds.groupBy(word.alias("word")).agg(bits.alias("bits")).toArrow()


def _make_excerpt_extractor(seed_filter: pa.Table, min_match: int):
    def excerpt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(_FILTER_WORDS, np.int64)
        bits[seed_filter["word"].to_numpy()] = seed_filter["bits"].to_numpy()
        for batch in batches:
            found = []
            for row, text in enumerate(iter_values(batch["text"])):
                words = _tokenize(text)
                seeds = hash_windows(words, min_match).view(np.int64)
                hits = np.flatnonzero(
                    bits[seeds >> 6 & _FILTER_WORDS - 1] >> (seeds & 63) & 1
                )
                if len(hits):
                    places = distinct(np.add.outer(hits, np.arange(min_match)).ravel())
                    found.append(
                        (row, distinct(seeds[hits]), places, words[places].tobytes())
                    )
            if found:
                rows, *columns = map(pa.array, zip(*found))
                names = ["key", "seeds", "places", "words"]
                yield pa.record_batch([batch["key"].take(rows), *columns], names)

    return excerpt


def _build_probes(
    items: DataFrame, min_match: int
) -> tuple[DataFrame, DataFrame | None]:
    """The seeds to join each item on, and the items with a prompt, if there are any.

    Template seeds are left out of the join, and the words that they cover are granted instead.
    Where those are too few, any leak also shares another seed. Otherwise they are a prompt.
    """
    seeds = _explode_seeds(items)
    sharing = seeds.groupBy("seed").agg(F.count_distinct("item").alias("n_items"))
    seeds = lookup(seeds, sharing, "seed")
    is_template = F.col("n_items") > _TEMPLATE_ITEMS
    covered = F.explode(F.sequence("place", F.col("place") + min_match - 1)).alias(
        "word"
    )
    has_prompt = F.size("granted") >= F.col("needed")
    grants, found = checkpoint_with_metrics(
        seeds.where(is_template)
        .select("item", "needed", covered)
        .groupBy("item", "needed")
        .agg(F.sort_array(F.collect_set("word")).alias("granted")),
        prompts=F.count_if(has_prompt),
    )
    missing = F.col("needed") - F.coalesce(F.array_size("granted"), F.lit(0))
    own = seeds.where(~is_template).join(grants, ["item", "needed"], "left")
    prompted = grants.where(has_prompt).join(items.drop("needed", "seeds"), "item")
    return (
        own.withColumn("needed", missing),
        pin(_with_prompts(prompted, min_match)) if found["prompts"] else None,
    )


def _with_prompts(prompted: DataFrame, min_match: int) -> DataFrame:
    """Each item with its prompt: the granted words with gaps between, their seeds and a digest."""

    @F.arrow_udf("item_words binary, seeds array<long>")
    def prompt(items: pa.Array, grants: pa.Array) -> pa.Array:
        rows = []
        for item, places in zip(iter_values(items), iter_values(grants)):
            gaps = np.flatnonzero(np.diff(places) > 1) + 1
            words = np.insert(np.frombuffer(item, np.uint64)[places], gaps, _GAP_TOKEN)
            rows.append(
                (words.tobytes(), hash_windows(words, min_match).view(np.int64))
            )
        fields = [("item_words", pa.binary()), ("seeds", pa.list_(pa.int64()))]
        return pa.array(rows, pa.struct(fields))

    described = prompted.withColumn("contents", prompt("item_words", "granted"))
    digest = F.unhex(F.sha2("contents.item_words", 256)).alias("prompt")
    return described.select("item", "item_id", "needed", _n_words(), digest, "contents")


def _n_words() -> Column:
    return (F.length("item_words") / 8).cast("int").alias("n_words")


def _tile_candidate_pairs(
    excerpts: DataFrame, probes: DataFrame, items: DataFrame, min_match: int
) -> DataFrame:
    """Tile each `key` and `item` that share enough of the `probes` to cover the words `needed`."""
    reach = (F.count("*") * min_match).alias("reach")
    reaches = probes.groupBy("seed", "item", "needed").agg(reach)
    return (
        excerpts.select("key", F.explode("seeds").alias("seed"))
        .join(pin(reaches), "seed")
        .groupBy("key", "item", "needed")
        .agg(F.sum("reach").alias("reach"))
        .where("reach >= needed")
        .select("key", "item")
        .join(excerpts.drop("seeds").dropDuplicates(["key"]), "key")
        .join(items.drop("needed", "seeds"), "item")
        .select(
            "*",
            _make_tiling_udf(min_match)("item_words", "words", "places").alias("tiles"),
            _n_words(),
        )
        .withColumn(
            "covered", F.aggregate("tiles.length", F.lit(0), lambda a, b: a + b)
        )
        .withColumn("longest", F.array_max("tiles.length"))
        .drop("item_words", "words", "places")
    )


def _has_leaked(rule: LeakRule) -> Column:
    enough = F.greatest(F.col("n_words") * rule.min_percent / 100, F.lit(1))
    return (F.col("covered") >= enough) | (F.col("longest") >= rule.min_passage)


def _find_prompt_leaks(
    excerpts: DataFrame,
    prompted: DataFrame,
    tiled: DataFrame,
    rule: LeakRule,
    itemised: bool,
) -> DataFrame:
    """The leaks through a prompt alone, which is all but the pairs that were `tiled` on their own.

    Items of one prompt and length leak or not together, so they are judged as one `kind`.
    """
    prompts = pin(
        prompted.groupBy(F.col("prompt").alias("item"))
        .agg(F.min("needed").alias("needed"), F.first("contents").alias("contents"))
        .select("item", "needed", "contents.*")
    )
    kind = ["prompt", "n_words", *(["item"] if itemised else [])]
    kinds = prompted.groupBy(*kind).agg(
        F.count("*").alias("n"), F.min("item_id").alias("item_id")
    )
    apart = (
        tiled.select("key", "item").join(prompted, "item").groupBy("key", *kind).count()
    )
    leaks = (
        _tile_candidate_pairs(
            excerpts, _explode_seeds(prompts), prompts, rule.min_match
        )
        .selectExpr("key", "item AS prompt", "covered", "longest")
        .transform(lookup, kinds, "prompt")
        .where(_has_leaked(rule))
        .join(pin(apart), ["key", *kind], "left")
        .selectExpr(
            "*", "n - coalesce(count, 0) AS n_items", "covered / n_words AS coverage"
        )
        .where("n_items > 0")
    )
    if not itemised:
        leaks = leaks.groupBy("key", "prompt").agg(
            F.max_by("item_id", "coverage").alias("item_id"),
            F.sum("n_items").alias("n_items"),
            F.max("coverage").alias("coverage"),
        )
    return leaks.select("key", "item_id", "n_items", "coverage")


def _make_tiling_udf(min_match: int):
    def tile_pair(item: bytes, words: bytes, places: list[int]) -> list[dict]:
        text, origins = [], []
        for place, word in zip(places, np.frombuffer(words, np.uint64).tolist()):
            if origins and place > origins[-1] + 1:
                text.append(None)
                origins.append(place - 1)
            text.append(word)
            origins.append(place)
        tiles = greedy_string_tiling(
            np.frombuffer(item, np.uint64).tolist(), text, min_match
        )
        return [
            tile._replace(text_start=origins[tile.text_start])._asdict()
            for tile in tiles
        ]

    @F.arrow_udf(_TILES_TYPE)
    def tile(items: pa.Array, words: pa.Array, places: pa.Array) -> pa.Array:
        fields = [(name, pa.int32()) for name in ("item_start", "text_start", "length")]
        tiled = map(
            tile_pair, iter_values(items), iter_values(words), iter_values(places)
        )
        return pa.array(tiled, pa.list_(pa.struct(fields)))

    # So marked, it is not evaluated a second time for the filter on its result.
    return tile.asNondeterministic()
