"""Split a historical load into numbered batches and compute per-batch statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.values import normalise_scheme_code, strip
from fundspark.operators import day_blocks, loading
from fundspark.operators.joins import fan_out, lookup
from fundspark.operators.ordering import with_running_total
from fundspark.schemas import PRICES
from fundspark.session import pin, checkpoint_with_metrics, repartition_by_row_count


def batch_candidate_prices(
    master: DataFrame, blocks: DataFrame, funds: DataFrame, batch_size: int
) -> DataFrame:
    """Split candidate prices into batches of `batch_size`, ordered by master entry and date.

    Returns one row per `batch_no`, ISIN, date and `reason` (null if valid), with the candidate
    count in `offers` and the `row_id` and `nav` of the last candidate. A candidate's global offset
    is derived from its offset within its series and the sizes of the preceding series, so
    individual candidates are never sorted and are only shuffled as packed blocks.

    `blocks` holds the series as packed by `build_price_blocks`. It is scanned twice.
    """
    entries = master.where("isin IS NOT NULL").select(
        "row_id",
        strip("isin").alias("isin"),
        normalise_scheme_code("scheme_code").alias("scheme_code"),
    )
    masked_blocks = blocks.withColumn("priced", day_blocks.non_null_day_mask("nav"))
    price_count = F.bit_count("priced")
    series_sizes = masked_blocks.groupBy("scheme_code").agg(
        F.sum(price_count).alias("price_count")
    )
    sized_entries, metrics = checkpoint_with_metrics(
        loading.with_isin_reject_reason(
            lookup(entries, series_sizes, "scheme_code"), funds
        ),
        offers=F.expr("coalesce(sum(price_count), 0)"),
    )
    entry_offsets = with_running_total(
        sized_entries, "offers_so_far", F.col("price_count"), ["row_id"], []
    )
    series_window = Window.partitionBy("scheme_code").orderBy("block_start")
    block_offsets = masked_blocks.withColumn(
        "earlier_prices", F.sum(price_count).over(series_window) - price_count
    )
    candidate_blocks = fan_out(
        pin(entry_offsets), block_offsets, "scheme_code"
    ).withColumn(
        "earlier_offers", F.expr("offers_so_far - price_count + earlier_prices")
    )
    repartitioned = repartition_by_row_count(
        candidate_blocks, metrics["offers"], "isin", "block_start"
    )
    block_columns = ("block_start", "priced", "earlier_offers", "row_id", "reason")
    offset_in_block = (
        "bit_count(priced & (shiftleft(1, datediff(nav_date, block_start)) - 1))"
    )
    batch_no = F.expr(f"(earlier_offers + {offset_in_block}) div {batch_size} + 1")
    return (
        loading.with_price_reject_reason(
            day_blocks.unpack(repartitioned, "isin", "nav", keep=block_columns)
        )
        .groupBy(batch_no.alias("batch_no"), *PRICES.key, "reason", "block_start")
        .agg(
            F.count("*").alias("offers"),
            F.max("row_id").alias("row_id"),
            F.max_by("nav", "row_id").alias("nav"),
        )
        .drop("block_start")
    )


def ledger(offers: DataFrame, stored: DataFrame, size: int | None = None) -> DataFrame:
    """Return each batch's last candidate, row counts and the key count of `stored` after loading.

    Pass the row count of `offers` as `size` to avoid an extra scan. `stored` is scanned once: its
    keys with no matching candidate are counted in an intermediate row with a null `batch_no`.
    """
    key = list(PRICES.key)
    stored_keys = stored.select(*key).distinct().withColumn("is_stored", F.lit(True))
    key_counts = (
        repartition_by_row_count(
            offers.where("reason IS NULL"),
            offers.count() if size is None else size,
            *key,
        )
        .groupBy(*key)
        .agg(F.min("batch_no").alias("batch_no"))
        .join(stored_keys, key, "full")
        .groupBy("batch_no")
        .agg(
            F.expr("count_if(is_stored IS NULL) AS inserted"),
            F.count("is_stored").alias("known"),
        )
    )
    # Spark uses a sort-based aggregate for max(struct), so pre-aggregate per master entry first.
    batch_counts, metrics = checkpoint_with_metrics(
        offers.groupBy("batch_no", "row_id", "reason")
        .agg(F.max("nav_date").alias("nav_date"), F.sum("offers").alias("offers"))
        .groupBy("batch_no")
        .agg(
            F.max("row_id").alias("last_row_id"),
            F.expr("max(struct(row_id, nav_date)).nav_date AS last_date"),
            F.sum("offers").alias("offered"),
            F.expr("sum(if(reason IS NULL, 0, offers)) AS rejected"),
            F.expr("sum(if(reason IS NULL, offers, 0)) AS upserted"),
        )
        .join(key_counts, "batch_no", "full")
        .fillna({"inserted": 0}),
        stored_keys=F.expr("coalesce(sum(known), 0)"),
    )
    batches = batch_counts.where("batch_no IS NOT NULL").drop("known")
    totals = with_running_total(
        batches, "table_keys", F.col("inserted"), ["batch_no"], []
    )
    return totals.withColumn("table_keys", F.col("table_keys") + metrics["stored_keys"])
