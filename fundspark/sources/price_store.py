"""Storage for all delivered prices. Reads resolve to the latest price per scheme and date."""

import datetime as dt
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundspark.functions.values import date_literal
from fundspark.operators import day_blocks
from fundspark.operators.ordering import latest_per_key
from fundspark.operators.series import (
    SERIES_KEY,
    get_date_spans,
    is_usable,
    build_price_series,
)
from fundspark.schemas import INPUT_SCHEMAS
from fundspark.session import (
    empty_dataframe,
    checkpoint_with_metrics,
    pin_scope,
    repartition_by_row_count,
)
from fundspark.sources.batches import BatchTable

_DELIVERY_COLUMNS = ("arrival_id", *SERIES_KEY, "nav")
_SPANS_SCHEMA = (
    "scheme_code string, first_date date, last_date date, last_arrival bigint"
)

# Partition by year and scheme hash bucket: a day's quotes touch one year across all buckets, and a
# new fund touches all years of one bucket.
_PARTITION_EXPR = "coalesce(year(nav_date), 0) * 16 + pmod(hash(scheme_code), 16)"


def compact_deliveries(table: BatchTable) -> None:
    """Rewrite the partitions affected by appended deliveries, deduplicated by scheme and date."""
    appended_df = table.added()
    affected_partitions = table.partitions_of(appended_df)
    usable_df = (
        table.base(only=affected_partitions).unionByName(appended_df).where(is_usable())
    )
    table.fold(
        latest_per_key(usable_df, SERIES_KEY, ["arrival_id"]),
        affected_partitions,
        SERIES_KEY,
    )


@dataclass(frozen=True)
class _StoreSummary:
    spans: DataFrame
    last_arrival: int | None


class PriceStore:
    """Stores all price series in a single table.

    Each write appends only new or updated prices, one row per scheme and date, sorted by date
    within each series. Its cost is proportional to the size of the change, and other prices are not
    rewritten. As appended batches accumulate, they are compacted into the partitions they affect.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        schema = f"{INPUT_SCHEMAS['price_history']}, source string, run_date date"
        self._spark = spark
        self._initial = initial
        self._batches = BatchTable(spark, path, schema, initial, _PARTITION_EXPR)
        self._stored_spans = BatchTable(spark, f"{path}/spans", _SPANS_SCHEMA)
        self._newest_summary: dict[str, _StoreSummary] = {}

    def deliveries(self) -> DataFrame:
        """Return all stored prices, including superseded ones."""
        return self._rows().select(*_DELIVERY_COLUMNS)

    def series(self) -> DataFrame:
        return build_price_series(self.deliveries())

    def prices_with_source(self) -> DataFrame:
        """Return the series prices with their `source`: "feed", "fetch" or otherwise "stored"."""
        encoded_df = (
            self._rows()
            .where(is_usable())
            .withColumn(
                "source",
                F.expr("CASE source WHEN 'feed' THEN 1 WHEN 'fetch' THEN 2 ELSE 3 END"),
            )
        )
        latest_exprs = {
            name: f"max_by({name}, arrival_id)" for name in ("nav", "source")
        }
        blocks_df = day_blocks.pack(encoded_df, "scheme_code", **latest_exprs)
        source_name = F.expr("elt(source, 'feed', 'fetch', 'stored')")
        return day_blocks.unpack(blocks_df, "scheme_code", *latest_exprs).withColumn(
            "source", source_name
        )

    def changes(self) -> DataFrame:
        """Return the prices written since the last compaction, with `source` and `run_date`."""
        return self._rows().where("source IS NOT NULL")

    def latest_changes(self) -> DataFrame:
        """Return the latest row of `changes` per scheme and date.

        Keys are unique within each write, so there is no key skew.
        """
        changes_df = self.changes()
        repartitioned_df = repartition_by_row_count(
            changes_df, changes_df.count(), *SERIES_KEY
        )
        return latest_per_key(repartitioned_df, SERIES_KEY, ["arrival_id"])

    def has_change(self, label: str) -> bool:
        return label in self._batches.labels()

    def spans(self) -> DataFrame:
        """Return `first_date` and `last_date` per series. Each batch is scanned only once."""
        span_dfs = [summary.spans for summary in self._summaries()]
        return _merge_spans(
            span_dfs or [empty_dataframe(self._spark, _SPANS_SCHEMA)]
        ).drop("last_arrival")

    def months(self) -> list[dt.date]:
        """Return the first day of each month from the oldest stored price to the newest."""
        months_expr = "sequence(trunc(min(first_date), 'month'), max(last_date), INTERVAL 1 MONTH)"
        return self.spans().selectExpr(months_expr).first()[0] or []

    def add(
        self,
        prices: DataFrame,
        run_date: dt.date | None = None,
        label: str | None = None,
        tally: Observation | None = None,
    ) -> DataFrame:
        """Append `(scheme_code, nav_date, nav, source)` rows as the latest prices for their keys.

        Rows must be usable and unique per key. If given, `tally` observes the row count as
        "prices_written".
        """
        arrival_id = (
            max((summary.last_arrival or 0 for summary in self._summaries()), default=0)
            + 1
        )
        if self._batches.is_fragmented():
            compact_deliveries(self._batches)
        batch_df = prices.select(
            F.lit(arrival_id).cast("bigint").alias("arrival_id"),
            *SERIES_KEY,
            "nav",
            "source",
            date_literal(run_date).alias("run_date"),
        )
        batch_df = _partition_and_sort_by_series(batch_df)
        if tally:
            batch_df = batch_df.observe(tally, F.count("*").alias("prices_written"))
        return self._batches.add(batch_df, label)

    def replace(self, deliveries: DataFrame, estimated_rows: int = 0) -> DataFrame:
        """Overwrite the store with `deliveries` (one row per key), preserving any extra columns.

        `estimated_rows`, if known, determines the number of sort tasks.
        """
        return self._batches.replace(
            _partition_and_sort_by_series(deliveries, estimated_rows)
        )

    def _rows(self) -> DataFrame:
        return self._batches.base().unionByName(self._batches.added())

    def _summaries(self) -> list[_StoreSummary]:
        """Return summaries of the initial prices, if still in use, and of all written batches."""
        is_seeded = self._initial is not None and self._batches.base_name() is None
        summaries = [self._initial_summary] if is_seeded else []
        if batch_names := self._batches.names():
            if batch_names[-1] not in self._newest_summary:
                self._newest_summary = {batch_names[-1]: self._summarise(batch_names)}
            summaries.append(self._newest_summary[batch_names[-1]])
        return summaries

    @cached_property
    def _initial_summary(self) -> _StoreSummary:
        with pin_scope(self._spark, keep=True):
            spans_df, metrics = checkpoint_with_metrics(
                get_date_spans(self._initial), last=F.max("last_arrival")
            )
        return _StoreSummary(spans_df, metrics["last"])

    def _summarise(self, batch_names: list[str]) -> _StoreSummary:
        """Incrementally update the stored spans with the batches written since they were saved."""
        last_summarised = max(self._stored_spans.labels(), default="")
        max_arrival = F.max("last_arrival")
        if not (
            new_batches := [name for name in batch_names if name > last_summarised]
        ):
            spans_df = self._stored_spans.base()
            return _StoreSummary(spans_df, spans_df.agg(max_arrival).first()[0])
        span_dfs = [get_date_spans(self._batches.read(new_batches))]
        observation = Observation()
        if last_summarised and self._batches.base_name() not in new_batches:
            span_dfs.append(self._stored_spans.base())
        merged_df = _merge_spans(span_dfs).observe(
            observation, max_arrival.alias("last")
        )
        return _StoreSummary(
            self._stored_spans.replace(merged_df, label=batch_names[-1]),
            observation.get["last"],
        )


def _merge_spans(span_dfs: list[DataFrame]) -> DataFrame:
    if len(span_dfs) == 1:
        return span_dfs[0]
    date_bound_exprs = ["min(first_date) AS first_date", "max(last_date) AS last_date"]
    grouped = reduce(DataFrame.unionByName, span_dfs).groupBy("scheme_code")
    return grouped.agg(
        *map(F.expr, [*date_bound_exprs, "max(last_arrival) AS last_arrival"])
    )


def _partition_and_sort_by_series(
    prices: DataFrame, estimated_rows: int = 0
) -> DataFrame:
    return repartition_by_row_count(
        prices, estimated_rows, "scheme_code"
    ).sortWithinPartitions(*SERIES_KEY)
