"""A sparse date index for each price series, maintained in Spark's keyed state store.

The index (the `outline` column) is a sorted list of a series' first date in each month plus its
last date, encoded with `unix_date`. Indexing the union of two partial indexes gives the index of
the combined data, so the result is unaffected by out-of-order or duplicate prices.
"""

import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fundspark.sources.batches import month_partition_sql

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STATE_SCHEMA = "outline array<int>"
_OUTPUT_SCHEMA = f"scheme_code string, {_STATE_SCHEMA}"
_ARROW_BATCHES_PER_CHUNK = 100


def stream_date_indexes(prices: DataFrame) -> DataFrame:
    """Emit the full date index (`outline`) of every scheme in each micro-batch of `prices`.

    Each task pre-aggregates its prices by scheme to mitigate skew. Even a scheme with a third of
    all prices sends only one small row per million prices to the stateful operator.
    """
    dates_df = prices.selectExpr(
        "scheme_code",
        f"{month_partition_sql('nav_date')} AS month",
        "unix_date(nav_date) AS day",
    )
    by_scheme = dates_df.mapInArrow(
        _build_partial_date_indexes, _OUTPUT_SCHEMA
    ).groupBy("scheme_code")
    return by_scheme.applyInPandasWithState(
        _update_date_index_state,
        _OUTPUT_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def build_date_index(epoch_days: np.ndarray) -> np.ndarray:
    sorted_days = np.unique(epoch_days)
    _, month_starts = np.unique(
        sorted_days.astype("M8[D]").astype("M8[M]"), return_index=True
    )
    return sorted_days[np.union1d(month_starts, [len(sorted_days) - 1])]


def _build_partial_date_indexes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _ARROW_BATCHES_PER_CHUNK):
        by_month = pa.Table.from_batches(chunk).group_by(
            ["scheme_code", "month"], use_threads=False
        )
        month_bounds = by_month.aggregate([("day", "min"), ("day", "max")])
        boundary_days = pa.concat_tables(
            pa.table(
                {
                    "scheme_code": month_bounds["scheme_code"],
                    "day": month_bounds[bound_col],
                }
            )
            for bound_col in ("day_min", "day_max")
        )
        days_by_scheme = boundary_days.group_by(
            "scheme_code", use_threads=False
        ).aggregate([("day", "list")])
        yield from days_by_scheme.rename_columns({"day_list": "outline"}).to_batches()


def _update_date_index_state(
    key: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    date_index = np.array(state.get[0] if state.exists else [], np.int64)
    for pdf in parts:
        date_index = build_date_index(np.concatenate([date_index, *pdf["outline"]]))
    state.update((date_index.tolist(),))
    yield pd.DataFrame({"scheme_code": key, "outline": [date_index.astype(np.int32)]})
