"""Test skew-handling operators on inputs that trigger splitting of large groups."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pytest import approx

from fundspark import queries
from fundspark.analytics import holdings, overlap
from fundspark.operators import lineage
from fundspark.operators.joins import fan_out, lookup
from fundspark.operators.ordering import partition_by_range, with_row_number
from fundspark.queries import sql
from tests.support import (
    assert_same_table,
    configured,
    append_input_file,
    make_df,
    get_physical_plan,
    run_sql,
    values,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

POSITIONS_SCHEMA = "isin string, instrument_isin string, weight double"


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), number)
        for number in range(400)
    ]
    df = make_df(spark, "name string, number int", rows)
    hot_key_df = partition_by_range(df, ["name", "number"]).where("name = 'hot'")
    assert hot_key_df.select("slice").distinct().count() > 1

    counters = defaultdict(lambda: itertools.count(1))
    expected = {number: next(counters[name]) for name, number in reversed(rows)}
    numbered_df = with_row_number(df, [F.desc("number")], ["name"])
    assert dict(values(numbered_df, "number", "position")) == expected


def test_skew_join_applies_between_aggregations_on_the_join_key(spark):
    df = spark.range(0, 30_000, 1, 8).selectExpr("id", "if(id % 3 = 0, id, 0) AS name")
    sizes_df = df.groupBy("name").agg(F.count("*").alias("size"))
    result_df = (
        lookup(df, sizes_df, "name").groupBy("name").agg(F.expr("sum(id / size)"))
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "16",
    }
    with configured(spark, skew_join_conf):
        assert len(result_df.collect()) == 10_000
    assert "skew=true" in get_physical_plan(result_df)


def test_fan_out_spreads_skewed_join_output_across_partitions(spark):
    left_df = spark.range(3000).selectExpr(
        "id", "if(id > 1, 0, if(id = 1, 9, NULL)) AS name"
    )
    right_df = spark.range(40).selectExpr("id AS part", "id % 2 AS name")
    joined_df = fan_out(left_df, right_df, "name", "left")
    assert values(joined_df, "id", "part") == values(
        left_df.join(right_df, "name", "left"), "id", "part"
    )
    partition_sizes = [
        count for _, count in values(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


@pytest.mark.parametrize("name", ["price_revisions", "stream_late_prices"])
def test_repeated_deliveries_of_one_date_match_reference_sql(spark, tmp_path, name):
    rng = random.Random(5)
    dates = ["2026-01-05"] * 30 + ["2026-01-02"]
    rows = [
        (i, "1", rng.choice(dates), rng.choice([1.0, 1.0, 2.0])) for i in range(3000)
    ]
    rows[2000] = (2000, "1", "2026-01-09", 1.0)
    append_input_file(tmp_path, "price_history", rows)
    actual = queries.get_query_registry()[name](spark, str(tmp_path))
    assert_same_table(actual, run_sql(tmp_path, sql.load_statement(name)))


def test_tied_ranks_and_medians_across_range_partitions(spark, awkward_folder):
    actual = queries.analysis.category_ranks(spark, awkward_folder)
    assert_same_table(
        actual, run_sql(awkward_folder, sql.load_statement("category_ranks"))
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(7).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(chain)]
    edges += [(999, spoke) for spoke in range(500, 600)]
    roots = dict(
        values(
            lineage.find_connected_components(
                make_df(spark, "node int, root int", edges)
            )
        )
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_look_through_resolves_deeply_nested_funds_and_reports_cycles(spark):
    rows = [(f"chain{level}", f"chain{level + 1}", 90.0) for level in range(40)]
    rows += [("chain40", "share", 50.0), ("chain0", "share", 10.0)]
    rows += [
        ("a", "b", 1.0),
        ("b", "c", 1.0),
        ("c", "a", 1.0),
        ("c", "chain5", 1.0),
        ("d", "a", 0.0),
    ]
    instruments_df, cyclic_df = holdings.resolve_look_through_holdings(
        make_df(spark, POSITIONS_SCHEMA, rows)
    )
    resolved = {row.isin: row for row in instruments_df.collect()}
    assert set(resolved) == {f"chain{level}" for level in range(40)}
    assert (resolved["chain0"].weight, resolved["chain0"].depth) == (
        approx(10 + 50 * 0.9**40),
        41,
    )
    assert values(cyclic_df) == [("a",), ("b",), ("c",), ("d",)]


@pytest.fixture(scope="module")
def portfolios():
    """Build portfolios that all hold cash and popular shares; some are cash-heavy or duplicates."""
    rng, funds = random.Random(11), {}
    for i in range(1100):
        weights = {
            f"popular{share}": rng.choice([2.0, 5.0])
            for share in rng.sample(range(8), 2)
        }
        weights |= {f"niche{i // 4}-{share}": 14.0 for share in rng.sample(range(8), 5)}
        funds[f"fund{i:04d}"] = weights | {
            "cash": rng.choice([3.0] * 30 + [45.0, 50.0])
        }
    return funds | {f"copy{i}": funds["fund0001"] for i in range(30)}


@pytest.fixture
def positions(spark, portfolios):
    rows = [
        (fund, *position)
        for fund, weights in portfolios.items()
        for position in weights.items()
    ]
    return make_df(spark, POSITIONS_SCHEMA, rows)


def test_overlap_matches_brute_force(portfolios, positions):
    expected = []
    for (fund_a, a), (fund_b, b) in itertools.combinations(
        sorted(portfolios.items()), 2
    ):
        min_weights = [min(a[name], b[name]) for name in a.keys() & b.keys()]
        if sum(min_weights) >= 50:
            expected.append((fund_a, fund_b, len(min_weights), sum(min_weights)))
    assert values(overlap.find_overlapping_funds(positions)) == expected


def test_jaccard_similarity_matches_brute_force(portfolios, positions):
    expected = [
        (fund_a, fund_b, similarity)
        for (fund_a, a), (fund_b, b) in itertools.combinations(
            sorted(portfolios.items()), 2
        )
        if (similarity := len(a.keys() & b.keys()) / len(a.keys() | b.keys())) >= 0.5
    ]
    assert values(overlap.find_similar_portfolios(positions)) == expected
