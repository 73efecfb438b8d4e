"""Group scheme codes into families connected by shared ISINs, for example after mergers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.functions.values import parse_feed_isin
from fundspark.operators import feed
from fundspark.operators.joins import lookup
from fundspark.session import pin


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) > 1 AND bool_or(neighbour < node) AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Large-star connects each node's larger neighbours to the minimum of its neighbourhood, and
    small-star does the same for its smaller neighbours.
    """
    neighbours = _symmetrize_edges(edges)
    min_nodes = neighbours.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("root")
    )
    large_star = (
        neighbours.where("neighbour > node")
        .transform(lookup, min_nodes, "node")
        .selectExpr("neighbour AS node", "root")
    )
    return (
        lookup(
            large_star,
            large_star.groupBy("node").agg(F.min("root").alias("least")),
            "node",
        )
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges from a `node` to a smaller `root`.

    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). A chain converges in a logarithmic number of
    iterations, the edge count never grows, and no node's adjacency list is collected in one place.
    """
    edges = pin(edges.distinct())
    while not _is_star_forest(edges):
        edges = pin(_contract_stars(edges))
    return edges


def find_scheme_families(lines: DataFrame) -> DataFrame:
    """Return each listed scheme code with its family's minimum code, code count and ISIN count."""
    listings = pin(
        feed.explode_isin_fields(lines)
        .select("scheme_code", parse_feed_isin("isin").alias("isin"))
        .distinct()
    )
    # Linking each code to its ISIN's minimum code connects them all without generating every pair.
    min_codes = (
        listings.dropna().groupBy("isin").agg(F.min("scheme_code").alias("owner"))
    )
    components = find_connected_components(
        lookup(listings, min_codes, "isin")
        .where("scheme_code != owner")
        .selectExpr("scheme_code AS node", "owner AS root")
    )
    members = (
        listings.selectExpr("scheme_code AS node", "0 AS owned")
        .unionByName(min_codes.selectExpr("owner AS node", "1 AS owned"))
        .groupBy("node")
        .agg(F.sum("owned").alias("owned"))
        .join(components, "node", "left")
        .selectExpr(
            "node AS scheme_code", "coalesce(root, node) AS family_code", "owned"
        )
    )
    family_stats = members.groupBy("family_code").agg(
        F.count("*").alias("family_size"), F.sum("owned").alias("family_isins")
    )
    return lookup(members.drop("owned"), family_stats, "family_code")
