"""Split candidate buckets into blocks and link large near-duplicate groups without all-pairs comparison.

A large group produces a skewed bucket in every run or hash table. Its pivot is its most central node, the one in
the largest of those buckets. Jaccard and angular distance satisfy the triangle inequality, so all nodes within half
the distance threshold of a pivot match each other. They form a clique, whose links are counted with one comparison
per node. Only pairs that do not share a clique are compared in tiles, and the result equals that of comparing all
pairs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions.columns import alias_expressions
from claimforge.llm import linking
from claimforge.llm.tiles import PairPredicate
from claimforge.operators.joins import join_lookup
from claimforge.workspace import materialize_with_count, materialize_as_parquet

# Prevents rounding errors from placing a pair just below the similarity threshold in the same clique.
CLIQUE_MARGIN = 1e-9

# Adds the ``copies`` and ``content`` columns for each row's ``node``.
ContentFetcher = Callable[[DataFrame], DataFrame]


def split_skewed_buckets(
    members: DataFrame, fetch_content: ContentFetcher, is_clique_match: PairPredicate
) -> tuple[DataFrame, DataFrame]:
    """Return the ``(bucket, node, room)`` rows prepared for :func:`linking.assign_tiles`, and the intra-clique links.

    Skewed buckets with the same pivot contain mostly the same nodes, so they are merged and processed once.

    Args:
        is_clique_match: Checks whether two nodes' contents are within half the maximum distance of a match.
    """
    sizes = members.groupBy("bucket").agg(F.sum("room").alias("size"))
    sizes, skewed_bucket_count = materialize_with_count(
        sizes.filter(f"size > {linking.BLOCK_ITEMS}")
    )
    single_block_columns = {"block": F.lit(0).cast("long"), "partners": F.lit(1)}
    if skewed_bucket_count == 0:
        empty_links = members.selectExpr("node", "node AS peer", "0L AS links").limit(0)
        return (
            members.withColumns(
                {**single_block_columns, "clique": F.lit(None).cast("long")}
            ).drop("room"),
            empty_links,
        )

    with_sizes = join_lookup(
        members, sizes, ["bucket"], lookup_size=skewed_bucket_count
    )
    skewed_members = _add_pivots(
        materialize_as_parquet(with_sizes.filter("size IS NOT NULL"))
    )
    cliques, clique_node_count = materialize_with_count(
        _find_cliques(skewed_members, fetch_content, is_clique_match)
    )

    def add_clique(df: DataFrame) -> DataFrame:
        return join_lookup(
            df, cliques.drop("copies"), ["node"], lookup_size=clique_node_count
        )

    unskewed_members = add_clique(
        with_sizes.filter("size IS NULL").select(members.columns)
    ).withColumns(single_block_columns)
    merged_members = (
        skewed_members.withColumn("bucket", F.xxhash64("pivot.node"))
        .select(members.columns)
        .distinct()
    )
    with_blocks = _assign_blocks(materialize_as_parquet(add_clique(merged_members)))
    return unskewed_members.unionByName(with_blocks).drop("room"), _build_clique_links(
        cliques
    )


def _add_pivots(skewed_members: DataFrame) -> DataFrame:
    """Add each bucket's ``pivot``: the ``weight`` and ``node`` of the member with the largest total bucket size."""
    weights = skewed_members.groupBy("node").agg(
        *alias_expressions(weight="sum(size)", buckets="collect_list(bucket)")
    )
    candidates = weights.select(
        *alias_expressions(bucket="explode(buckets)", pivot="struct(weight, node)")
    )
    return join_lookup(
        skewed_members,
        candidates.groupBy("bucket").agg(F.max("pivot").alias("pivot")),
        ["bucket"],
    )


def _find_cliques(
    skewed_members: DataFrame,
    fetch_content: ContentFetcher,
    is_clique_match: PairPredicate,
) -> DataFrame:
    """Return ``node``, ``copies`` and ``clique`` for nodes within the clique radius of their highest-weight pivot."""
    candidates = skewed_members.groupBy("node").agg(
        *alias_expressions(clique="max(pivot).node", room="max(room)")
    )
    block_counts = candidates.groupBy("clique").agg(
        *alias_expressions(blocks=f"ceil(sum(room) / {linking.BLOCK_ITEMS})")
    )
    block_counts, clique_count = materialize_with_count(block_counts)
    salted_candidates = join_lookup(
        candidates, block_counts, ["clique"], lookup_size=clique_count
    ).select(
        "clique",
        "node",
        *alias_expressions(block="pmod(xxhash64(node), blocks)", side="1Y"),
    )
    pivots = block_counts.select(
        "clique",
        *alias_expressions(
            node="clique", block="explode(sequence(0L, blocks - 1))", side="-1Y"
        ),
    )
    tiles = fetch_content(
        salted_candidates.union(pivots).withColumn(
            "tile", F.xxhash64("clique", "block")
        )
    )
    matches = linking.filter_by_sketch(
        tiles.withColumnsRenamed({"content": "sketch", "clique": "pivot"}),
        is_clique_match,
    )
    return matches.filter("side > 0").selectExpr("node", "copies", "pivot AS clique")


def _assign_blocks(skewed_members: DataFrame) -> DataFrame:
    """Add the ``block`` and ``partners`` columns.

    Each bucket's largest clique occupies its last blocks, which are compared only with blocks outside that clique.
    """
    clique_sizes = skewed_members.groupBy("bucket", "clique").agg(
        F.sum("room").alias("room")
    )
    layouts = (
        clique_sizes.groupBy("bucket")
        .agg(
            *alias_expressions(
                room="sum(room)",
                core="max(struct(IF(clique IS NULL, 0, room) AS room, clique))",
            )
        )
        .select(
            "bucket",
            *alias_expressions(
                core_clique="core.clique",
                core_blocks=f"ceil(core.room / {linking.BLOCK_ITEMS})",
                loose_blocks=f"ceil((room - core.room) / {linking.BLOCK_ITEMS})",
            ),
        )
    )
    in_core_clique = "clique = core_clique"
    node_hash = "xxhash64(node)"
    block_columns = alias_expressions(
        block=f"IF({in_core_clique}, loose_blocks + pmod({node_hash}, core_blocks), pmod({node_hash}, loose_blocks))",
        partners=f"loose_blocks + IF({in_core_clique}, 0, core_blocks)",
    )
    return (
        join_lookup(skewed_members, layouts, ["bucket"])
        .select(*skewed_members.columns, *block_columns)
        .filter("partners > 0")
    )


def _build_clique_links(cliques: DataFrame) -> DataFrame:
    """Link each node to all copies of the other nodes in its clique, in the :func:`linking.compute_links` schema."""
    totals = cliques.groupBy("clique").agg(
        *alias_expressions(total="sum(copies)", peer="min(node)")
    )
    link_counts = join_lookup(cliques, totals, ["clique"]).selectExpr(
        "node", "peer", "total - copies AS links"
    )
    return link_counts.filter("links > 0")
