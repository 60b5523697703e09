"""Build near-duplicate clusters from candidate buckets. Shared by text and embedding deduplication.

Exact duplicates are collapsed into one node with a copy count. The ``crowds`` module splits large buckets into
blocks, and each pair of blocks forms a tile. Tiles are prefiltered on small sketches, so full contents are shuffled
only for items that have a candidate match. Each pair is counted only in the lowest bucket it shares, and tiles
return link counts and spanning edges, so no step materializes all pairs in a group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.functions.columns import alias_expressions
from claimforge.llm.tiles import PairPredicate, link_tiles, screen_tiles
from claimforge.operators.components import connected_components, to_undirected_edges
from claimforge.operators.joins import salted_join
from claimforge.workspace import materialize_as_parquet

BLOCK_ITEMS = 1_024
# A pair at the threshold passes the prefilter unless its sketch estimate is off by this many standard deviations.
SKETCH_SIGMAS = 4.75


def deduplicate_by_digest(items: DataFrame, *shared_cols: str) -> DataFrame:
    """Deduplicate ``(id, key, digest)`` items to one materialized row per non-null ``digest``.

    Each row has a numeric ``node`` id, the number of ``copies``, the ``first`` item by id, and ``shared_cols``.
    """
    first = "min(struct(id IS NULL AS lacks_id, id, key))"
    aggregates = alias_expressions(
        copies="count(*)", first=first, **{name: f"max({name})" for name in shared_cols}
    )
    nodes = items.filter("digest IS NOT NULL").groupBy("digest").agg(*aggregates)
    return materialize_as_parquet(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )


def add_earlier_buckets(members: DataFrame) -> DataFrame:
    """Add an ``earlier`` column to each ``(bucket, node)`` row, listing the node's lower-numbered buckets."""
    with_buckets = members.withColumn(
        "earlier", F.collect_set("bucket").over(Window.partitionBy("node"))
    )
    return with_buckets.withColumn(
        "earlier", F.filter("earlier", lambda other: other < F.col("bucket"))
    )


def assign_tiles(members: DataFrame) -> DataFrame:
    """Explode each member into one row per ``tile`` (block pair), with the ``side`` its ``block`` is on.

    Each block is paired with the first ``partners`` blocks of its bucket, which may include itself.
    """
    block_pairs = members.withColumn(
        "other", F.expr("explode(sequence(0L, partners - 1))")
    )
    tile = "xxhash64(bucket, least(block, other), greatest(block, other))"
    side = "tinyint(sign(block - other))"
    return block_pairs.select("*", *alias_expressions(tile=tile, side=side)).drop(
        "block", "partners", "other"
    )


def filter_by_sketch(tiles: DataFrame, sketches_match: PairPredicate) -> DataFrame:
    """Keep the rows of ``tiles`` whose ``sketch`` is similar to that of at least one row they are paired with."""

    def filter_partition(batches):
        return screen_tiles(batches, sketches_match)

    return _partition_by_tile(tiles).mapInArrow(
        filter_partition, tiles.drop("sketch").schema
    )


def compute_links(candidates: DataFrame, contents_match: PairPredicate) -> DataFrame:
    """Run :func:`link_tiles` and materialize the result. Candidate rows must include ``content`` and ``copies``."""

    def link_partition(batches):
        return link_tiles(batches, contents_match)

    tiles = _partition_by_tile(
        candidates.select(
            "tile", "side", "node", "clique", "earlier", "copies", "content"
        )
    )
    return materialize_as_parquet(
        tiles.mapInArrow(link_partition, "node long, peer long, links long")
    )


def _partition_by_tile(tiles: DataFrame) -> DataFrame:
    """Repartition and sort by tile.

    A tile's cost is not proportional to its size in bytes, so an explicit partition count is used to prevent Spark
    from coalescing small partitions.
    """
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.repartition(num_partitions, "tile").sortWithinPartitions("tile")


def classes(items: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Assign items to clusters using the connected components of ``links``.

    Returns each item's ``id``, ``key``, ``class_id`` (the smallest id in its cluster), ``n_links`` and ``kept``
    (whether it is the cluster's representative, the first item by id).
    """
    components = connected_components(to_undirected_edges(links, "node", "peer"))
    degrees = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    linked_nodes = materialize_as_parquet(
        nodes.join(degrees, "node", "left")
        .filter("copies > 1 OR links > 0")
        .select(
            "digest",
            "copies",
            "first",
            *alias_expressions(
                n_links="copies - 1 + coalesce(links, 0)",
                component="coalesce(component, node)",
            ),
        )
    )
    clusters = linked_nodes.groupBy("component").agg(
        *alias_expressions(leader="min(first)", nodes="count(*)")
    )
    assignments = salted_join(
        linked_nodes, clusters, ["component"], size="nodes"
    ).select("digest", "n_links", "leader")
    return salted_join(
        items.select("id", "key", "digest"), assignments, ["digest"], "left"
    ).select(
        "id",
        "key",
        *alias_expressions(
            class_id="coalesce(leader.id, id)",
            n_links="coalesce(n_links, 0)",
            kept="coalesce(key = leader.key, true)",
        ),
    )
