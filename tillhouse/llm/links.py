"""Cluster similar rows from blocking keys, for any similarity metric, without materialising the pairs in a cluster.

1. Identical rows are deduplicated into one node that records its number of copies.
2. Each blocking key picks a leader among its nodes, and a node joins the neighbourhood of each of its keys' leaders.
   Near-duplicates share many keys but few leaders, so they are paired a few times rather than once per key.
3. Each large neighbourhood gets a centre. Nodes within half the distance threshold of it form its core: by the triangle
   inequality they are all linked to each other, so their links are counted without pairwise comparison.
4. All other pairs are compared in tiles. Small neighbourhoods share a tile. Large ones are split into blocks, with one
   tile per pair of blocks, so per-task work and memory do not grow with cluster size. Each pair is counted only in the
   first group that contains both nodes.
5. Each tile returns one row per linked node, and the per-tile components are merged into global connected components.
"""

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.kernels import component_leaders
from tillhouse.llm.corpus import stored
from tillhouse.llm.ragged import RaggedArray
from tillhouse.llm.sparse import overlap_counts
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.parallelism import repartition_across_tasks

BLOCK_ROWS = 1024

# A row counts as ceil(size / _VALUES_PER_ROW) rows towards the block size.
_VALUES_PER_ROW = 512

# Target size of a tile shared by small neighbourhoods, as a fraction of the block size.
_SHARED_TILE_SHARE = 0.25

# Approximate sample size for computing a centre. Any centre gives the same links; a good one saves more comparisons.
_CENTRE_NODES = 32

_NO_CORE = -1


class Metric(Protocol):
    """A distance between rows that satisfies the triangle inequality, with a threshold for linking them."""

    def are_linked(self, left: RaggedArray, right: RaggedArray) -> np.ndarray:
        """Return a boolean matrix marking the pairs of `left` and `right` rows within the distance threshold."""

    def halved(self) -> "Metric":
        """Return the same metric with at most half the distance threshold."""

    def centre(self, rows: RaggedArray) -> np.ndarray:
        """Return a point that is close to most of the rows."""


def cluster_similar_rows(
    rows: DataFrame,
    generate_keys: Callable[[DataFrame], DataFrame],
    metric: Metric,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Replace `fingerprint` and `values` with `n_links` and `component_id`, the lowest `id` in the connected component.

    `rows` must already be materialised. Rows with the same fingerprint are linked; a row with a null fingerprint has
    no links. `generate_keys` maps nodes `(node, rank, size, values)` to blocking keys `(node, rank, size, key)`; a null
    rank prevents a node from leading that key. All links between nodes sharing a key that has a leader are found.
    """
    linkable = rows.dropna(subset="fingerprint")
    deduplicated = linkable.groupBy("fingerprint").agg(
        F.min("id").alias("first_id"),
        count("*").alias("copies"),
        first("values").alias("values"),
    )
    nodes = stored(deduplicated.withColumn("node", monotonically_increasing_id()))
    rank = shiftrightunsigned(xxhash64("fingerprint"), 1)
    keys = stored(
        generate_keys(
            nodes.select(
                "node", rank.alias("rank"), size("values").alias("size"), "values"
            )
        )
    )
    members = _build_memberships(keys)

    loads = stored(members.groupBy("leader").agg(F.sum("cost").alias("load")))
    shared_load = _SHARED_TILE_SHARE * block_rows
    small_load, max_load = loads.agg(
        F.sum(when(col("load") <= shared_load, col("load"))), F.max("load")
    ).first()
    members = members.join(loads, "leader")
    if (max_load or 0) > block_rows:
        cores = _find_core_nodes(nodes, members.where(col("load") > block_rows), metric)
    else:
        cores = nodes.select("node", "copies", col("node").alias("core")).limit(0)
    assignments = _assign_blocks(
        members.join(cores, "node", "left"),
        block_rows,
        int((small_load or 0) / shared_load) + 1,
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, metric)

    tile_keys = ["group", "low_block", "high_block"]
    tiles = repartition_across_tasks(_tiles(nodes, assignments), *tile_keys).groupBy(
        *tile_keys
    )
    tile_links = tiles.applyInArrow(compare, "node bigint, leader bigint, links bigint")
    core_totals = cores.groupBy("core").agg(
        F.min("node").alias("leader"), F.sum("copies").alias("total")
    )
    core_links = cores.join(stored(core_totals), "core").selectExpr(
        "node", "leader", "total - copies AS links"
    )

    labelled = linkable.join(
        _label_components(nodes, stored(tile_links.unionByName(core_links))),
        "fingerprint",
    )
    singletons = rows.where("fingerprint IS NULL").withColumns(
        {"n_links": lit(0), "component_id": col("id")}
    )
    return labelled.unionByName(singletons).drop("fingerprint", "values")


def _build_memberships(keys: DataFrame) -> DataFrame:
    """Return one row per `node` and `leader` of a shared key, with the node's `cost` in block rows."""
    key_stats = keys.groupBy("key").agg(
        F.min("rank").alias("leader"), count("*").alias("nodes")
    )
    leaders = stored(key_stats.where("nodes > 1 AND leader IS NOT NULL").drop("nodes"))
    cost = ceil(col("size") / _VALUES_PER_ROW).alias("cost")
    return stored(keys.join(leaders, "key").select("node", cost, "leader").distinct())


def _find_core_nodes(nodes: DataFrame, members: DataFrame, metric: Metric) -> DataFrame:
    """Return `node`, `copies` and `core` for each node that lies in the core of its largest neighbourhood."""
    half_metric = metric.halved()

    def compute_centre(sample: pa.Table) -> pa.Table:
        return pa.table(
            {
                "core": sample["core"][:1],
                "centre": [metric.centre(_column_to_ragged(sample, "values"))],
            }
        )

    def filter_core_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for core in batch["core"].unique():
                group = batch.filter(pc.equal(batch["core"], core))
                in_core = half_metric.are_linked(
                    RaggedArray.of_lists(group["values"]),
                    RaggedArray.of_lists(group["centre"][:1]),
                )
                yield group.select(["node", "copies", "core"]).filter(in_core[:, 0])

    largest_by_node = members.groupBy("node").agg(
        F.max(struct("load", "leader", "cost")).alias("home")
    )
    candidates = stored(
        nodes.join(largest_by_node, "node").selectExpr(
            "node", "copies", "home.leader AS core", "home", "values"
        )
    )
    sample = candidates.where(
        pmod(xxhash64("node"), "home.load") < _CENTRE_NODES * col("home.cost")
    ).groupBy("core")
    centres = stored(
        sample.applyInArrow(
            compute_centre, f"core bigint, centre {dict(nodes.dtypes)['values']}"
        )
    )
    return stored(
        candidates.join(centres, "core").mapInArrow(
            filter_core_nodes, "node bigint, copies bigint, core bigint"
        )
    )


def _assign_blocks(
    members: DataFrame, block_rows: int, num_shared_tiles: int
) -> DataFrame:
    """Return each node's `core` and its block assignments in `seats`: group, block and number of partner blocks.

    The blocks of a large neighbourhood's main core are numbered last and paired only with the blocks outside that core.
    """
    core_members = members.where((col("load") > block_rows) & col("core").isNotNull())
    core_loads = core_members.groupBy("leader", "core").agg(F.sum("cost").alias("load"))
    main_cores = stored(
        core_loads.groupBy("leader").agg(F.max(struct("load", "core")).alias("main"))
    )

    core_load = coalesce("main.load", lit(0))
    member_hash = xxhash64("leader", "node")
    outer_blocks = ceil((col("load") - core_load) / block_rows)
    core_blocks = ceil(core_load / block_rows)
    in_main_core = col("core") == col("main.core")
    is_small = col("load") <= _SHARED_TILE_SHARE * block_rows
    assignment = struct(
        when(is_small, -1 - col("leader") % num_shared_tiles)
        .otherwise(col("leader"))
        .alias("group"),
        when(in_main_core, outer_blocks + pmod(member_hash, core_blocks))
        .otherwise(pmod(member_hash, outer_blocks))
        .alias("block"),
        when(in_main_core, outer_blocks)
        .otherwise(outer_blocks + core_blocks)
        .alias("partners"),
    )
    assignments = (
        members.join(main_cores, "leader", "left")
        .groupBy("node", "core")
        .agg(collect_set(assignment).alias("seats"))
    )
    return assignments.fillna(_NO_CORE, "core")


def _tiles(nodes: DataFrame, seats: DataFrame) -> DataFrame:
    """Replicate each node to every tile that includes its block."""
    return (
        nodes.join(seats, "node")
        .select("*", inline("seats"))
        .where("partners > 0")
        .withColumn(
            "earlier",
            F.filter("seats.group", lambda other_group: other_group < col("group")),
        )
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .select(
            "group",
            "low_block",
            "high_block",
            "block",
            "earlier",
            "node",
            "core",
            "copies",
            "values",
        )
    )


def _column_to_ragged(table: pa.Table, column: str) -> RaggedArray:
    return RaggedArray.of_lists(table[column].combine_chunks())


def _compare_tile(tile: pa.Table, metric: Metric) -> pa.Table:
    """Return each linked node's count of linked rows (`links`) and component `leader`, both local to this tile."""
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side]))
        for side in ("low_block", "high_block")
    )
    adjacency = metric.are_linked(
        _column_to_ragged(left, "values"), _column_to_ragged(right, "values")
    )
    if tile["low_block"][0] == tile["high_block"][0]:
        adjacency = np.triu(adjacency, 1)
    left_cores = left["core"].to_numpy()[:, None]
    adjacency &= (left_cores == _NO_CORE) | (left_cores != right["core"].to_numpy())
    left_idx, right_idx = np.nonzero(
        adjacency
        & (
            overlap_counts(
                _column_to_ragged(left, "earlier"), _column_to_ragged(right, "earlier")
            )
            == 0
        )
    )

    endpoints = [left_idx, len(left) + right_idx]
    nodes, copies = (
        np.concatenate([left[name].to_numpy(), right[name].to_numpy()])
        for name in ("node", "copies")
    )
    links = np.bincount(
        np.concatenate(endpoints), copies[np.concatenate(endpoints[::-1])], len(nodes)
    ).astype(np.int64)
    (components,) = component_leaders(
        [pa.record_batch(endpoints * 2, names=["a", "b", "rank_a", "rank_b"])]
    )
    members = components["node"].to_numpy()
    leaders = components["leader"].to_numpy()
    return pa.table(
        {"node": nodes[members], "leader": nodes[leaders], "links": links[members]}
    )


def _label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return `n_links` and `component_id` per fingerprint. Join inputs are materialised so skewed keys can be split."""
    components = connected_components(
        links.where("node != leader").selectExpr("node AS a", "leader AS b")
    )
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = stored(
        nodes.join(degrees, "node", "left")
        .join(components, "node", "left")
        .select(
            "fingerprint",
            "first_id",
            expr("copies - 1 + coalesce(links, 0) AS n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    component_ids = stored(
        labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return labelled.join(component_ids, "component").select(
        "fingerprint", "n_links", "component_id"
    )
