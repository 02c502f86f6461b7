"""Link all 64-bit fingerprints within a Hamming distance using exact vantage-point tree search.

Each node partitions fingerprints into those inside and outside a radius of its vantage point. By
the triangle inequality, if two fingerprints differ in `margin` bits, their distances to the vantage
point differ by at most `margin`. Only fingerprints that close to the boundary need to be replicated
to the other side.

This prunes little over all 64 bits, since most distances are within 4 of the median, so the bits
are split into bands with one tree each. With 4 differing bits and three bands, some band contains
at most 1 of them, so a margin of 1 finds every pair. Leaves compare full fingerprints.

The upper levels are fitted to a bounded sample and route each fingerprint to its primary shard
(where `resides` is true) and, as a replica, to shards whose boundary it overlaps. Each task builds
the lower levels for its shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

# The sample affects only shard balance, not correctness. It also bounds the shard count, and
# therefore the size of the broadcast node and shard-size tables.
MAX_SAMPLE = 1 << 19
SAMPLE_PER_SHARD = 64

_VANTAGE_TRIALS = 3
_LEAF_COMPARISONS = 1 << 17
_NODE_DTYPE = np.dtype(
    [("band", "u8"), ("vantage", "u8"), ("radius", "i8"), ("inner", "i8")]
)
_LEAF = -1


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int = 16_384,
    task_rows: int = 1 << 20,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as all pairs within `max_distance`.

    Each task returns a spanning forest of its pairs, so the edge count is linear in the input size.

    Args:
        fingerprints: distinct values in a `fingerprint` column; should be cheap to rescan.
        shard_size: target number of primary fingerprints per shard.
        task_rows: shards with more rows than this, including replicas, are split across tasks.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be from 0 to 63, got {max_distance}")
    n_trees = max_distance // 2 + 1
    margin = max_distance // n_trees
    bands = [
        sum(1 << bit for bit in range(tree, 64, n_trees)) for tree in range(n_trees)
    ]
    fingerprints = fingerprints.select("fingerprint")
    nodes = fingerprints.sparkSession.sparkContext.broadcast(
        _build_upper_levels(fingerprints, bands, shard_size)
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _route_to_shards(
                _fingerprints_to_numpy(batch), nodes.value, n_trees, margin
            )

    def search_shard(shard: pa.Table) -> pa.Table:
        points = _fingerprints_to_numpy(shard)
        band = nodes.value["band"][shard["shard"][0].as_py()]
        parent = np.arange(len(points))
        for a, b in _find_close_pairs(
            points, shard["resides"].to_numpy(), band, margin, max_distance
        ):
            _union(parent, a, b)
        non_roots = np.flatnonzero(parent != np.arange(len(points)))
        signed = points.view(np.int64)
        return pa.table(
            {"a": signed[non_roots], "b": signed[_find_roots(parent, non_roots)]}
        )

    members = fingerprints.mapInArrow(
        route_batches, "shard long, fingerprint long, resides boolean"
    )
    tiles = _tile_oversized_shards(materialize(members), task_rows)
    return tiles.groupBy("shard", "low", "high").applyInArrow(
        search_shard, "a long, b long"
    )


def _build_upper_levels(
    fingerprints: DataFrame, bands: list[int], shard_size: int
) -> np.ndarray:
    """Build the node array, roots first. Outer children follow inner ones; leaves are shards."""
    fraction = min(
        SAMPLE_PER_SHARD / shard_size, MAX_SAMPLE / max(fingerprints.count(), 1), 1.0
    )
    sample = _fingerprints_to_numpy(
        fingerprints.sample(fraction, seed=0).limit(2 * MAX_SAMPLE).toArrow()
    )
    max_leaf_size = min(SAMPLE_PER_SHARD, shard_size)
    nodes = []
    queue = [(np.uint64(band), sample) for band in bands]
    for band, points in queue:
        if len(points) > max_leaf_size and (
            split := _find_balanced_split(points, band)
        ):
            is_outside = _distance_beyond_radius(points, band, *split) > 0
            nodes.append((band, *split, len(queue)))
            queue += [(band, points[~is_outside]), (band, points[is_outside])]
        else:
            nodes.append((band, 0, 0, _LEAF))
    return np.array(nodes, _NODE_DTYPE)


def _route_to_shards(
    points: np.ndarray, nodes: np.ndarray, n_trees: int, margin: int
) -> Iterator[pa.RecordBatch]:
    """Route points to shards by traversing all trees breadth-first."""
    node_idx = np.repeat(np.arange(n_trees), len(points))
    points = np.tile(points, n_trees)
    is_primary = np.ones(len(points), bool)
    while len(points):
        is_leaf = nodes["inner"][node_idx] == _LEAF
        yield pa.record_batch(
            [node_idx[is_leaf], points[is_leaf].view(np.int64), is_primary[is_leaf]],
            ["shard", "fingerprint", "resides"],
        )
        node = nodes[node_idx[~is_leaf]]
        points = points[~is_leaf]
        is_primary = is_primary[~is_leaf]
        signed_dist = _distance_beyond_radius(
            points, node["band"], node["vantage"], node["radius"]
        )
        inner_mask, outer_mask = _assign_sides(signed_dist, is_primary, margin)
        node_idx = np.concatenate(
            [node["inner"][inner_mask], node["inner"][outer_mask] + 1]
        )
        points = np.concatenate([points[inner_mask], points[outer_mask]])
        is_primary = np.concatenate(
            [is_primary[inner_mask], (is_primary & (signed_dist > 0))[outer_mask]]
        )


def _tile_oversized_shards(members: DataFrame, task_rows: int) -> DataFrame:
    """Split oversized shards into primary blocks and replica blocks.

    Each primary block is paired with every block to form a tile keyed by (`low`, `high`). Replicas
    do not need to be compared with each other.
    """
    block_counts = members.groupBy("shard").agg(
        F.ceil(F.count_if("resides") / task_rows).alias("homes"),
        F.ceil(F.count_if(~F.col("resides")) / task_rows).alias("visits"),
        (F.count("*") > task_rows).alias("overfull"),
    )
    block_id = "pmod(xxhash64(fingerprint), IF(resides, homes, visits)) + IF(resides, 0, homes)"
    n_paired_blocks = "IF(resides, homes + visits, homes)"
    return (
        members.join(F.broadcast(block_counts), "shard")
        .withColumn("own", F.expr(f"IF(overfull, {block_id}, 0)"))
        .withColumn(
            "other",
            F.expr(f"explode(sequence(0, IF(overfull, {n_paired_blocks}, 1) - 1))"),
        )
        .selectExpr(
            *members.columns, "least(own, other) AS low", "greatest(own, other) AS high"
        )
    )


def _find_close_pairs(
    points: np.ndarray,
    is_primary: np.ndarray,
    band: np.uint64,
    margin: int,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build a shard's tree and yield the indices of pairs within `max_distance` in each leaf."""
    stack = [(np.arange(len(points)), is_primary)]
    while stack:
        members, is_primary = stack.pop()
        primaries = members[is_primary]
        member_points = points[members]
        should_split = len(primaries) * len(members) > _LEAF_COMPARISONS
        if should_split and (split := _find_balanced_split(points[primaries], band)):
            signed_dist = _distance_beyond_radius(member_points, band, *split)
            inner_mask, outer_mask = _assign_sides(signed_dist, is_primary, margin)
            stack.append((members[inner_mask], is_primary[inner_mask]))
            stack.append(
                (members[outer_mask], (is_primary & (signed_dist > 0))[outer_mask])
            )
            continue
        chunk_size = max(_LEAF_COMPARISONS // len(members), 1)
        for start in range(0, len(primaries), chunk_size):
            chunk = primaries[start : start + chunk_size]
            is_close = (
                np.bitwise_count(points[chunk, None] ^ member_points) <= max_distance
            )
            rows, columns = np.divmod(np.flatnonzero(is_close), len(members))
            yield chunk[rows], members[columns]


def _find_balanced_split(
    points: np.ndarray, band: np.uint64
) -> tuple[np.uint64, int] | None:
    """Return the most balanced (vantage, radius) tried, or None if all points match on the band."""
    best_split, best_balance = None, 0
    for vantage in points[:: len(points) // _VANTAGE_TRIALS + 1]:
        n_inside = np.bincount(
            _distance_beyond_radius(points, band, vantage, 0)
        ).cumsum()
        balance = np.minimum(n_inside, len(points) - n_inside)
        if balance.max() > best_balance:
            best_split = (vantage, int(balance.argmax()))
            best_balance = balance.max()
    return best_split


def _distance_beyond_radius(points: np.ndarray, band, vantage, radius) -> np.ndarray:
    """Return the in-band Hamming distance to `vantage` minus `radius`; zero or less is inside."""
    return np.bitwise_count((points ^ vantage) & band).astype(np.int64) - radius


def _assign_sides(
    signed_dist: np.ndarray, is_primary: np.ndarray, margin: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks selecting the points routed to the inner and outer child.

    Primary points on opposite sides only need to be compared once, which is done in the outer child.
    """
    return signed_dist <= np.where(is_primary, 0, margin), signed_dist > -margin


def _union(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a = _find_roots(parent, a)
        b = _find_roots(parent, b)
        a, b = a[a != b], b[a != b]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parent[parent[nodes]], parent[nodes]):
        parent[nodes] = grandparents
    return grandparents


def _fingerprints_to_numpy(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
