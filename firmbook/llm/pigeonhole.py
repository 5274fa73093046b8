"""Exact Hamming distance self-join for 64-bit fingerprints.

Based on the generalised pigeonhole principle (Qin et al., ICDE 2018). Split the bits into parts and
assign each part a threshold t >= -1 such that sum(t + 1) = max_distance + 1. Any fingerprint within
the maximum distance is then within the threshold in at least one part. Thresholds are chosen per
fingerprint to avoid probing parts that would produce many candidates.
"""

import itertools
import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.llm.arrays import chunk_by_size, members
from firmbook.llm.linking import UnionFind, group_into_tiles
from firmbook.llm.sums import sum_over_tasks
from firmbook.sources.scratch import materialize

BITS = 64

# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 50

# Above this count, the false positives from three parts cost more than the extra probes for two.
_FINGERPRINTS_FOR_TWO_PARTS = 2 * 10**9

_PAIRS_PER_STEP = 1 << 20


def find_hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    parts: int | None = None,
    cell_rows: int = 2048,
) -> DataFrame:
    """Return (node, target) edges connecting fingerprints within ``max_distance`` of each other.

    The edges form the same connected components as the full set of matching pairs.
    ``fingerprints`` must be materialized and unique on ``node``. The number of ``parts`` and the
    index entries per cell (``cell_rows``) do not affect the result.
    """
    nodes = fingerprints.select("node")
    num_nodes, correlation = _bit_correlation(nodes)
    parts = parts or (3 if num_nodes < _FINGERPRINTS_FOR_TWO_PARTS else 2)
    if not 2 <= parts <= BITS // 2:
        raise ValueError(f"parts must be 2 to {BITS // 2}")
    bit_groups = group_bits(correlation, parts)
    plans = materialize(_build_probe_plans(nodes, bit_groups, max_distance))

    index_entries = plans.selectExpr("node", "part", "signature", "true AS resident")
    max_threshold, probes_per_entry = plans.agg(
        F.max("threshold"), F.ceil(F.avg("probes"))
    ).first()
    masks = F.from_json(
        F.lit(json.dumps(_flip_masks(len(bit_groups[0]), max_threshold or 0))),
        "array<bigint>",
    )
    probes = (
        plans.withColumn("flip", F.explode(F.slice(masks, 1, "probes")))
        .filter(F.expr("shiftright(flip, width) = 0"))
        .selectExpr(
            "node", "part", "signature ^ flip AS signature", "false AS resident"
        )
    )
    num_cells = max(1, num_nodes * parts // cell_rows)
    bucketed = index_entries.union(probes).selectExpr(
        "node",
        "resident",
        f"signature * {parts} + part AS bucket",
        f"pmod(xxhash64(bucket), {num_cells}) AS cell",
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile, max_distance)

    tiles = group_into_tiles(
        bucketed, ["cell"], 2 * cell_rows, 4 * cell_rows * (probes_per_entry or 1)
    )
    return tiles.applyInArrow(verify_tile, "node bigint, target bigint")


def _bits(batch: pa.RecordBatch) -> np.ndarray:
    as_bytes = batch["node"].to_numpy().astype("<i8").view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(-1, BITS)


def _extract_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack each fingerprint's bits at ``positions`` into an integer."""
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _bit_correlation(nodes: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the absolute correlation between each pair of bits."""

    def update_moments(moments: np.ndarray, batch: pa.RecordBatch) -> None:
        augmented = np.column_stack([_bits(batch), np.ones(len(batch))])
        moments += augmented.T @ augmented

    moments = sum_over_tasks(nodes, update_moments, (BITS + 1, BITS + 1))
    num_nodes = moments[BITS, BITS]
    bit_counts = moments[BITS, :BITS]
    covariance = moments[:BITS, :BITS] * num_nodes - np.outer(bit_counts, bit_counts)
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1))
    return int(num_nodes), np.abs(covariance) / np.outer(stddev, stddev)


def group_bits(correlation: np.ndarray, parts: int) -> list[np.ndarray]:
    """Group correlated bits into parts of nearly equal width, widest first.

    This confines skew to a few parts, which threshold allocation can then avoid probing.
    """
    affinity = correlation - np.diag(correlation.diagonal())
    unassigned, bit_groups = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, parts)):
        part = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(affinity[np.ix_(unassigned, part)].sum(axis=1).argmax())
            )
        bit_groups.append(np.array(part))
    return bit_groups


def _counts_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return ``counts[d, v]``, the number of observations at Hamming distance d from value v."""
    counts = np.zeros((max_distance + 1, len(histogram)))
    counts[0] = histogram
    values = np.arange(len(histogram))
    for bit in range(len(histogram).bit_length() - 1):
        counts[1:] += counts[:-1, values ^ (1 << bit)]
    return counts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds for each row by dynamic programming over the parts.

    ``costs[part, t + 1, row]`` is the cost of threshold t, for t from -1 to the maximum distance.
    """
    parts, num_thresholds, num_rows = costs.shape
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        options = [
            part_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_thresholds)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocations = np.empty((parts, num_rows), np.int64)
    allocations[0] = num_thresholds - 1
    for part in range(parts - 1, 0, -1):
        allocations[part] = choices[part - 1][allocations[0], np.arange(num_rows)]
        allocations[0] -= allocations[part]
    return allocations - 1


def _build_probe_plans(
    nodes: DataFrame, bit_groups: list[np.ndarray], max_distance: int
) -> DataFrame:
    """Return one row per fingerprint and part with its signature, threshold and probe count.

    Candidate counts are estimated from exact histograms of each part's two halves, assuming the
    halves are independent.
    """
    halves = [half for part in bit_groups for half in np.array_split(part, 2)]

    def update_histograms(histograms: np.ndarray, batch: pa.RecordBatch) -> None:
        bits = _bits(batch)
        for histogram, half in zip(histograms, halves, strict=True):
            histogram += np.bincount(
                _extract_bits(bits, half), minlength=len(histogram)
            )

    histograms = sum_over_tasks(
        nodes, update_histograms, (len(halves), 1 << len(halves[0]))
    )
    num_nodes = max(histograms[0].sum(), 1)
    count_tables = nodes.sparkSession.sparkContext.broadcast(
        [_counts_by_distance(histogram, max_distance) for histogram in histograms]
    )
    distances = range(max_distance + 1)
    probe_counts = np.cumsum(
        [0, *(math.comb(len(bit_groups[0]), distance) for distance in distances)]
    )

    def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _bits(batch)
            half_counts = [
                table[:, _extract_bits(bits, half)]
                for table, half in zip(count_tables.value, halves)
            ]
            candidates = np.zeros((len(bit_groups), len(probe_counts), len(batch)))
            for part, (low, high) in enumerate(
                zip(half_counts[::2], half_counts[1::2])
            ):
                for distance in distances:
                    candidates[part, distance + 1] = (
                        low[: distance + 1] * high[distance::-1]
                    ).sum(axis=0) / num_nodes
            thresholds = allocate_thresholds(
                candidates.cumsum(axis=1) + _PROBE_COST * probe_counts[:, None]
            )
            for part, positions in enumerate(bit_groups):
                yield pa.record_batch(
                    {
                        "node": batch["node"],
                        "part": np.full(len(batch), part, np.int32),
                        "width": np.full(len(batch), len(positions), np.int32),
                        "signature": _extract_bits(bits, positions),
                        "threshold": thresholds[part],
                        "probes": probe_counts[thresholds[part] + 1].astype(np.int32),
                    }
                )

    schema = "node bigint, part int, width int, signature bigint, threshold bigint, probes int"
    return nodes.mapInArrow(plan_probes, schema)


def _flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all masks with at most ``max_flips`` bits set, in ascending order of popcount."""
    return [
        sum(1 << bit for bit in positions)
        for num_flips in range(max_flips + 1)
        for positions in itertools.combinations(range(width), num_flips)
    ]


def _verify_candidates(tile: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with its bucket's entries and return a spanning forest of the matches.

    Each edge points to the smallest fingerprint in its component, regardless of input row order.
    """
    buckets = tile["bucket"].to_numpy()
    nodes = tile["node"].to_numpy()
    unique_nodes, node_idx = np.unique(nodes, return_inverse=True)
    order = np.argsort(buckets)
    is_entry = tile["resident"].to_numpy()[order]
    entries = order[is_entry]
    probes = order[~is_entry]
    bucket_starts = np.searchsorted(buckets[entries], buckets[probes])
    bucket_sizes = (
        np.searchsorted(buckets[entries], buckets[probes], "right") - bucket_starts
    )

    union_find = UnionFind(len(unique_nodes))
    unsigned = nodes.view(np.uint64)
    for chunk in chunk_by_size(bucket_sizes, _PAIRS_PER_STEP):
        probe_idx, entry_offsets = members(bucket_sizes[chunk])
        left = probes[chunk][probe_idx]
        right = entries[bucket_starts[chunk][probe_idx] + entry_offsets]
        is_match = np.bitwise_count(unsigned[left] ^ unsigned[right]) <= max_distance
        union_find.join(node_idx[left[is_match]], node_idx[right[is_match]])
    targets = unique_nodes[union_find.roots]
    return pa.table({"node": unique_nodes, "target": targets}).filter(
        unique_nodes != targets
    )
