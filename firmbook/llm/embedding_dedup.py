"""Find near-duplicate vectors with an exact range join on the unit sphere.

A cosine threshold corresponds to a radius around a unit vector. Each vector is assigned to the cell
of its nearest pivot and probes the other cells that the triangle inequality cannot rule out. Cells
are then joined independently.

A cell has two zones. The *core* extends half the radius from the pivot, so all vectors in it are
linked and can be counted without pairwise comparison: a huge group of near duplicates takes linear
time. The rest is the *outer zone*. Further pruning depends on the data; unclustered vectors probe
about half of their label's cells. To limit shuffle volume, cells are combined into *cell groups*
(the ``district`` column) of about one task's size, and a vector probes each group at most once.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.llm.arrays import sizes_to_offsets, find_run_starts
from firmbook.llm.corpus import deduplicate_by_id
from firmbook.llm.linking import UnionFind, group_into_tiles, assign_component_ids
from firmbook.operators.joins import lookup_join
from firmbook.sources.scratch import materialize, materialize_observing

# Slack for distance bounds, well above the floating-point error of a distance.
_TOLERANCE = 1e-6

_SAMPLES_PER_PIVOT = 8
_ROWS_PER_MATMUL = 512
_PAIRS_PER_MATMUL = 1 << 20
_PROBE_TO_BUILD_RATIO = 4

# A cell group's zones must fit in a bigint bitmask.
_MAX_CELLS_PER_GROUP = 31

# Pivot ids and unit vectors, keyed by the hash of (label, dimension).
Pivots = dict[int, tuple[np.ndarray, np.ndarray]]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    cell_rows: int = 1024,
    max_pivot_bytes: int = 32 * 1024 * 1024,
    tile_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Link (vec_id, embedding, label) rows with the same label and similarity >= ``min_cosine``.

    Returns one row per id with ``n_links``, the number of directly linked vectors;
    ``component_id``, the smallest id in the connected component; and ``kept``, whether that is the
    row's own id. One pivot per ``cell_rows`` rows is drawn from a sample of at most
    ``max_pivot_bytes``, and a task holds about ``tile_bytes`` of build-side vectors at a time.
    These three settings do not affect the result.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite value. Vectors of different dimensions are never linked; identical vectors
    are. Rows with a null id are dropped, and for duplicate ids the greatest row is used. Other
    columns are ignored, and empty input returns no rows.
    """
    if not -1 < min_cosine < 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    input_df = embeddings.select("vec_id", "label", "embedding")
    vectors = _with_content_key(
        deduplicate_by_id(input_df, "vec_id", "label", "embedding")
    )
    distinct_df, (num_vectors, max_dim, avg_dim) = materialize_observing(
        vectors.filter("content IS NOT NULL")
        .groupBy("content", "label", "embedding")
        .agg(F.min("vec_id").cast("bigint").alias("node"), F.count("*").alias("copies"))
        .withColumn("space", F.xxhash64("label", F.size("embedding"))),
        F.struct(F.count("*"), F.max(F.size("embedding")), F.avg(F.size("embedding"))),
    )

    radius = math.sqrt(2 - 2 * min_cosine)
    tile_rows = math.ceil(tile_bytes / 8 / (avg_dim or 1))
    bytes_per_pivot = _SAMPLES_PER_PIVOT * (8 * (max_dim or 1) + 64)
    cell_rows = max(
        cell_rows, math.ceil(num_vectors * bytes_per_pivot / max_pivot_bytes)
    )
    pivots = _choose_pivots(
        distinct_df, math.ceil(num_vectors * _SAMPLES_PER_PIVOT / cell_rows), radius
    )
    cells_per_group = min(math.ceil(tile_rows / cell_rows / 2), _MAX_CELLS_PER_GROUP)
    assigned_df = materialize(
        _assign_zones(distinct_df, pivots, radius, cells_per_group)
    )
    links = materialize(
        _find_tile_links(assigned_df, min_cosine, tile_rows).union(
            _find_core_links(assigned_df)
        )
    )

    nodes = distinct_df.selectExpr("content", "node", "node AS first_id", "copies")
    duplicates = materialize(
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .filter("links > 0 OR copies > 1")
        .join(
            assign_component_ids(nodes, links.select("node", "target")), "node", "left"
        )
        .selectExpr(
            "content",
            "zeroifnull(links) + copies - 1 AS links",
            "coalesce(component_id, node) AS smallest",
        )
    )
    return lookup_join(
        vectors.select("vec_id", "content"), duplicates, ["content"], "left"
    ).selectExpr(
        "vec_id",
        "zeroifnull(links) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
        "vec_id = component_id AS kept",
    )


def _with_content_key(df: DataFrame) -> DataFrame:
    """Add ``content``, a hash shared by exact duplicates and null for rows that can't be linked."""
    is_valid = F.expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('Infinity'))"
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    return df.withColumn("content", F.when(is_valid, digest))


def _normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pa.chunked_array(embeddings).combine_chunks().flatten().to_numpy()
    matrix = values.astype(np.float64).reshape(len(embeddings), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (left @ right.T), 0))


def _group_by_space(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    sorted_table = table.sort_by("space")
    spaces = sorted_table["space"].to_numpy()
    starts = find_run_starts(spaces)
    for start, end in zip(starts, [*starts[1:], len(spaces)]):
        yield int(spaces[start]), sorted_table[start:end]


def _choose_pivots(distinct_df: DataFrame, sample_rows: int, radius: float) -> Pivots:
    """From each sample chunk, pick the highest-density vector with no pivot within ``radius``."""
    sample = distinct_df.select("space", "node", "embedding").orderBy(
        F.xxhash64("node")
    )
    pivots = {}
    for space, table in _group_by_space(sample.limit(sample_rows).toArrow()):
        unit_vectors = _normalize_vectors(table["embedding"])
        pivot_indices = []
        pivot_vectors = np.empty_like(unit_vectors[::_SAMPLES_PER_PIVOT])
        for start in range(0, len(unit_vectors), _SAMPLES_PER_PIVOT):
            candidates = unit_vectors[start : start + _SAMPLES_PER_PIVOT]
            is_eligible = (
                _pairwise_distances(candidates, pivot_vectors[: len(pivot_indices)])
                > radius
            ).all(axis=1)
            density = (
                _pairwise_distances(candidates, unit_vectors[:_ROWS_PER_MATMUL])
                < radius / 2
            ).sum(axis=1)
            if is_eligible.any():
                pivot_indices.append(
                    start + np.argmax(np.where(is_eligible, density, -1))
                )
                pivot_vectors[len(pivot_indices) - 1] = unit_vectors[pivot_indices[-1]]
        pivots[space] = (
            table["node"].to_numpy()[pivot_indices],
            unit_vectors[pivot_indices],
        )
    return pivots


def _assign_zones(
    distinct_df: DataFrame, pivots: Pivots, radius: float, cells_per_group: int
) -> DataFrame:
    """Add each vector's ``pivot``, ``home`` zone and zone assignments (``stays``).

    Zone 2c is the outer zone of cell c and zone 2c + 1 is its core. A label without pivots has a
    single outer zone. Each assignment holds a cell group and a bitmask of its zones. The home
    assignment comes first, followed by those to probe.
    """
    broadcast_pivots = distinct_df.sparkSession.sparkContext.broadcast(pivots)

    def assign_chunk(table: pa.Table, space: int) -> pa.Table:
        home_zones, nearest_pivots = np.zeros((2, len(table)), np.int64)
        probe_flags = np.ones((len(table), 1), bool)
        if space in broadcast_pivots.value:
            pivot_ids, pivot_vectors = broadcast_pivots.value[space]
            home_zones, probe_flags = zones(
                _normalize_vectors(table["embedding"]),
                pivot_vectors,
                radius,
                cells_per_group,
            )
            nearest_pivots = pivot_ids[home_zones // 2]
        new_columns = {
            "pivot": nearest_pivots,
            "home": home_zones,
            "stays": _build_zone_assignments(
                home_zones, probe_flags, 2 * cells_per_group
            ),
        }
        return pa.table(dict(zip(table.column_names, table.columns)) | new_columns)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space, table in _group_by_space(pa.table(batch)):
                for start in range(0, len(table), _ROWS_PER_MATMUL):
                    yield from assign_chunk(
                        table.slice(start, _ROWS_PER_MATMUL), space
                    ).to_batches()

    vectors = distinct_df.drop("content")
    new_columns_ddl = "pivot bigint, home bigint, stays array<struct<district: bigint, zones: bigint>>"
    return vectors.mapInArrow(
        assign_partition, f"{vectors.schema.toDDL()}, {new_columns_ddl}"
    )


def _build_zone_assignments(
    home_zones: np.ndarray, probe_flags: np.ndarray, width: int
) -> pa.ListArray:
    padded_flags = np.pad(probe_flags, ((0, 0), (0, -probe_flags.shape[1] % width)))
    probe_masks = padded_flags.reshape(len(home_zones), -1, width) @ (
        1 << np.arange(width)
    )
    masks = np.column_stack([1 << (home_zones % width), probe_masks])
    row, column = masks.nonzero()
    cell_groups = np.where(column == 0, home_zones[row] // width, column - 1)
    assignments = pa.StructArray.from_arrays(
        [cell_groups, masks[row, column]], ["district", "zones"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.count_nonzero(masks, axis=1)), assignments
    )


def zones(
    unit_vectors: np.ndarray,
    pivots: np.ndarray,
    radius: float,
    cells_per_group: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home zone and a boolean mask of the zones to probe for neighbours."""
    pivot_dist = _pairwise_distances(unit_vectors, pivots)
    home_cell = pivot_dist.argmin(axis=1, keepdims=True)
    home_dist = pivot_dist.min(axis=1, keepdims=True)
    in_core = home_dist < radius / 2 - _TOLERANCE

    # Another cell can only contain a neighbour if its pivot is at most two radii further away than
    # the home pivot. In Euclidean space the bound tightens by the ratio of the triangle's sides.
    side_ratio = (_pairwise_distances(pivots[home_cell[:, 0]], pivots) + _TOLERANCE) / (
        pivot_dist + home_dist + _TOLERANCE
    )
    near_boundary = pivot_dist - home_dist <= 2 * radius * side_ratio + _TOLERANCE

    # Probe each pair of cells in one direction only, chosen by group parity to balance the load.
    cell = np.arange(len(pivots))
    is_probe_side = (cell < home_cell) ^ (
        (cell // cells_per_group + home_cell // cells_per_group) % 2 == 0
    )
    probe_outer = np.where(cell == home_cell, ~in_core, near_boundary & is_probe_side)
    probe_core = probe_outer & (pivot_dist <= 1.5 * radius + _TOLERANCE)
    return (2 * home_cell + in_core)[:, 0], np.stack(
        [probe_outer, probe_core], axis=2
    ).reshape(len(unit_vectors), -1)


def _find_core_links(assigned_df: DataFrame) -> DataFrame:
    """Return (node, target, links) for the links within each core."""
    core_vectors = assigned_df.filter("home % 2 = 1").select("pivot", "node", "copies")
    core_sizes = materialize(
        core_vectors.groupBy("pivot").agg(F.sum("copies").alias("size"))
    )
    joined_df = lookup_join(core_vectors, core_sizes, on=["pivot"])
    return joined_df.selectExpr("node", "pivot AS target", "size - copies AS links")


def _find_tile_links(
    assigned_df: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Return (node, target, links): a linked vector's component root and link count per tile."""

    def link_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        union_find = UnionFind(len(tile))
        for left, right in _find_similar_pairs(tile, min_cosine):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_find.join(left, right)
        edges = pa.table(
            {"node": nodes, "target": nodes[union_find.roots], "links": link_counts}
        )
        return edges.filter(link_counts > 0)

    exploded_df = assigned_df.select(
        "*", F.posexplode("stays").alias("number", "stay")
    ).selectExpr(
        "label",
        "size(embedding) AS dimension",
        "stay.*",
        "number = 0 AS resident",
        "home",
        "node",
        "copies",
        "embedding",
    )
    group_keys = ["label", "dimension", "district"]
    tiles = group_into_tiles(
        exploded_df, group_keys, tile_rows, tile_rows * _PROBE_TO_BUILD_RATIO
    )
    return tiles.applyInArrow(link_tile, "node bigint, target bigint, links bigint")


def _find_similar_pairs(
    tile: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of similar row index pairs, comparing build and probe rows zone by zone."""
    columns = ("node", "home", "zones", "resident")
    nodes, home_zones, masks, is_build = (tile[name].to_numpy() for name in columns)
    unit_vectors = _normalize_vectors(tile["embedding"])
    for zone in np.unique(home_zones[is_build]):
        build_rows = np.flatnonzero(is_build & (home_zones == zone))
        probe_rows = np.flatnonzero(~is_build & (masks & masks[build_rows[0]] != 0))
        build_vectors = unit_vectors[build_rows]
        batch_size = math.ceil(_PAIRS_PER_MATMUL / len(build_rows))
        for start in range(0, len(probe_rows), batch_size):
            probe_batch = probe_rows[start : start + batch_size]
            matches = np.flatnonzero(
                unit_vectors[probe_batch] @ build_vectors.T >= min_cosine
            )
            left = probe_batch[matches // len(build_rows)]
            right = build_rows[matches % len(build_rows)]
            is_canonical = (home_zones[left] != zone) | (nodes[left] < nodes[right])
            yield left[is_canonical], right[is_canonical]
