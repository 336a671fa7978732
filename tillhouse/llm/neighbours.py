"""Approximate maximum inner product search using query-aware locality-sensitive hashing (QALSH).

Each random projection of the vectors is a sorted array. A search centres a bucket on the query's position in every
array and widens the buckets iteratively (virtual rehashing). Vectors that reach the collision threshold become
candidates and are scored by their exact inner product. The search stops once the radius covers the k-th nearest
neighbour found so far (Huang et al., "Query-aware locality-sensitive hashing", VLDB 2015).

All vectors are indexed in shards of bounded size, and each query block is searched against every shard.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrays_zip,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.batches import ship_library, to_batches

PROJECTIONS = 128
SHARD_ROWS = 32_768
BLOCK_ROWS = 8_192
TILE_COMPONENTS = 8_000_000

# Bucket half-width, in standard deviations of the projection of a vector at the search radius.
_HALF_WIDTH = 1.0
_GROWTH = math.sqrt(2)
_PAGES = 128
_RADIUS_SAMPLE = 16
_MIN_BLOCK_ROWS = 64

_FOUND = pa.schema(
    [
        ("query_id", pa.int64()),
        ("vec_id", pa.list_(pa.int64())),
        ("score", pa.list_(pa.float64())),
    ]
)


class CollisionIndex:
    """LSH index over vectors of the same dimension, returning the top `count` neighbours per query.

    An extra coordinate gives all vectors the same norm, reducing maximum inner product to minimum distance.
    Each sorted projection is split into pages, with a prefix bitset of the vectors before each page. A page-aligned
    bucket is then the difference of two bitsets, so collisions are counted for 64 vectors at a time.

    `slack` lowers the collision threshold, in standard deviations: higher values score more candidates for better recall.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        count: int,
        projections: int,
        slack: float,
        seed: int,
    ):
        self._ids = ids
        self._vectors = vectors
        self._count = count
        norms = np.linalg.norm(vectors, axis=1)
        self._scale = norms.max()
        extra_coordinate = np.sqrt(1 - (norms / self._scale) ** 2)
        directions = _directions(projections, vectors.shape[1] + 1, seed)
        self._directions = directions[:, :-1]

        page_by_rank = np.arange(len(ids)) * _PAGES // len(ids)
        page_starts = page_by_rank.searchsorted(np.arange(_PAGES)).clip(
            max=len(ids) - 1
        )
        page_by_vector = np.empty(len(ids), np.uint8)
        pages = np.arange(_PAGES + 1, dtype=np.uint8)
        self._first_values = np.empty((projections, _PAGES))
        self._before = np.zeros(
            (projections, _PAGES + 1, math.ceil(len(ids) / 64)), np.uint64
        )
        for projection_idx, projected in enumerate(self._directions @ vectors.T):
            values = (
                projected / self._scale
                + directions[projection_idx, -1] * extra_coordinate
            )
            order = np.argsort(values)
            page_by_vector[order], self._first_values[projection_idx] = (
                page_by_rank,
                values[order[page_starts]],
            )
            bitsets = np.packbits(page_by_vector < pages[:, None], axis=1)
            self._before[projection_idx].view(np.uint8)[:, : bitsets.shape[1]] = bitsets

        collision_prob = 2 * NormalDist().cdf(_HALF_WIDTH) - 1
        mean_collisions = projections * collision_prob
        self._threshold = max(
            1,
            math.ceil(
                mean_collisions
                - slack * math.sqrt(mean_collisions * (1 - collision_prob))
            ),
        )
        # Estimate the initial search radius from a sample of the indexed vectors. This only saves iterations.
        sample = vectors[:: math.ceil(len(ids) / _RADIUS_SAMPLE)]
        sample_radii = [
            self._distance(vec, np.sort(vectors @ vec)[-min(count + 1, len(ids))])
            for vec in sample
        ]
        self._first_radius = max(np.median(sample_radii), 1e-3)

    def search(self, query: np.ndarray, query_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact inner products of the query's top neighbours, excluding `query_id`."""
        centres = self._directions @ query / np.linalg.norm(query)
        radius = self._first_radius
        unscored = self._ids != query_id
        ids, scores = self._ids[:0], np.empty(0)
        while unscored.any():
            candidates = np.flatnonzero(
                (self.collisions(centres, _HALF_WIDTH * radius) >= self._threshold)
                & unscored
            )
            unscored[candidates] = False
            # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
            products = np.einsum(
                "ij,j->i", self._vectors.take(candidates, axis=0), query
            )
            ids, scores = _best(
                np.append(ids, self._ids[candidates]),
                np.append(scores, products),
                self._count,
            )
            kth_distance = (
                self._distance(query, scores[-1])
                if len(ids) == self._count
                else math.inf
            )
            if kth_distance <= radius:
                break
            radius = min(radius * _GROWTH, kth_distance)
        return ids, scores

    def collisions(self, centres: np.ndarray, half_width: float) -> np.ndarray:
        """Count, for each vector, how many of the buckets around `centres` contain it."""
        rows = np.arange(len(centres))
        start = np.maximum(
            (self._first_values < (centres - half_width)[:, None]).sum(axis=1) - 1, 0
        )
        stop = (self._first_values <= (centres + half_width)[:, None]).sum(axis=1)
        return _positional_popcount(
            self._before[rows, stop] ^ self._before[rows, start]
        )[: len(self._ids)]

    def _distance(self, query: np.ndarray, product: float) -> float:
        return math.sqrt(max(0, 2 - 2 * product / np.linalg.norm(query) / self._scale))


def nearest_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    *,
    projections: int = PROJECTIONS,
    slack: float = 1.5,
    shard_rows: int = SHARD_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `count` vectors by inner product, or all vectors if there are fewer.

    Both inputs need `vec_id` and `embedding`. The output has `query_id`, a 1-based `rank`, `vec_id` and the exact
    double-precision `score`; ties go to the smaller id. A query never matches its own id or another dimension.

    Rows are dropped if their id is null, or their vector is null, all zeros, or has a null or non-finite component.
    Results are deduplicated by id, keeping the highest score. Other columns are ignored.
    """
    if count < 1:
        raise ValueError(f"count must be at least 1, got {count}")
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_vectors, n_components = vectors.agg(
        F.count("*"), F.sum(F.size("embedding"))
    ).first()
    tile_rows = TILE_COMPONENTS * n_vectors // n_components if n_vectors else 1
    n_shards = n_vectors // min(shard_rows, tile_rows) + 1
    n_queries = queries.count()
    min_blocks = min(
        math.ceil(spark.sparkContext.defaultParallelism / n_shards),
        n_queries // _MIN_BLOCK_ROWS,
    )
    n_blocks = max(n_queries // min(BLOCK_ROWS, tile_rows) + 1, min_blocks)

    def hash_bucket(n_buckets: int) -> Column:
        return pmod(xxhash64("vec_id", "embedding"), lit(n_buckets)).cast("int")

    shard = hash_bucket(n_shards)
    block = hash_bucket(n_blocks)
    shard_tiles = sequence(shard * n_blocks, (shard + 1) * n_blocks - 1)
    block_tiles = sequence(block, lit(n_shards * n_blocks - 1), lit(n_blocks))
    tiles = vectors.select(
        "*", lit(False).alias("is_query"), explode(shard_tiles).alias("tile")
    ).union(queries.select("*", lit(True), explode(block_tiles)))

    def search(tile: pa.Table) -> pa.Table:
        rows = _search_tile(tile, count, projections, slack, seed)
        return pa.Table.from_batches(
            list(to_batches(rows, _FOUND, lambda row: 16 * count)), _FOUND
        )

    ship_library(spark)
    partitioned = tiles.withColumn("length", F.size("embedding")).repartitionById(
        n_shards * n_blocks, "tile"
    )
    tile_results = partitioned.groupBy("tile", "length").applyInArrow(
        search, from_arrow_schema(_FOUND)
    )
    pairs = tile_results.repartition("query_id").select(
        "query_id", inline(arrays_zip("vec_id", "score"))
    )
    pairs = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= count
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so checking the maximum catches both.
    min_val = array_min("embedding")
    max_val = array_max("embedding")
    has_no_nulls = F.size(array_compact("embedding")) == F.size("embedding")
    is_finite = (min_val > -math.inf) & (max_val < math.inf)
    valid = vectors.where(
        col("vec_id").isNotNull()
        & has_no_nulls
        & is_finite
        & ((min_val != 0) | (max_val != 0))
    )
    return valid.select(col("vec_id").cast("long"), "embedding")


def _search_tile(
    tile: pa.Table, count: int, projections: int, slack: float, seed: int
) -> Iterator[tuple]:
    def to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        components = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
        return table["vec_id"].to_numpy(), components.reshape(len(table), -1)

    shard = tile.filter(pc.invert(tile["is_query"]))
    query_block = tile.filter(tile["is_query"])
    if len(shard) and len(query_block):
        index = CollisionIndex(
            *to_arrays(shard.sort_by("vec_id")), count, projections, slack, seed
        )
        for query_id, query in zip(*to_arrays(query_block)):
            yield query_id, *index.search(query, query_id)


def _positional_popcount(bitsets: np.ndarray) -> np.ndarray:
    """Count, for each bit position, how many bitsets have that bit set.

    Carry-save adders reduce three bitsets to a sum and a double-weight carry, until one remains per binary digit.
    """
    counts = np.zeros(64 * bitsets.shape[1], np.min_scalar_type(2 * len(bitsets)))
    weight = 1
    while len(bitsets):
        carries = [bitsets[:0]]
        while len(bitsets) > 1:
            size = max(len(bitsets) // 3, 1)
            a = bitsets[:size]
            b = bitsets[size : 2 * size]
            c = bitsets[2 * size : 3 * size] if len(bitsets) > 2 else 0
            partial_sum = a ^ b
            carries.append(a & b | partial_sum & c)
            bitsets = np.concatenate([partial_sum ^ c, bitsets[3 * size :]])
        counts += np.unpackbits(bitsets[0].view(np.uint8)) * counts.dtype.type(weight)
        bitsets = np.concatenate(carries)
        weight = 2 * weight
    return counts


def _best(
    ids: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `count` distinct ids and the highest score of each."""
    top_mask = (
        scores >= np.partition(scores, -count)[-count]
        if len(ids) > count
        else slice(None)
    )
    if len(set(ids[top_mask].tolist())) >= count:
        ids, scores = ids[top_mask], scores[top_mask]
    order = np.lexsort((ids, -scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:count]]
    return ids[top_indices], scores[top_indices]


def _directions(count: int, length: int, seed: int) -> np.ndarray:
    """Generate random directions, scaled so that the projection of a unit vector has variance 1.

    Directions are drawn in orthogonal blocks, giving lower-variance collision counts than independent directions.
    """
    rng = np.random.default_rng(seed)
    bases = [
        np.linalg.qr(rng.normal(size=(length, min(length, count))))[0].T
        for _ in range(math.ceil(count / length))
    ]
    return np.vstack(bases)[:count] * math.sqrt(length)
