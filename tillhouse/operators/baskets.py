"""Block matrix multiplication over the owner-item matrix, with bounded block sizes.

Counting co-occurrences with a self-join produces a row for every item pair in every basket. Instead, owners are
hashed into buckets and items are split into tiles, and each task multiplies the matrices for one bucket and one
tile or tile pair. A task therefore receives at most about `MAX_BUCKET_ROWS` owner-item pairs and `BLOCK_CELLS`
weights, and even a basket containing the whole catalogue is split across tiles.

The block functions are closures, so they are serialised with the task and executors need only NumPy and PyArrow.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_rank
from tillhouse.session import compute_task_count
from tillhouse.sources.scratch import materialize

MIN_BUCKET_ROWS = 5_000
MAX_BUCKET_ROWS = 2_000_000
BLOCK_CELLS = 2048 * 2048


@dataclass(frozen=True)
class Baskets:
    """Distinct (`owner`, `item_no`) pairs, with a catalogue of `item_no`, `item` and its number of `owners`.

    Items are numbered from 0 by descending owner count, with ties broken by `item`.
    """

    holdings: DataFrame
    catalogue: DataFrame
    n_items: int
    n_buckets: int

    @classmethod
    def of(cls, df: DataFrame, owner: str, item: str) -> "Baskets":
        """Build baskets from a DataFrame with an owner id column of type long and an item column."""
        pairs = materialize(
            df.select(col(owner).alias("owner"), col(item).alias("item")).distinct()
        )
        owner_counts = pairs.groupBy("item").agg(F.count("*").alias("owners"))
        ranked = with_rank(owner_counts, [-col("owners"), "item"])
        catalogue = materialize(
            ranked.select((col("rank_no") - 1).alias("item_no"), "item", "owners")
        )
        n_items, n_holdings = catalogue.agg(
            F.count("*"), coalesce(F.sum("owners"), lit(0))
        ).first()
        holdings = lookup_join(pairs, catalogue, ["item"], spread_by="owner").select(
            "owner", "item_no"
        )
        n_buckets = compute_task_count(
            df.sparkSession, n_holdings, MIN_BUCKET_ROWS, MAX_BUCKET_ROWS
        )
        return cls(holdings, catalogue, n_items, n_buckets)

    def common_owners(self, block_cells: int = BLOCK_CELLS) -> DataFrame:
        """Count the `common` owners of each co-occurring item pair, with `item_no_a` < `item_no_b`."""
        width = max(1, min(self.n_items, math.isqrt(block_cells)))
        chunk_size = block_cells // width
        n_tiles = max(1, math.ceil(self.n_items / width))

        def count_cooccurrences(block):
            tile_a = block["tile_a"][0].as_py()
            tile_b = block["tile_b"][0].as_py()
            owners = block["owner"].to_numpy()
            items = block["item_no"].to_numpy()
            tile_masks = [items // width == tile for tile in (tile_a, tile_b)]
            # Only owners with items in both tiles contribute to this block; each gets one matrix row.
            shared_owners = np.intersect1d(owners[tile_masks[0]], owners[tile_masks[1]])
            rows = np.where(
                np.isin(owners, shared_owners),
                np.searchsorted(shared_owners, owners),
                -1,
            )
            cooccurrences = np.zeros((width, width), np.int64)
            for start in range(0, len(shared_owners), chunk_size):
                matrices = np.zeros(
                    (2, min(chunk_size, len(shared_owners) - start), width), np.float32
                )
                for matrix, tile_mask in zip(matrices, tile_masks):
                    mask = tile_mask & (rows >= start) & (rows < start + chunk_size)
                    matrix[rows[mask] - start, items[mask] % width] = 1
                cooccurrences += (matrices[0].T @ matrices[1]).astype(np.int64)
            a, b = np.nonzero(
                np.triu(cooccurrences, 1) if tile_a == tile_b else cooccurrences
            )
            item_a = (a + tile_a * width).astype(np.int32)
            item_b = (b + tile_b * width).astype(np.int32)
            return pa.table(
                {
                    "item_no_a": item_a,
                    "item_no_b": item_b,
                    "common": cooccurrences[a, b],
                }
            )

        tile = floor(col("item_no") / width).cast("int")
        paired = self.holdings.withColumn("other", _explode_range(n_tiles))
        paired = paired.withColumns(
            {"tile_a": least(tile, "other"), "tile_b": greatest(tile, "other")}
        )
        tile_pair_id = shiftright(col("tile_b") * (col("tile_b") + 1), 1) + col(
            "tile_a"
        )
        blocks = self._tasks(
            paired.drop("other"),
            self._bucket(),
            tile_pair_id,
            math.comb(n_tiles + 1, 2),
        )
        partial_counts = blocks.applyInArrow(
            count_cooccurrences, "item_no_a int, item_no_b int, common long"
        )
        return partial_counts.groupBy("item_no_a", "item_no_b").agg(
            F.sum("common").alias("common")
        )

    def best_unowned(
        self, weights: DataFrame, top_k: int, block_cells: int = BLOCK_CELLS
    ) -> DataFrame:
        """Score every item for every owner, and return each owner's `top_k` unowned items per tile.

        `weights` has columns `source`, `target` and `weight`. An item's `score` is the sum of its incoming
        weights from the items in the owner's basket. Ties go to the lower `item_no`.
        """
        n_items = self.n_items
        width = max(1, min(n_items, block_cells // max(n_items, 1)))
        chunk_size = max(1, block_cells // width)
        n_tiles = max(1, math.ceil(n_items / width))

        def score_block(key, block, tile_weights):
            offset = key[0].as_py() % n_tiles * width
            matrix = np.zeros((n_items, min(width, n_items - offset)), np.float32)
            for target, incoming in zip(
                tile_weights["target"].to_pylist(), tile_weights["incoming"]
            ):
                sources, values = (
                    field.to_numpy() for field in incoming.values.flatten()
                )
                matrix[sources, target - offset] = values
            block = block.sort_by([("owner", "ascending"), ("item_no", "ascending")])
            owners = block["owner"].to_numpy()
            items = block["item_no"].to_numpy()
            # Score in chunks aligned to owner boundaries, so a basket is never split across chunks.
            boundaries = np.unique(
                np.r_[np.searchsorted(owners, owners[::chunk_size]), len(owners)]
            )
            results = [
                pa.schema(
                    {"owner": pa.int64(), "item_no": pa.int32(), "score": pa.float32()}
                ).empty_table()
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                ids, basket_starts, rows = np.unique(
                    owners[start:end], return_index=True, return_inverse=True
                )
                scores = np.add.reduceat(matrix[items[start:end]], basket_starts)
                cols = items[start:end] - offset
                in_tile = (cols >= 0) & (cols < width)
                scores[rows[in_tile], cols[in_tile]] = -np.inf
                for _ in range(top_k):
                    best = (np.arange(len(ids)), scores.argmax(axis=1))
                    top_items = {
                        "owner": ids,
                        "item_no": (best[1] + offset).astype(np.int32),
                        "score": scores[best],
                    }
                    results.append(
                        pa.table(top_items).filter(np.isfinite(scores[best]))
                    )
                    scores[best] = -np.inf
            return pa.concat_tables(results)

        # Pack each item's weights (at most `n_items`) into one row, and join each task to its own tile's rows only.
        incoming = collect_list(struct("source", col("weight").cast("float"))).alias(
            "incoming"
        )
        target_weights = (
            weights.groupBy("target")
            .agg(incoming)
            .withColumn("tile", floor(col("target") / width))
        )
        task_id = col("id")
        task_grid = weights.sparkSession.range(self.n_buckets * n_tiles)
        task_grid = task_grid.select(
            floor(task_id / n_tiles).alias("bucket"), (task_id % n_tiles).alias("tile")
        )
        task_weights = lookup_join(
            materialize(target_weights), task_grid, ["tile"], spread_by="target"
        )
        holdings = self.holdings.withColumn("tile", _explode_range(n_tiles))
        blocks = self._tasks(holdings, self._bucket(), col("tile"), n_tiles)
        with_weights = blocks.cogroup(
            self._tasks(task_weights, col("bucket"), col("tile"), n_tiles)
        )
        return with_weights.applyInArrow(
            score_block, "owner long, item_no int, score float"
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64("owner"), lit(self.n_buckets))

    def _tasks(
        self, df: DataFrame, bucket: Column, block: Column, n_blocks: int
    ) -> GroupedData:
        """Repartition and group rows so that each (bucket, block) pair runs in its own task."""
        with_task_id = df.withColumn("task", (bucket * n_blocks + block).cast("int"))
        return with_task_id.repartitionById(self.n_buckets * n_blocks, "task").groupBy(
            "task"
        )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
