"""Cluster near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Each fingerprint is split into blocks. Two fingerprints that differ in at most d bits match in all but at most d
blocks, so bucketing on every combination of all but d blocks puts them in a common bucket (Manku, Jain and
Das Sarma, "Detecting near-duplicates for web crawling", WWW 2007). Candidate pairs are then verified against the
exact distance. There are no false negatives.

Only distinct fingerprints are compared. Oversized buckets are split into tiles of bounded size. Instead of all
matching pairs, a tile emits at most one edge per member, to the minimum fingerprint connected to it in that tile.

These edges already connect most of a large cluster, and connected members need no further comparison. A second
pass therefore compares only the members outside an oversized bucket's largest component with the whole bucket.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.columns import quoted_column_names, unique_column_name
from tillhouse.llm.batches import (
    Batches,
    rebatch_by_bytes,
    map_batches,
    text_or_empty,
    to_utf8_bytes,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import HotKeys, lookup_join
from tillhouse.sources.scratch import materialize, materialize_with_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
TILE_ROWS = 4_096

_SHINGLES_PER_BATCH = 2**16 - 1
_RANDOM_COLLISIONS_PER_BUCKET = 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a UTF-8 text as an unsigned 64-bit integer.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of `shingle_words` words
    (or the whole text, if shorter) is joined with spaces and hashed with XXH64. An output bit is set if it is set
    in more than half of the hashes.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(SEED)),
        ">u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)))


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (as a long) and `component_id`, the minimum id in its group.

    Fingerprints are connected if they differ in at most `max_distance` bits. Texts that are null or contain no
    words get fingerprint 0, which is matched like any other. Duplicate rows are preserved. `component_id` is null
    only if every id in the group is null. Other columns are ignored.
    """
    fingerprints = _materialise_fingerprints(
        docs.select("doc_id", to_utf8_bytes("text")), shingle_words
    )
    labelled = lookup_join(
        fingerprints,
        find_multi_row_groups(fingerprints, max_distance),
        ["fingerprint"],
        "left",
        spread_by="doc_id",
    )
    return labelled.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group found by `find_near_duplicate_groups`, with all columns unchanged.

    The row with the minimum `doc_id` is kept. Ties are broken by the hash of the text.
    """
    key_col = unique_column_name(docs, "row")
    keyed = docs.withColumn(
        key_col, concat_ws(":", "doc_id", xxhash64(text_or_empty("text")))
    )
    fingerprints = _materialise_fingerprints(
        keyed.select("doc_id", key_col, to_utf8_bytes("text")), shingle_words
    )
    members = lookup_join(
        fingerprints,
        find_multi_row_groups(fingerprints, max_distance),
        ["fingerprint"],
        spread_by=key_col,
    )
    members = materialize(
        members.groupBy(key_col, "doc_id", "component").agg(count("*").alias("repeats"))
    )
    canonical_row = min_by(
        struct(key_col, "repeats"), struct(isnull("doc_id"), "doc_id", key_col)
    )
    canonical_keys = materialize(
        members.groupBy("component").agg(canonical_row.alias("best")).select("best.*")
    )

    hot_keys = HotKeys(fingerprints, [key_col])

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            keyed,
            keys.select(key_col),
            [key_col],
            how,
            spread_by="doc_id",
            hot=hot_keys,
        )

    # Rows with the same id and text share a key, so drop them all, then add one back if that key is canonical.
    keys_to_drop = materialize(
        members.select(key_col).join(
            canonical_keys.filter(col("repeats") == 1), key_col, "left_anti"
        )
    )
    deduplicated = filter_by_keys(keys_to_drop, "left_anti")
    duplicate_keys = canonical_keys.filter(col("repeats") > 1)
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            filter_by_keys(duplicate_keys, "left_semi").dropDuplicates([key_col])
        )
    return deduplicated.select(*quoted_column_names(docs))


def find_multi_row_groups(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Given `doc_id` and `fingerprint` rows, return the fingerprints whose group has more than one row.

    Each group is identified by `component`, one of its fingerprints, and by `component_id`, its minimum id.
    """
    distinct, n_distinct = materialize_with_count(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least_id"), count("*").alias("copies")
        )
    )
    masks = block_masks(max_distance, n_distinct)
    components = find_hamming_components(
        distinct.select("fingerprint"), masks, max_distance, tile_rows
    )
    labelled = distinct.join(components, "fingerprint", "left")
    duplicates = labelled.filter(col("component").isNotNull() | (col("copies") > 1))
    duplicates = materialize(
        duplicates.withColumn("component", coalesce("component", "fingerprint")).drop(
            "copies"
        )
    )
    min_ids = duplicates.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return materialize(
        lookup_join(
            duplicates.drop("least_id"), min_ids, ["component"], spread_by="fingerprint"
        )
    )


def block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return signed 64-bit masks such that any two fingerprints within `max_distance` match under at least one.

    More blocks produce more masks, each covering more bits. The block count is chosen to limit random collisions
    per bucket.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError(f"max_distance must be from 0 to 8, got {max_distance}")
    n_matching = 2
    while n_fingerprints > _RANDOM_COLLISIONS_PER_BUCKET * 2 ** (
        64 * n_matching / (n_matching + max_distance)
    ):
        n_matching += 1
    n_blocks = n_matching + max_distance
    bounds = [64 * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [2**high - 2**low for low, high in itertools.pairwise(bounds)]
    return (
        np.array(
            [sum(subset) for subset in itertools.combinations(blocks, n_matching)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def find_hamming_components(
    fingerprints: DataFrame, masks: list[int], max_distance: int, tile_rows: int
) -> DataFrame:
    """Return the connected `component` of each distinct `fingerprint` with a neighbour within `max_distance`.

    The result matches that of an all-pairs comparison.
    """
    buckets = array(
        *[xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks]
    )
    entries = fingerprints.select("fingerprint", explode(buckets).alias("bucket"))
    tile_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    oversized_buckets, n_oversized = materialize_with_count(
        tile_counts.filter(col("tiles") > 1)
    )
    entries = lookup_join(
        entries, oversized_buckets, ["bucket"], "left", spread_by="fingerprint"
    )

    tiles = entries.withColumn(
        "tile", xxhash64("bucket", _sub_bucket_id(coalesce("tiles", lit(1))))
    )
    components = connected_components(_build_edges(tiles, max_distance)).toDF(
        "fingerprint", "component"
    )
    if not n_oversized:
        return components

    members = (
        entries.filter(col("tiles").isNotNull())
        .drop("tiles")
        .join(components, "fingerprint", "left")
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    split_plan, n_split_buckets = materialize_with_count(
        _plan_bucket_splits(members, tile_rows)
    )
    if not n_split_buckets:
        return components
    extra_edges = _build_edges(_build_non_core_tiles(members, split_plan), max_distance)
    return connected_components(extra_edges.union(components)).toDF(
        "fingerprint", "component"
    )


def _plan_bucket_splits(members: DataFrame, tile_rows: int) -> DataFrame:
    """Plan how to split each bucket that contains multiple components.

    `core` is the largest component. `core_parts` and `outer_parts` count the sub-buckets, of half a tile each,
    needed for the core and for the remaining members.
    """
    core_size = F.max("count")
    outer_size = F.sum("count") - F.max("count")
    component_sizes = members.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        max_by("component", "count").alias("core"),
        ceil(2 * core_size / tile_rows).alias("core_parts"),
        ceil(2 * outer_size / tile_rows).alias("outer_parts"),
    )
    return buckets.filter(col("outer_parts") > 0)


def _build_non_core_tiles(members: DataFrame, split_plan: DataFrame) -> DataFrame:
    """Build a tile for each pair of a bucket's sub-buckets, except core-core pairs. Core sub-buckets are numbered last."""
    in_core = col("component") == col("core")
    n_outer = col("outer_parts")
    n_core = col("core_parts")
    other_part = col("other")
    own_part = when(in_core, n_outer + _sub_bucket_id(n_core)).otherwise(
        _sub_bucket_id(n_outer)
    )
    other_parts = array_remove(
        sequence(lit(0), when(in_core, n_outer).otherwise(n_outer + n_core) - 1),
        own_part,
    )
    paired = lookup_join(
        members, split_plan, ["bucket"], spread_by="fingerprint"
    ).withColumn("other", explode(other_parts))
    return paired.withColumn(
        "tile",
        xxhash64("bucket", least(own_part, other_part), greatest(own_part, other_part)),
    )


def _sub_bucket_id(n_sub_buckets: Column) -> Column:
    """Hash a fingerprint to a sub-bucket. The bucket id salts the hash, so each bucket is split differently."""
    return pmod(xxhash64("bucket", "fingerprint"), n_sub_buckets)


def _build_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Build edges (`a`, `b`) that give each `tile` the same components as all its pairs within `max_distance`."""

    def build_partition_edges(batches: Batches) -> Batches:
        for tile_ids, fingerprints in _rebatch_by_tile(batches):
            yield _find_spanning_edges(tile_ids, fingerprints, max_distance)

    sorted_tiles = (
        tiles.select("tile", "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
    )
    return map_batches(sorted_tiles, build_partition_edges, "a long, b long")


def _materialise_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the `text` column with its `fingerprint` and materialise the result."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, got {shingle_words}")

    def fingerprint_partition(batches: Batches) -> Batches:
        for chunk in rebatch_by_bytes(batches, "text"):
            fingerprints = np.array(
                [
                    fingerprint(text, shingle_words)
                    for text in chunk["text"].to_pylist()
                ],
                np.uint64,
            )
            yield chunk.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints.view(np.int64))
            )

    return materialize(
        map_batches(
            texts,
            fingerprint_partition,
            texts.drop("text").schema.add("fingerprint", "long"),
        )
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch sorted input so that no tile spans batches. Each array has two rows: tile ids and fingerprints."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer


def _find_spanning_edges(
    tile_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Run union-find within each tile and return edges from each component's first member to its other members.

    Fingerprints are compared at offsets 1, 2, 3 and so on. Tiles are sorted by descending size, so those longer
    than the current offset form one contiguous slice.
    """
    sizes = np.unique(tile_ids, return_counts=True)[1]
    tile_size = np.repeat(sizes, sizes)
    order = np.argsort(-tile_size, kind="stable")
    tile_ids, fingerprints, bits = (
        tile_ids[order],
        fingerprints[order],
        fingerprints[order].view(np.uint64),
    )
    roots = np.arange(len(fingerprints))
    offsets = np.arange(1, sizes.max(initial=1))
    for offset, stop in zip(
        offsets.tolist(), np.searchsorted(-tile_size[order], -offsets).tolist()
    ):
        matches = np.flatnonzero(
            np.bitwise_count(bits[: stop - offset] ^ bits[offset:stop]) <= max_distance
        )
        matches = matches[tile_ids[matches] == tile_ids[matches + offset]]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            pair_roots = roots[matches], roots[matches + offset]
            np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]}
    )
