"""Test SimHash fingerprints and near-duplicate groups against a brute-force, all-pairs reference implementation."""

import functools
import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMN_NAMES,
    edge_case_documents,
    documents,
    generate_text,
    has_same_rows,
)
from tests.support import frame
from tillhouse.llm import simhash


@functools.cache
def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def brute_force_groups(fingerprints):
    group_ids = list(range(len(fingerprints)))
    for i, j in itertools.combinations(range(len(fingerprints)), 2):
        if (
            group_ids[i] != group_ids[j]
            and (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
        ):
            old_id, new_id = group_ids[j], group_ids[i]
            group_ids = [
                new_id if group_id == old_id else group_id for group_id in group_ids
            ]
    return group_ids


def min_ids_by_group(ids, group_ids):
    return [
        min(
            (i for i, g in zip(ids, group_ids) if g == group_id and i is not None),
            default=None,
        )
        for group_id in group_ids
    ]


def corpus():
    words = generate_text("base", 400).split()
    rng = random.Random(1)
    edited_docs = []
    for index in range(40):
        words[rng.randrange(400)] = f"edit{index}"
        edited_docs.append((900 - index, " ".join(words)))
    return [
        *edge_case_documents(),
        *edited_docs,
        *((1000 + index, "A third of ALL rows") for index in range(40)),
    ]


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS,
        "One TWO",
        "a b c d",
        "a b c d e",
        "a a a a a a b",
        generate_text(0, 300),
    ],
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint((text or "").encode()) == plain_fingerprint(text)


@pytest.mark.parametrize(
    ("max_distance", "n_fingerprints"), [(0, 10), (3, 10), (4, 10), (4, 30 * 10**9)]
)
def test_fingerprints_within_max_distance_match_under_some_mask(
    max_distance, n_fingerprints
):
    masks = simhash.block_masks(max_distance, n_fingerprints)
    rng = random.Random(2)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        assert any(mask & flipped_bits == 0 for mask in masks)
    assert (
        n_fingerprints / 2 ** np.bitwise_count(np.array(masks).view(np.uint64)).mean()
        <= 256
    )


def test_groups_match_brute_force(spark, without_broadcast):
    ids, texts = zip(*corpus())
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        ids,
        map(signed, fingerprints),
        min_ids_by_group(ids, brute_force_groups(fingerprints)),
    )
    assert has_same_rows(
        simhash.find_near_duplicate_groups(documents(spark, corpus())), expected
    )


def test_tiling_skewed_bucket_preserves_connected_components(spark):
    rng = random.Random(3)
    # Identical upper bits put every fingerprint in one bucket, but few pairs are near-duplicates.
    fingerprints = [0xFEDCBA98 << 32 | rng.getrandbits(22) for _ in range(400)]
    min_ids = min_ids_by_group(range(400), brute_force_groups(fingerprints))
    fingerprints_df = frame(
        spark,
        list(enumerate(map(signed, fingerprints))),
        "doc_id bigint, fingerprint bigint",
    )
    expected = {
        (signed(value), min_id)
        for value, min_id in zip(fingerprints, min_ids)
        if min_ids.count(min_id) > 1
    }
    assert 100 < len(expected) < 400
    assert has_same_rows(
        simhash.find_multi_row_groups(fingerprints_df, 4, tile_rows=32).select(
            "fingerprint", "component_id"
        ),
        expected,
    )


def test_groups_are_exact_when_dense_cluster_shares_buckets_with_outliers(
    spark, without_broadcast
):
    rng = random.Random(4)
    dense_cluster = {
        sum(1 << bit for bit in rng.sample(range(20), rng.randrange(6)))
        for _ in range(500)
    }
    fingerprints = sorted(dense_cluster | {rng.getrandbits(20) for _ in range(100)})
    min_ids = min_ids_by_group(
        range(len(fingerprints)), brute_force_groups(fingerprints)
    )
    fingerprints_df = frame(
        spark, list(enumerate(fingerprints)), "doc_id bigint, fingerprint bigint"
    )
    expected = {
        (value, min_id)
        for value, min_id in zip(fingerprints, min_ids)
        if min_ids.count(min_id) > 1
    }
    assert len(dense_cluster) < len(expected) < len(fingerprints)
    assert has_same_rows(
        simhash.find_multi_row_groups(fingerprints_df, 4, tile_rows=16).select(
            "fingerprint", "component_id"
        ),
        expected,
    )


def test_tiles_pair_non_core_row_with_all_core_rows_without_replicating_core(spark):
    rows = [(7, value, 1) for value in range(1, 1001)] + [(7, -1, -1)]
    members = frame(spark, rows, "bucket bigint, fingerprint bigint, component bigint")
    tiled_rows = simhash._build_non_core_tiles(
        members, simhash._plan_bucket_splits(members, 32)
    ).collect()
    core_rows = [row for row in tiled_rows if row.fingerprint > 0]
    assert sorted(row.fingerprint for row in core_rows) == list(range(1, 1001))
    assert {row.tile for row in core_rows} <= {
        row.tile for row in tiled_rows if row.fingerprint < 0
    }


def test_keeps_one_full_row_per_group(spark, without_broadcast):
    rows = corpus()
    group_ids = brute_force_groups([plain_fingerprint(text) for _, text in rows])
    min_ids = min_ids_by_group([doc_id for doc_id, _ in rows], group_ids)
    expected = {
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row, min_id in zip(rows, min_ids)
        if row[0] == min_id
    }
    assert len(expected) == len(set(group_ids))
    assert has_same_rows(simhash.drop_near_duplicates(documents(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
