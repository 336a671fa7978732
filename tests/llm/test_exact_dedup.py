"""Test that fingerprint-based deduplication finds exactly the duplicate texts and shuffles few unique rows."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    edge_case_documents,
    documents,
    generate_text,
    has_same_rows,
)
from tests.support import settings as spark_settings
from tillhouse.llm import exact_dedup, golomb
from tillhouse.sources.scratch import materialize


def corpus():
    case_variants = [
        *enumerate(["Same Text É", "sAME tEXT É", "same text é", "same text É "], 1000),
        (None, "LAST"),
    ]
    duplicates = [(2000 + index, "A third of all rows") for index in range(200)]
    return [
        *edge_case_documents(),
        *case_variants,
        *duplicates,
        *((3000 + index, generate_text(index, 3)) for index in range(350)),
    ]


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")].append(
            (doc_id, text)
        )
    return {
        text: (max(members, key=id_order), members) for text, members in groups.items()
    }


def id_order(row):
    return -math.inf if row[0] is None else row[0]


def expected_groups(rows):
    return [
        (
            doc_id,
            canonical[0],
            len(members),
            doc_id == canonical[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, (canonical, members) in reference_duplicate_groups(rows).items()
        for doc_id, _ in members
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 50), max_size=50))
def test_golomb_encoding_round_trips(values):
    assert golomb.decode(
        golomb.encode(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_golomb_compresses_random_hashes_near_entropy_bound():
    values = np.unique(np.random.default_rng(0).integers(2**30, size=2**14))
    assert 8 * len(golomb.encode(values)) / len(values) < 16 + 1.6


@pytest.mark.parametrize("precision_bits", [0, exact_dedup.PRECISION_BITS])
def test_groups_match_reference_despite_fingerprint_collisions(
    spark, precision_bits, without_broadcast
):
    groups = exact_dedup.find_duplicate_groups(
        documents(spark, corpus(), partitions=5), precision_bits=precision_bits
    )
    assert has_same_rows(groups, expected_groups(corpus()))


def test_keeps_one_full_row_per_group(spark):
    docs = documents(spark, corpus())
    deduped_df = exact_dedup.drop_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert has_same_rows(
        deduped_df,
        [
            (*canonical, *CONFLICTING_COLUMN_NAMES)
            for canonical, _ in reference_duplicate_groups(corpus()).values()
        ],
    )


def test_few_false_positive_candidates_unless_partitioning_changes(spark):
    texts = spark.range(20_000, numPartitions=16).select(
        least("id", lit(19_900)).cast("string").alias("text")
    )
    annotated_df, info_col = exact_dedup._with_duplicate_info(
        materialize(texts), exact_dedup.PRECISION_BITS
    )
    candidates_df = annotated_df.filter(col(info_col)["suspect"].isNotNull())
    assert 100 <= candidates_df.count() < 160
    with spark_settings(spark, {"spark.sql.files.maxPartitionNum": "2"}):
        assert candidates_df.count() > 10_000
        assert candidates_df.filter("text = '19900'").count() == 100


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_duplicate_groups(documents(spark, [])).isEmpty()
    assert exact_dedup.drop_duplicates(documents(spark, [])).isEmpty()
