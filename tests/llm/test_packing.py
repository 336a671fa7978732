"""Test that sequence packing places every token exactly once and leaves little padding in each window."""

import itertools
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    edge_case_documents,
    documents,
    reference_token_ids,
    unpack,
    word_vocabulary,
)
from tests.support import physical_plan
from tillhouse.llm import packing, queries


def test_differencing_matches_hand_computed_example():
    # Differencing splits 8 from 7 and 6 from 5, then groups 4 with 7 and 6 with 8. The optimal split would be 15/15.
    assert [
        load for load, _ in packing.partition_by_differencing([8, 7, 6, 5, 4], 2)
    ] == [14, 16]
    assert [
        load for load, _ in packing.partition_by_differencing([8, 7, 6, 5, 4], 3)
    ] == [8, 11, 11]


def test_adds_windows_until_none_exceeds_capacity():
    assert len(packing.pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(packing.pack_windows([8, 7, 6, 5, 4], 15)) == 3
    assert len(packing.pack_windows([6] * 50, 10)) == 50
    assert packing.pack_windows([], 10) == []


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_each_item_is_packed_once_within_capacity(lengths):
    windows = packing.pack_windows(lengths, 20)
    assert sorted(itertools.chain(*windows)) == list(range(len(lengths)))
    assert all(0 < sum(lengths[item] for item in window) <= 20 for window in windows)


@pytest.mark.parametrize("max_piece", [None, 16])
def test_windows_contain_all_document_tokens(spark, max_piece):
    rows = edge_case_documents()
    docs = documents(spark, rows)
    windows = packing.pack_documents(
        docs, word_vocabulary(), capacity=64, end_id=1, max_piece=max_piece
    ).collect()
    actual = Counter()
    for _, ids, pieces in windows:
        ids = unpack(ids)
        offsets = list(
            itertools.accumulate((piece.length for piece in pieces), initial=0)
        )
        assert [*(piece.offset for piece in pieces), len(ids)] == offsets and len(
            ids
        ) <= 64
        for doc_id, start, length, doc_tokens, offset in pieces:
            actual.update(
                (doc_id, doc_tokens, start + i, ids[offset + i]) for i in range(length)
            )

    encoded = reference_token_ids(word_vocabulary(), [text for _, text in rows], 1)
    expected = [
        (doc_id, len(ids), *token)
        for (doc_id, _), ids in zip(rows, encoded)
        for token in enumerate(ids)
    ]
    assert actual == Counter(expected)
    assert len({window.sequence_id for window in windows}) == len(windows)


def test_empty_input_returns_no_windows(spark):
    assert packing.pack_documents(
        documents(spark, []), word_vocabulary(), capacity=8, end_id=1
    ).isEmpty()


def test_rejects_max_piece_above_capacity(spark):
    with pytest.raises(ValueError, match="do not fit"):
        packing.pack_documents(
            documents(spark, []), word_vocabulary(), capacity=8, end_id=1, max_piece=9
        )


def test_packing_does_not_shuffle(spark, sample_tables):
    assert "Exchange" not in physical_plan(queries.packed_pieces(spark, sample_tables))
