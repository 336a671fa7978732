"""Test the built-in jobs on the sample tables against reference SQL or direct tokenizer output."""

import itertools
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from tests.llm.support import byte_vocabulary, reference_token_ids, word_vocabulary
from tests.llm.test_simhash import (
    min_ids_by_group,
    plain_fingerprint,
    brute_force_groups,
)
from tests.support import assert_same_table, sorted_rows
from tillhouse.llm import queries, queries_sql


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts(spark, sample_tables):
    return dict(
        sorted_rows(queries.load(spark, sample_tables, "documents"), "doc_id", "text")
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["exact_duplicates", "archived_pages"],
)
def test_job_matches_reference_sql(spark, sample_tables, job, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{sample_tables}/{table}.parquet").create_view(
                table
            )
        assert_same_table(
            job(spark, sample_tables).toArrow(),
            connection.sql(statement).to_arrow_table(),
        )


def test_stored_tokens(spark, sample_tables, texts):
    encoded = reference_token_ids(byte_vocabulary(), texts.values(), 0)
    expected = zip(
        texts,
        itertools.accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(checksum, encoded),
    )
    assert sorted_rows(queries.stored_tokens(spark, sample_tables)) == list(expected)


def test_packed_pieces_cover_every_document_with_little_padding(
    spark, sample_tables, texts
):
    encoded = dict(
        zip(texts, reference_token_ids(word_vocabulary(), texts.values(), 1))
    )
    tokens_per_doc = defaultdict(int)
    tokens_per_window = defaultdict(int)
    pieces = sorted_rows(queries.packed_pieces(spark, sample_tables))
    for doc_id, start, length, crc, doc_tokens, sequence_id, _ in pieces:
        ids = encoded[doc_id]
        assert (start, crc, doc_tokens) == (
            tokens_per_doc[doc_id],
            checksum(ids[start : start + length]),
            len(ids),
        )
        tokens_per_doc[doc_id] += length
        tokens_per_window[sequence_id] += length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    assert max(tokens_per_window.values()) <= 2048 and sum(
        tokens_per_window.values()
    ) > 0.99 * 2048 * len(tokens_per_window)


def test_near_duplicates(spark, sample_tables, texts):
    fingerprints = list(map(plain_fingerprint, texts.values()))
    expected = zip(
        texts,
        (f"{value:016x}" for value in fingerprints),
        min_ids_by_group(list(texts), brute_force_groups(fingerprints)),
    )
    assert sorted_rows(queries.near_duplicates(spark, sample_tables)) == list(expected)
