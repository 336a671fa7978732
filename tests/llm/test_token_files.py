"""Token files round-trip exactly and support reads by document. All corrupt test data is synthetic."""

import io

import numpy as np
import pytest
import zstandard

from tests.llm.support import (
    edge_case_documents,
    byte_vocabulary,
    documents,
    reference_token_ids,
    unpack,
)
from tests.support import frame, settings
from tillhouse.errors import IncompleteTableError
from tillhouse.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from tillhouse.llm.token_files import TokenCorpus, write_corpus

FRAMES = [b"first " * 50, b"", bytes(range(256))]


def build_seekable_file():
    stream = io.BytesIO()
    writer = FrameWriter(stream, level=3)
    for data in FRAMES:
        writer.add(data)
    writer.finish(b"a note")
    return bytearray(stream.getvalue())


def decompress_all_frames(data):
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(data), read_across_frames=True)
        .read()
    )


def test_frames_support_random_access_and_standard_decompression():
    reader = FrameReader(io.BytesIO(build_seekable_file()))
    assert ([reader.frame(index) for index in (2, 1, 0)], reader.note) == (
        FRAMES[::-1],
        b"a note",
    )
    assert decompress_all_frames(build_seekable_file()) == b"".join(FRAMES)


def test_corrupt_frame_raises_without_affecting_other_frames():
    data = build_seekable_file()
    data[data.index(bytes(range(100, 110)))] ^= 1
    reader = FrameReader(io.BytesIO(data))
    assert reader.frame(0) == FRAMES[0]
    with pytest.raises(CorruptFileError, match="frame 2"):
        reader.frame(2)


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:-1],
        lambda data: data[1:],
        lambda data: b"",
        lambda data: data.replace(b"note", b"nope"),
    ],
)
def test_truncated_or_modified_file_raises(damage):
    with pytest.raises(CorruptFileError):
        FrameReader(io.BytesIO(damage(build_seekable_file())))


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("token files")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_corpus(
            documents(spark, edge_case_documents()),
            str(corpus_dir),
            byte_vocabulary(),
            end_id=0,
            docs_per_file=4,
        )
    return corpus_dir


def test_corpus_round_trips_in_doc_id_order(spark, stored):
    rows = edge_case_documents()
    actual = TokenCorpus(spark, str(stored)).read().orderBy("start").collect()
    expected = zip(
        [doc_id for doc_id, _ in rows],
        reference_token_ids(byte_vocabulary(), [text for _, text in rows], 0),
    )
    assert sorted(
        ((row.doc_id, unpack(row.ids)) for row in actual), key=repr
    ) == sorted(expected, key=repr)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]

    files = sorted(stored.glob("*.zst"))
    token_ids = np.frombuffer(
        b"".join(decompress_all_frames(file.read_bytes()) for file in files), "<u2"
    )
    assert len(files) > 8 and token_ids.astype("<u4").tobytes() == b"".join(
        row.ids for row in actual
    )


def test_fetch_returns_only_requested_documents(spark, stored):
    corpus = TokenCorpus(spark, str(stored))
    requested_df = frame(
        spark, [(35,), (35,), (-10,), (2**62,), (1,), (None,)], "doc_id bigint"
    )
    expected = (
        corpus.read().filter(f"doc_id IN (35, -10, {2**62})").orderBy("start").collect()
    )
    assert (
        len(expected) == 4
        and corpus.fetch(requested_df).orderBy("start").collect() == expected
    )


def test_token_ids_above_uint16_are_stored_as_uint32(spark, tmp_path):
    corpus = write_corpus(
        documents(spark, [(1, "a")]), str(tmp_path), byte_vocabulary(), end_id=70_000
    )
    assert unpack(corpus.read().first().ids) == (64, 70_000)


def test_empty_corpus_is_committed_and_cannot_be_overwritten(spark, tmp_path):
    with pytest.raises(IncompleteTableError):
        TokenCorpus(spark, str(tmp_path)).read()
    assert (
        write_corpus(documents(spark, []), str(tmp_path), byte_vocabulary(), end_id=0)
        .read()
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_corpus(documents(spark, []), str(tmp_path), byte_vocabulary(), end_id=0)
