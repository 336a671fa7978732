"""Normalisation preserves WARC records byte for byte. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import json
from pathlib import Path

import pytest

from tests.llm.support import documents, generate_text, has_same_rows
from tests.support import frame, collect_rows, sorted_rows
from tillhouse.llm import queries, warc

PAGES_SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né\x00"

# (page_id, url, html, ID of the page it should revisit or None)
ROWS = [
    (1, "https://a.test/1", "<p>same</p>", 3),
    (3, "https://a.test/é 3", "<p>same</p>", None),
    (None, "https://a.test/none", "<p>same</p>", 3),
    (4, None, None, 5),
    (5, "", "", None),
    (-6, "https://a.test/\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD, None),
    (7, "https://a.test/7", "<p>twice</p>", None),
    (7, "https://a.test/7", "<p>twice</p>", None),
    (8, "https://a.test/8", generate_text("long", 200_000), None),
    *(
        (
            100 + index,
            "https://a.test/hot",
            "<p>a third</p>",
            149 if index < 49 else None,
        )
        for index in range(50)
    ),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def build_external_record(block):
    return b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length:%d\r\n\r\n%s\r\n\r\n" % (
        len(block),
        block,
    )


def archive(spark, output_dir, rows, **options):
    pages_df = documents(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    archives_df = warc.write_archives(
        pages_df, f"{output_dir}/streams", captured_at=queries.CAPTURED_AT, **options
    )
    return warc.normalise_archives(
        archives_df, f"{output_dir}/indexed"
    ), warc.read_index(spark, f"{output_dir}/indexed")


def test_pages_round_trip_and_duplicates_revisit_max_page_id(
    spark, tmp_path, without_broadcast
):
    normalised_df, index_df = archive(spark, tmp_path, ROWS, archive_bytes=2000)
    records_df = warc.read_records(index_df)
    expected = [
        (
            page_id,
            "revisit" if refers_to else "response",
            refers_to,
            len(data),
            digest(html),
            None if refers_to else data,
        )
        for page_id, _, html, refers_to in ROWS
        for data in [(html or "").encode()]
    ]
    assert has_same_rows(
        records_df.select(
            "page_id", "record_type", "refers_to", *records_df.columns[-3:]
        ),
        expected,
    )
    assert collect_rows(
        warc.read_records(index_df.filter("url = 'https://a.test/%C3%A9%203'")),
        "page_id",
    ) == [(3,)]

    for source, path, count, error in normalised_df.collect():
        source_bytes, members = (
            Path(name.removeprefix("file:")).read_bytes() for name in (source, path)
        )
        entries = [
            json.loads(line)
            for line in Path(path.removeprefix("file:") + warc.INDEX_SUFFIX).open()
        ]
        records = [
            gzip.decompress(
                members[entry["offset"] : entry["offset"] + entry["length"]]
            )
            for entry in entries
        ]
        assert (b"".join(records), len(entries), error) == (
            gzip.decompress(source_bytes),
            count,
            None,
        )
        assert all(record.startswith(b"WARC/1.1\r\n") for record in records)


def test_revisits_reference_response_record_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    _, index_df = archive(spark, tmp_path, ROWS[:5], min_revisit_bytes=1)
    records = {row.page_id: row for row in warc.read_records(index_df).collect()}
    assert [records[page_id].record_type for page_id in (1, 3, 4, 5)] == [
        "revisit",
        "response",
        "response",
        "response",
    ]
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "indexed").glob("*.warc.gz")
    )
    assert warc_bytes.count(f"WARC-Refers-To: {records[3].record_id}".encode()) == 2


def test_external_archives_are_normalised_up_to_first_corrupt_record(spark, tmp_path):
    records = [
        build_external_record(block)
        for block in (b"one", b"", WARC_LIKE_PAYLOAD.encode())
    ]
    files = {
        "a/crawl 1.warc.gz": (gzip.compress(b"".join(records)), 3, False),
        "b/crawl 1.warc.gz": (
            gzip.compress(records[0] + records[1][:9]) + gzip.compress(records[1][9:]),
            2,
            False,
        ),
        "c/cut-block.warc.gz": (gzip.compress(b"".join(records)[:-9]), 2, True),
        "d/cut-stream.warc.gz": (
            gzip.compress(records[0]) + gzip.compress(records[2])[:20],
            1,
            True,
        ),
        "e/empty.warc.gz": (gzip.compress(b""), 0, False),
        "f/plain.warc.gz": (b"not gzip", 0, True),
    }
    for name, (content, _, _) in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True)
        (tmp_path / "in" / name).write_bytes(content)
    archives_df = warc.find_archives(spark, str(tmp_path / "in"))
    paths_df = archives_df.union(archives_df).union(
        frame(spark, [(None,)], "path string")
    )
    normalised = sorted_rows(warc.normalise_archives(paths_df, str(tmp_path / "out")))
    assert [(count, error is not None) for _, _, count, error in normalised] == [
        case[1:] for case in files.values()
    ]
    payloads = collect_rows(
        warc.read_records(warc.read_index(spark, str(tmp_path / "out"))), "payload"
    )
    assert sorted(payloads) == sorted(
        [(b"one",)] * 4 + [(b"",)] * 3 + [(WARC_LIKE_PAYLOAD.encode(),)]
    )


def test_empty_input_returns_no_records_and_archives_cannot_be_overwritten(
    spark, tmp_path
):
    assert warc.read_records(archive(spark, tmp_path / "none", [])[1]).isEmpty()
    (tmp_path / "streams").mkdir()
    (tmp_path / "streams/old.warc.gz").touch()
    with pytest.raises(FileExistsError):
        archive(spark, tmp_path, [])
