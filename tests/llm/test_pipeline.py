"""Test on a synthetic corpus that each pipeline stage affects exactly the rows it should."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    edge_case_documents,
    documents,
    reference_token_ids,
    generate_text,
    word_vocabulary,
)
from tests.support import arrow_table, collect_rows
from tillhouse.llm import queries
from tillhouse.sources.scratch import materialize

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def write_tables(spark, folder, rows, quality_labels):
    rows_with_source = [
        (doc_id, text, (None, "a", "b")[index % 3])
        for index, (doc_id, text) in enumerate(rows)
    ]
    documents(spark, rows_with_source, SOURCE_DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    pq.write_table(
        arrow_table(quality_labels.items(), "doc_id bigint, quality int"),
        folder / "labels.parquet",
    )
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = {
        index: generate_text(index, 3000 if index < 20 else 30 + 5 * index)
        for index in range(120)
    }
    low_quality = {
        200 + index: generate_text(index, 40 + index).replace(" ", "!!! ").upper()
        for index in range(40)
    }
    duplicates = {300: clean[0][0].lower() + clean[0][1:], 301: clean[1] + " more"}
    rows = [*clean.items(), *low_quality.items(), *duplicates.items(), (2, clean[2])]
    sf_dir = write_tables(
        spark,
        tmp_path,
        rows,
        {doc_id: int(doc_id in clean) for doc_id in [*clean, *low_quality]},
    )

    docs, id_counts_by_stage = queries.load(spark, sf_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, sf_dir))
        assert result.dtypes == docs.dtypes
        docs = result
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_rows(docs, "doc_id"))
        )
    filtered, exact_deduped, near_deduped, mixed = id_counts_by_stage
    assert filtered == Counter([*clean, *duplicates, 2])
    assert exact_deduped == Counter(set(filtered) - {0})
    assert near_deduped == Counter(set(exact_deduped) - {301})
    assert set(mixed) <= set(near_deduped) and set(mixed.values()) == {1, 2}

    token_counts = Counter()
    for doc_id, length in collect_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir), "doc_id", "length"
    ):
        token_counts[doc_id] += length
    encoded = reference_token_ids(
        word_vocabulary(), [(clean | duplicates)[doc_id] for doc_id in mixed], 1
    )
    assert token_counts == {
        doc_id: mixed[doc_id] * len(ids) for doc_id, ids in zip(mixed, encoded)
    }


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = edge_case_documents()
    sf_dir = write_tables(spark, tmp_path, rows, {doc_id: 1 for doc_id, _ in rows})
    packed_doc_ids = {
        doc_id
        for (doc_id,) in collect_rows(corpus_pipeline.run(spark, sf_dir), "doc_id")
    }
    assert len(packed_doc_ids) > 20 and packed_doc_ids <= {doc_id for doc_id, _ in rows}


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], {})).isEmpty()
