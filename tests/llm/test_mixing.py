"""Test that water-filling targets match hand-computed values and that the sampled documents meet them."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

from tests.llm.support import CONFLICTING_COLUMN_NAMES, documents, has_same_rows
from tests.support import final_plan, frame, collect_rows
from tillhouse.llm import mixing, queries

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def corpus():
    rows = [
        (index, "word\t" * (1 + index % 9), ("a", "B", "a", None, "é")[index % 5])
        for index in range(3000)
    ]
    edge_cases = [
        (-1, None, "a"),
        (-2, " \n", ""),
        (None, "no\u00a0id here", "B"),
        (-3, "long " * 5000, "z"),
        rows[0],
    ]
    return rows + edge_cases


@pytest.mark.parametrize(
    ("sizes", "weights", "share", "targets"),
    [
        ([100, 100], [1, 3], 1.0, [50, 150]),
        # 1500-word budget: capping the first source at 20 pushes the second over its cap, leaving 900 for the third.
        ([10, 290, 700], [3, 2, 1], 1.5, [20, 580, 900]),
        ([10, 20], [1, 1], 5.0, [20, 40]),
        ([0, 10, 30], [3, 0, 1], 1.0, [0, 0, 40]),
        ([0, 0], [1, 2], 1.5, [0, 0]),
    ],
)
def test_water_filling(spark, sizes, weights, share, targets):
    sources = frame(
        spark,
        list(zip(sizes, map(float, weights))),
        "source_size bigint, weight double",
    )
    assert [
        row.target for row in mixing.water_fill(sources, share, 2).collect()
    ] == pytest.approx(targets)


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="weight"):
        mixing.water_fill(
            frame(spark, [(1, -1.0)], "source_size bigint, weight double"), 1, 2
        )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "é", "\uffff", "\U0001f4a1", None]
    weighted_df = mixing.round_robin_weights([3, 1, 2])(
        frame(spark, [(name,) for name in names[::-1]], "source string")
    )
    assert dict(collect_rows(weighted_df)) == dict(zip(names, [3, 1, 2, 3, 1, 2, 3]))


def test_sources_meet_targets_regardless_of_partitioning(spark, without_broadcast):
    mixture = queries.plan_source_mixture(
        documents(spark, corpus(), SOURCE_DOCUMENTS_SCHEMA)
    )
    report = mixture.report().collect()
    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in corpus()
    )
    assert sum({row.source: row.target for row in report}.values()) == pytest.approx(
        1.5 * sum(r.size for r in report)
    )
    for source in {row.source for row in report}:
        source_rows = [row for row in report if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 0.5
        )
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )

    repartitioned = queries.plan_source_mixture(
        documents(spark, corpus()[::-1], SOURCE_DOCUMENTS_SCHEMA, partitions=7)
    )
    copies_by_id = {row.doc_id: row.copies for row in report}
    assert has_same_rows(
        repartitioned.documents(),
        [
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in corpus()
            for _ in range(copies_by_id[row[0]])
        ],
    )


def test_sample_varies_by_seed_and_uses_only_named_sources(spark):
    def sample_documents(seed):
        weights = mixing.weights_by_name({"a": 1, None: 1})
        mixture = mixing.plan_mixture(
            documents(spark, corpus(), SOURCE_DOCUMENTS_SCHEMA),
            weights,
            share=0.1,
            max_epochs=1,
            seed=seed,
        )
        return set(collect_rows(mixture.documents(), "source", "doc_id"))

    first = sample_documents(1)
    second = sample_documents(2)
    assert first != second and {source for source, _ in first | second} == {"a", None}


def test_texts_are_neither_shuffled_nor_sent_to_python(spark, sample_tables):
    mixed_df = queries.plan_source_mixture(
        queries.load(spark, sample_tables, "documents")
    ).documents()
    plan = final_plan(mixed_df.select(length("text")))
    assert not any(node in plan for node in ("hashpartitioning", "Python", "Arrow"))


def test_empty_input_returns_no_rows(spark):
    mixture = queries.plan_source_mixture(documents(spark, [], SOURCE_DOCUMENTS_SCHEMA))
    assert mixture.report().isEmpty() and mixture.documents().isEmpty()
