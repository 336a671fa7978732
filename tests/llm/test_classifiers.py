"""Evaluate the toxicity and quality classifiers on held-out data. Toxic and low-quality examples are synthetic."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, struct, when

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    edge_case_documents,
    documents,
    generate_text,
    has_same_rows,
)
from tests.support import frame, physical_plan, collect_rows, sorted_rows
from tillhouse.llm import queries, toxicity
from tillhouse.llm.quality import QualityClassifier, with_text_statistics
from tillhouse.llm.rule_ensemble import RuleEnsemble, lasso_logistic
from tillhouse.llm.toxicity import SubwordClassifier
from tillhouse.llm.training import sample_labelled_texts, sigmoid

LABELS_SCHEMA = "doc_id bigint, label int"
INSULTS = ["blockhead", "nincompoop", "dunderwit"]


def generate_toxic_text(seed, n_words, insults):
    words = generate_text(seed, n_words).split()
    rng = random.Random(seed)
    for insult in insults:
        words.insert(rng.randrange(len(words) + 1), insult)
    return " ".join(words)


def fit_classifier(spark, classifier, texts, labels):
    return classifier.fit(
        documents(spark, list(enumerate(texts))),
        frame(spark, list(enumerate(labels)), LABELS_SCHEMA),
    )


def collect_scores(model, docs):
    scored_df = (
        model.score(docs)
        if isinstance(model, SubwordClassifier)
        else model.with_score(docs)
    )
    return sorted_rows(scored_df, "doc_id", "score")


@pytest.fixture(scope="module")
def insult_model(spark):
    labels = [int(index % 5 == 0) for index in range(300)]
    texts = [
        generate_toxic_text(index, 20 + index % 90, [INSULTS[index % 3]] * 2 * label)
        for index, label in enumerate(labels)
    ]
    return fit_classifier(spark, SubwordClassifier, texts, labels)


@pytest.fixture(scope="module")
def junk_model(spark):
    transforms = [
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", " ## "),
        lambda text: "buy " * text.count(" "),
    ]
    texts = [
        transforms[index % 5](generate_text(index, 20 + index)) for index in range(300)
    ]
    return fit_classifier(
        spark, QualityClassifier, texts, [int(index % 5 < 2) for index in range(300)]
    )


@pytest.mark.parametrize(
    ("job", "label", "folds", "held_out_fold", "threshold", "least_recall"),
    [
        (queries.toxicity_scores, "toxic", 5, 0, 0.5, 0.9),
        (queries.quality_scores, "quality", 4, 2, 0.7, 0.97),
    ],
)
def test_held_out_recall_per_class(
    spark,
    large_sample_tables,
    job,
    label,
    folds,
    held_out_fold,
    threshold,
    least_recall,
):
    scores = job(spark, large_sample_tables).collect()
    assert len(scores) == queries.load(spark, large_sample_tables, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == held_out_fold)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in scores
    )
    true_labels = dict(
        collect_rows(
            queries.load(spark, large_sample_tables, "labels"), "doc_id", label
        )
    )
    for value in (0, 1):
        correct = [
            row.predicted == value
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert np.mean(correct) >= least_recall


@pytest.mark.parametrize(
    ("job", "label", "holdout"),
    [
        (queries.toxicity_scores, "toxic", "% 5 = 0"),
        (queries.quality_scores, "quality", "% 4 = 2"),
    ],
)
def test_no_leakage_from_held_out_labels_or_extra_columns(
    spark, sample_tables, tmp_path, job, label, holdout
):
    flipped = when(expr(f"crc32(string(doc_id)) {holdout}"), 1 - col(label)).otherwise(
        col(label)
    )
    queries.load(spark, sample_tables, "labels").withColumn(
        label, flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    text_only_df = queries.load(spark, sample_tables, "documents").select(
        "doc_id", "text"
    )
    text_only_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    baseline, modified = (
        sorted_rows(job(spark, sf_dir), "doc_id", "score")
        for sf_dir in (sample_tables, tmp_path)
    )
    np.testing.assert_allclose(baseline, modified, atol=1e-6)


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs = documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = frame(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 1)],
        LABELS_SCHEMA,
    )
    assert sorted_rows(sample_labelled_texts(docs, labels, 10, seed=0)) == [
        (1, 1, "a"),
        (2, 0, ""),
        (2, 1, ""),
    ]
    assert sample_labelled_texts(docs, labels, 2, seed=0).count() == 2


@pytest.mark.parametrize("model", ["insult_model", "junk_model"])
def test_scores_all_edge_case_rows(spark, request, model):
    model = request.getfixturevalue(model)
    rows = edge_case_documents()
    scores = collect_scores(model, documents(spark, rows))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[-10] == dict(scores)[-7]
    assert collect_scores(model, documents(spark, [])) == []


@pytest.mark.parametrize("classifier", [SubwordClassifier, QualityClassifier])
@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([1] * 9, 0.9, 1), ([0] * 9, 0, 0.1)]
)
def test_training_on_empty_or_single_class_data(spark, classifier, labels, low, high):
    model = fit_classifier(
        spark,
        classifier,
        [generate_text(seed, 9) for seed in range(len(labels))],
        labels,
    )
    assert (
        low <= collect_scores(model, documents(spark, [(1, "anything")]))[0][1] <= high
    )


def test_detects_unseen_misspellings_and_insults_at_end_of_long_text(
    spark, insult_model
):
    toxic = [
        generate_toxic_text(index, 60, [word] * 2)
        for index, word in enumerate(["bl0ckhead", "NINCOMPOOOP!", "dunderwitz"])
    ]
    texts = [
        *toxic,
        generate_text(1, 100_000) + " blockhead dunderwit" * 3,
        generate_text(1, 100_000),
        generate_text(2, 60),
        "",
    ]
    scores = collect_scores(insult_model, documents(spark, list(enumerate(texts))))
    assert [score >= 0.5 for _, score in scores] == [True] * 4 + [False] * 3


def test_incidental_ngram_overlap_is_not_flagged_as_toxic(spark, insult_model):
    scores = collect_scores(
        insult_model,
        documents(spark, list(enumerate(["a local shop", "the dune", "blockhead"]))),
    )
    assert [score >= 0.5 for _, score in scores] == [False, False, True]


@pytest.mark.parametrize("chunk_bytes", [3, 1000])
def test_ngrams_include_but_do_not_cross_word_boundaries(monkeypatch, chunk_bytes):
    monkeypatch.setattr(toxicity, "_CHUNK_BYTES", chunk_bytes)
    text = "\0abcdefg\0\0a\0abc\0é\0"
    actual = [
        pair
        for chunk in toxicity._hash_ngrams(np.array(list(map(ord, text)), np.uint32))
        for pair in zip(*chunk)
    ]
    ngrams = [
        (offset, text[offset : offset + n])
        for n in range(3, 7)
        for offset in range(len(text) - n + 1)
    ]
    ngrams = [(offset, ngram) for offset, ngram in ngrams if "\0" not in ngram[1:-1]]
    assert sorted(offset for offset, _ in actual) == sorted(
        offset for offset, _ in ngrams
    )
    assert len({bucket for _, bucket in actual}) == len({ngram for _, ngram in ngrams})


def test_text_statistics_match_hand_computed_values(spark):
    stats_df = with_text_statistics(
        documents(spark, [(1, "Ab ab, 12 É#\n\nx\nx"), (2, None)]), "figures"
    )
    text_stats, null_stats = (
        row.figures for row in stats_df.orderBy("doc_id").collect()
    )
    assert set(null_stats) == {0}
    assert text_stats.asDict() == pytest.approx(
        {
            "words": 6,
            "chars_per_word": 17 / 6,
            "words_per_line": 2,
            "repeated_word_share": 1 / 6,
            "vocabulary_deficit": 1 - math.log(6) / math.log(7),
            "repeated_line_share": 1 / 3,
            "capital_share": 2 / 17,
            "digit_share": 2 / 17,
            "symbol_share": 1 / 17,
            "symbols_per_word": 1 / 6,
            "stops_per_word": 1 / 6,
        }
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 12)) < 0.4
    labels = (
        rng.random(2000) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1])
    ).astype(int)
    intercept, weights = lasso_logistic(features, labels, penalty=25)
    gradient = (labels - sigmoid(intercept + features @ weights)) @ features
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([25, -25], abs=0.3)
        and np.abs(gradient[2:]).max() <= 25.3
    )


def test_compiled_rules_match_fitted_model_and_capture_conjunction(spark):
    features = dict(zip("xyz", np.random.default_rng(1).random((3, 1000))))
    labels = ((features["x"] > 0.5) & (features["y"] <= 0.3)).astype(int)
    model = RuleEnsemble.fit(features, labels)
    expected = sigmoid(
        model.intercept
        + sum(weight * rule.holds(features) for rule, weight in model.weights.items())
    )
    features_df = frame(spark, zip(*features.values()), "x double, y double, z double")
    actual = (
        features_df.select(model.probability(struct("x", "y", "z")))
        .toArrow()[0]
        .to_numpy()
    )
    np.testing.assert_allclose(actual, expected, atol=1e-12)
    assert np.mean((actual > 0.5) == labels) > 0.995 and len(model.weights) < 20
    assert "x > 0.5" in str(model) or "x > 0.49" in str(model)


def test_constant_features_with_mixed_labels_produce_no_rules():
    assert RuleEnsemble.fit({"x": np.ones(4)}, np.array([0, 1, 0, 1])) == RuleEnsemble(
        0.0, {}
    )


def test_quality_filter_keeps_full_rows_in_single_scan(
    spark, junk_model, sample_tables
):
    good_text = generate_text("good", 80)
    docs = documents(
        spark,
        [
            (1, good_text),
            (1, good_text),
            (None, good_text),
            (2, good_text.upper()),
            (3, "buy " * 80),
        ],
    )
    assert has_same_rows(
        junk_model.keep_good(docs, 0.7),
        [(doc_id, good_text, *CONFLICTING_COLUMN_NAMES) for doc_id in (1, 1, None)],
    )
    plan = physical_plan(
        junk_model.keep_good(queries.load(spark, sample_tables, "documents"), 0.7)
    )
    assert plan.count("split(") == 2 and not any(
        node in plan for node in ("Exchange", "Python", "Arrow")
    )
