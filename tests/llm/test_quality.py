"""Test text metrics against a pure-Python reference and predictions against held-out labels."""

import random
import re
from collections import Counter

import pytest

from ratingspark.llm import jobs, label_model, quality
from ratingspark.llm.corpus import read_corpus
from tests.llm.conftest import prose
from tests.support.compare import assert_rows

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_base_metrics(text):
    text, word_re = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_re, text)
    lines = [x for x in text.split("\n") if re.search(word_re, x)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_metrics_for_edge_case_rows(odd_documents, odd_rows):
    predictions, _ = quality.classify_quality(odd_documents)
    assert_rows(
        predictions.select(BASE_COLUMNS),
        [(i, *compute_base_metrics(text)) for i, text in odd_rows],
    )
    assert_rows(predictions.where("kept").select("doc_id"), zip([9, 50, 50, None]))


def test_metrics_for_overlapping_repeated_ngrams(make_documents):
    rng = random.Random(1)
    parts = ["a ", "b ", "a\n", "c|\t", "\n", "A "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    predictions, _ = quality.classify_quality(make_documents(texts))
    assert_rows(
        predictions.select(BASE_COLUMNS),
        [(i, *compute_base_metrics(text)) for i, text in enumerate(texts)],
    )


def test_sample_predictions_match_labels(spark, sample_folder):
    predictions = jobs.document_quality(spark, sample_folder)
    texts = (
        read_corpus(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows(
        predictions.select(BASE_COLUMNS),
        [(i, *compute_base_metrics(text)) for i, text in texts],
    )
    labels = read_corpus(spark, sample_folder, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    labelled = predictions.where("NOT base_failed").join(labels, "doc_id")
    retention_rate = labelled.toPandas().groupby("label").kept.mean()
    assert retention_rate[1] > 0.98 and retention_rate[0] < 0.1


def test_keeps_document_failing_one_rule_and_drops_document_failing_several(
    make_documents,
):
    unpunctuated = prose(1, 60).replace(".", "\n")
    all_caps = "!! ".join(prose(2, 60).upper().split())
    texts = [unpunctuated, all_caps, *(prose(seed, 60) for seed in range(3, 30))]
    predictions, _ = quality.classify_quality(make_documents(texts))
    unpunctuated_row, all_caps_row = predictions.orderBy("doc_id").take(2)
    assert unpunctuated_row.votes.count(-1) == 1 and unpunctuated_row.kept
    assert not all_caps_row.base_failed and not all_caps_row.kept


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(2)
    accuracies = (0.95, 0.85, 0.7, 0.6, 0.9)
    rows = []
    for _ in range(20_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        rows.append(([vote * (rng.random() < 0.7) for vote in votes],))
    model = label_model.fit_label_model(
        spark.createDataFrame(rows, "votes array<int>"), 5
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_empty_table_returns_no_predictions_and_prior_accuracies(make_documents):
    predictions, model = quality.classify_quality(make_documents([]))
    assert predictions.count() == 0 and set(model.accuracies) == {
        label_model.PRIOR_ACCURACY
    }


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark, sample_folder):
    metrics = quality.compute_text_metrics(
        read_corpus(spark, sample_folder, "documents")
    )
    assert not re.search(
        "Exchange|Python|Arrow", metrics._jdf.queryExecution().simpleString()
    )
