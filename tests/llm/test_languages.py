"""Test the n-gram kernel against its definition and the classifier on held-out documents."""

import numpy as np
import pytest

from ratingspark.llm import jobs, languages
from ratingspark.llm.corpus import read_corpus
from tests.llm.conftest import prose
from tests.support.compare import assert_rows


def test_kernel_counts_shared_ngrams(monkeypatch):
    monkeypatch.setattr(languages, "CHARACTERS_PER_STEP", 7)
    texts = ["Banana band", "a bandana", "é", prose(1, 8)]
    padded = [f" {text.lower()} " for text in texts]
    ngrams = [
        {x[i : i + n] for n in (1, 2, 3) for i in range(len(x) - n + 1)} for x in padded
    ]
    expected = [[len(a & b) / np.sqrt(len(a) * len(b)) for a in ngrams] for b in ngrams]
    hashes = [languages.hash_char_ngrams(text, 3) for text in texts]
    np.testing.assert_allclose(
        list(map(languages.Landmarks.of(hashes).kernel, hashes)), expected
    )


def test_held_out_accuracy(spark, sample_folder):
    documents = read_corpus(spark, sample_folder, "documents")
    predictions = (
        jobs.document_languages(spark, sample_folder)
        .join(documents, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == documents.count()
        and 0.28 < len(held_out) / len(predictions) < 0.38
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert predictions.score.between(0, 1).all()


@pytest.fixture(scope="module")
def model(make_documents):
    # Two synthetic languages, plus rows that are unusable for training.
    texts = [prose(i, 40) for i in range(20)] + [
        generate_foreign_text(i, 40) for i in range(20)
    ]
    langs = ["aa"] * 20 + ["zz"] * 20 + ["none", "none", None]
    return languages.fit_language_model(
        make_documents([*texts, None, "1 2", "x"], langs=langs)
    )


def generate_foreign_text(seed, n_words):
    return prose(seed, n_words).translate(str.maketrans("aeioubdfg", "yäöüåzxqj"))


def test_edge_case_rows(model, odd_documents, odd_rows):
    assert model.languages == ("aa", "zz")
    rows = languages.identify_languages(odd_documents, model).collect()
    assert len(rows) == len(odd_rows)
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (doc_id, 0.0) for doc_id in (0, 1, 2, 6)
    }
    assert all(row.lang_pred == "aa" for row in rows if row.doc_id in (9, 50, None))


def test_classifier_uses_full_text_and_scores_unknown_script_low(model):
    prefixed_text = "bade " * 80_000 + generate_foreign_text(50, 300)
    labels, scores = model.classify(
        [prefixed_text, "これは日本語の文章です。全く知らない文字ばかり"]
    )
    assert labels[0] == "zz" and scores[1] < 0.1


def test_predicts_undetermined_without_training_data(make_documents):
    model = languages.fit_language_model(make_documents([]))
    assert_rows(
        languages.identify_languages(make_documents(["text"]), model), [(0, "und", 0.0)]
    )
    assert languages.identify_languages(make_documents([]), model).count() == 0
