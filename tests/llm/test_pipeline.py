"""Test that each stage's filtering and sampling is reflected in the pipeline output."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ratingspark.llm import jobs
from ratingspark.llm.corpus import DOCUMENT_COLUMNS, tokenizer_file
from tests.llm.conftest import prose


def test_filters_bad_documents_and_encodes_clean_documents(
    spark, make_documents, tmp_path, monkeypatch
):
    clean = [prose(seed, 100) for seed in range(40)]
    low_quality = [None, "", "spam " * 50, "$$$ ".join(clean[0].split())]
    greek = prose(99, 100).translate(
        {letter: letter + 848 for letter in range(97, 122)}
    )
    duplicates = [clean[1], clean[2].replace(" ", " new ", 1)]
    texts = [*clean, *low_quality, greek, *duplicates]
    langs = ["aa"] * len(clean) + [None] * 7
    sources = ["heavy" if i < 20 else "light" for i in range(len(texts))]
    documents = make_documents(texts, langs=langs, sources=sources)
    documents.write.parquet(f"{tmp_path}/documents.parquet")

    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, documents, folder):
            assert tuple(documents.columns) == DOCUMENT_COLUMNS
            stage_inputs[name] = {row.doc_id for row in documents.collect()}
            return stage(spark, documents, folder)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*x) for x in corpus_pipeline.STAGES]
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert stage_inputs["quality_rules"] - stage_inputs["language_id"] == {
        40,
        41,
        42,
        43,
    }
    assert stage_inputs["language_id"] - stage_inputs["jaccard_join"] == {44}
    assert stage_inputs["jaccard_join"] - stage_inputs["source_mixing"] == {45, 46}
    # With a budget equivalent to 60 documents, "heavy" is capped at 40, leaving 20 for "light".
    assert Counter(row.doc_id for row in encoded) == {
        i: 2 if i < 20 else 1 for i in range(40)
    }
    tokenizer = SentencePieceProcessor(model_file=str(tokenizer_file(jobs.PIECE_MODEL)))
    assert all(tokenizer.decode(row.ids) == clean[row.doc_id] for row in encoded)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows(spark, odd_documents, name, stage):
    result = stage(spark, odd_documents.fillna("aa", ["lang"]), "")
    assert tuple(result.columns) == DOCUMENT_COLUMNS
    ids = {row.doc_id for row in result.collect()}
    assert 9 in ids and None not in ids and (0 in ids) == (name == "jaccard_join")


def test_empty_table(spark, make_documents, tmp_path):
    make_documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
