"""Test that model training and inference tolerate invalid UTF-8."""

from ratingspark.llm import languages, main_text


def test_language_identification_handles_invalid_utf8(broken_documents):
    model = languages.fit_language_model(broken_documents)
    (row,) = languages.identify_languages(broken_documents, model).collect()
    assert row.lang_pred == "aa"


def test_main_text_extraction_handles_invalid_utf8(broken_documents):
    html_expr = "concat('<article><p>', text, '</p></article>') AS html"
    pages = broken_documents.selectExpr("doc_id AS page_id", "source AS url", html_expr)
    (row,) = main_text.extract_main_text(
        pages, main_text.fit_block_labeller(pages)
    ).collect()
    assert (row.text, row.n_chars) == ("left \ufffd right", 12)
