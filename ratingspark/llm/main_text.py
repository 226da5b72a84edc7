"""Main text extraction from web pages with a recurrent block labeller.

A page is a sequence of leaf blocks. A bidirectional LSTM reads each block's tag path and words, and
labels it content or boilerplate with the full page as context (Leonhardt et al., 2020, "Boilerplate
Removal using a Neural Sequence Labeling Model"). It needs no hand-labelled pages: it trains on weak
labels derived from the markup of a bounded sample. Extraction is a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, xxhash64

from ratingspark.llm import lstm
from ratingspark.llm.corpus import hash_sample
from ratingspark.llm.expressions import valid_text
from ratingspark.llm.html_blocks import parse_page
from ratingspark.llm.html_features import (
    N_FEATURES,
    Leaf,
    build_feature_matrix,
    extract_leaves,
)
from ratingspark.operators.skew import repartition_evenly

# Training splits long pages into chunks of this many blocks. Extraction always uses the full page.
BLOCKS_PER_EXAMPLE = 40

PAGES_PER_BATCH = 256
BLOCKS_PER_BATCH = 4096


def fit_block_labeller(
    pages_df: DataFrame, max_pages: int = 1500, max_examples: int = 2500, seed: int = 0
) -> lstm.Network:
    """Train the labeller on a bounded sample of the ``html`` column.

    Args:
        pages_df: Input pages. Null, empty and duplicate pages are ignored.
        max_pages: Maximum number of pages to sample, selected by content hash.
        max_examples: Maximum number of block sequences to collect, each at most 17 kB.
        seed: Random seed for weight initialisation and batch sampling.
    """

    def to_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page_hash, html in zip(batch["draw"].to_pylist(), batch["html"]):
                if examples := _build_training_examples(html.as_py(), page_hash):
                    yield pa.RecordBatch.from_pylist(examples)

    valid_df = pages_df.select("html").dropna().select(valid_text("html").alias("html"))
    sample_df = repartition_evenly(hash_sample(valid_df, max_pages), "draw")
    examples_df = sample_df.mapInArrow(to_examples, "features binary, labels binary")
    sampled_rows = (
        examples_df.orderBy(xxhash64("features", "labels"))
        .limit(max_examples)
        .collect()
    )
    decoded = [
        (
            np.frombuffer(features, np.float16).reshape(-1, N_FEATURES),
            np.frombuffer(labels, np.int8),
        )
        for features, labels in sampled_rows
    ]
    return lstm.train(decoded, N_FEATURES, seed=seed)


def _build_training_examples(html: str, page_hash: int) -> list[dict[str, bytes]]:
    """Build training examples from a page and an augmented copy of it.

    Depending on ``page_hash``, the copy has its markup cues removed or block appearances shuffled.
    """
    leaves = extract_leaves(parse_page(html))
    if page_hash % 2:
        augmented = [leaf.without_cues() for leaf in leaves]
    else:
        augmented = list(
            map(
                Leaf.looking_like, leaves, Random(page_hash).sample(leaves, len(leaves))
            )
        )
    return [
        {
            "features": build_feature_matrix(chunk).astype(np.float16).tobytes(),
            "labels": np.array([leaf.weak_label for leaf in chunk], np.int8).tobytes(),
        }
        for variant in (leaves, augmented)
        for chunk in batched(variant, BLOCKS_PER_EXAMPLE)
    ]


def extract_main_text(pages_df: DataFrame, labeller: lstm.Network) -> DataFrame:
    """Return ``page_id``, ``url``, article ``text``, its ``n_chars``, and the page's ``n_blocks``.

    The text holds the content blocks in page order, one per line. It is empty if the page is null,
    empty or all boilerplate. Only ``page_id``, ``url`` and ``html`` are read. Each input row yields
    one output row, including duplicates and rows with a null id or URL. Invalid UTF-8 bytes are
    replaced with U+FFFD.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), PAGES_PER_BATCH):
                rows = batch.slice(offset, PAGES_PER_BATCH)
                texts, n_blocks = extract_articles_from_html(
                    rows["html"].to_pylist(), labeller
                )
                rows = rows.drop_columns("html").append_column(
                    "text", pa.array(texts, pa.string())
                )
                yield rows.append_column("n_blocks", pa.array(n_blocks, pa.int64()))

    html_df = pages_df.select(
        col("page_id").cast("bigint"), "url", valid_text("html").alias("html")
    )
    extracted_df = html_df.mapInArrow(
        extract, "page_id bigint, url string, text string, n_blocks bigint"
    )
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_blocks")


def extract_articles_from_html(
    htmls: Sequence[str | None], labeller: lstm.Network
) -> tuple[list[str], list[int]]:
    """Return the article text and total block count for each page."""
    pages = [extract_leaves(parse_page(html)) for html in htmls]
    lengths = [len(page) for page in pages]
    if not any(lengths):
        return [""] * len(pages), lengths
    batches = batched((leaf for page in pages for leaf in page), BLOCKS_PER_BATCH)
    embedded = np.vstack(
        [labeller.embed(build_feature_matrix(batch)) for batch in batches]
    )
    masks = np.split(
        labeller.probabilities(embedded, lengths) > 0.5, np.cumsum(lengths)[:-1]
    )
    articles = (
        (leaf.text for leaf in compress(*page_and_mask))
        for page_and_mask in zip(pages, masks)
    )
    return ["\n".join(lines) for lines in articles], lengths
