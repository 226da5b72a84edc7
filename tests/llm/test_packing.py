"""Test that packing matches naive best-fit decreasing and that packed texts round-trip."""

from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratingspark.llm import jobs, packing
from ratingspark.llm.best_fit import best_fit_decreasing
from ratingspark.llm.corpus import read_corpus, tokenizer_file
from tests.support.compare import assert_rows


@pytest.fixture(scope="module")
def vocabulary():
    return packing.Vocabulary.read(tokenizer_file(jobs.BYTE_VOCABULARY))


def unpack(sequences, eos_id):
    """Return each document's token IDs and occurrence count, checking positions and padding."""
    input_ids, position_ids = (
        packing.sequences_to_matrix(sequences, c) for c in ("input_ids", "position_ids")
    )
    segments = defaultdict(dict)
    doc_counts = Counter()
    for i, row in enumerate(sequences.to_pylist()):
        spans = zip(
            row["doc_ids"], row["doc_offsets"], pairwise(row["cu_seqlens"]), strict=True
        )
        for doc_id, offset, (start, end) in spans:
            assert list(position_ids[i, start:end]) == list(range(end - start))
            assert offset % input_ids.shape[1] == 0
            segments[doc_id][offset] = input_ids[i, start:end].tolist()
            doc_counts[doc_id] += offset == 0
        assert (input_ids[i, end:] == eos_id).all() and not position_ids[i, end:].any()
    token_ids = {
        key: [i for pos in sorted(chunks) for i in chunks[pos]]
        for key, chunks in segments.items()
    }
    return token_ids, doc_counts


@given(st.integers(1, 40), st.lists(st.integers(0, 999), max_size=60))
def test_segment_tree_best_fit_matches_linear_search(bin_size, raw_sizes):
    sizes = [raw_size % bin_size + 1 for raw_size in raw_sizes]
    loads = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in loads if load + size <= bin_size]:
            loads[loads.index(max(candidate_loads))] += size
        else:
            loads.append(size)
    bins = best_fit_decreasing(sizes, bin_size)
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))


@pytest.mark.parametrize("length", [64, 70_000])
def test_edge_case_rows_round_trip(odd_documents, odd_rows, vocabulary, length):
    sequences = packing.pack_documents(
        odd_documents, vocabulary, length, pool_bytes=200_000
    )
    token_ids, doc_counts = unpack(sequences.toArrow(), vocabulary.end_id)
    encoding = vocabulary.encoding()
    assert doc_counts == Counter(doc_id for doc_id, _ in odd_rows)
    for doc_id, text in odd_rows:
        assert token_ids[doc_id][-1] == 50256 and encoding.decode(
            token_ids[doc_id][:-1]
        ) == (text or "")
    assert token_ids[9][:-1] == encoding.encode_ordinary(dict(odd_rows)[9])


def test_packed_sample_keeps_all_tokens_with_low_padding(
    spark, sample_folder, out_dir, vocabulary
):
    written = jobs.packed_sequences(spark, sample_folder, out_dir)
    documents = read_corpus(spark, sample_folder, "documents")
    encoding = vocabulary.encoding()
    token_ids, _ = unpack(pq.read_table(out_dir), vocabulary.end_id)
    rows = documents.collect()
    assert token_ids == {
        row.doc_id: [*encoding.encode_ordinary(row.text), 50256] for row in rows
    }
    assert sum(map(len, token_ids.values())) > 0.99 * 2048 * written.count()

    digest_exprs = "pool", "sequence_no", "md5(input_ids)"
    repacked = packing.pack_documents(documents.repartition(5), vocabulary)
    assert_rows(
        repacked.selectExpr(*digest_exprs),
        map(tuple, written.selectExpr(*digest_exprs).collect()),
    )


def test_invalid_utf8_bytes_are_replaced(broken_documents, vocabulary):
    sequences = packing.pack_documents(broken_documents, vocabulary).toArrow()
    token_ids, _ = unpack(sequences, vocabulary.end_id)
    assert vocabulary.encoding().decode(token_ids[0][:-1]) == "left \ufffd right"


def test_empty_table(make_documents, vocabulary, out_dir):
    sequences = packing.pack_documents(make_documents([]), vocabulary)
    assert packing.write_sequences(sequences, out_dir).count() == 0
