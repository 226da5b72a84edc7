"""Test that hash groups are bounded in size and preserve every row. All texts are synthetic."""

from collections import Counter

import pytest

from ratingspark.llm.corpus import ROW_BYTES, assign_hash_groups
from tests.llm.conftest import prose


@pytest.mark.parametrize("repeated", [(5, prose(5, 20)), (None, None)])
def test_heavily_duplicated_row_does_not_skew_groups(make_documents, repeated):
    rows = [*((i, prose(i, 20)) for i in range(2000)), *[repeated] * 1000]
    ids, texts = zip(*rows)
    documents = make_documents(texts, ids)
    group_bytes = 20_000
    grouped = assign_hash_groups(
        documents, "block", group_bytes, multiple_of=4
    ).collect()
    assert Counter(row[1:] for row in grouped) == Counter(
        (i, text or "") for i, text in rows
    )

    group_sizes = Counter()
    for row in grouped:
        group_sizes[row.block] += len(row.text) + ROW_BYTES
    assert len(group_sizes) % 4 == 0 and max(group_sizes.values()) < 1.5 * group_bytes

    regrouped = assign_hash_groups(
        documents.repartition(7), "block", group_bytes, multiple_of=4
    )
    assert Counter(regrouped.collect()) == Counter(grouped)


def test_empty_table(make_documents):
    assert assign_hash_groups(make_documents([]), "block", 1000).count() == 0
