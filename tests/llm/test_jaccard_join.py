"""Test that the partition-based Jaccard join exactly matches brute-force all-pairs clustering."""

import random
import re
from collections import Counter
from itertools import chain, combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from ratingspark.llm import corpus, jobs
from ratingspark.llm.components import connected_components
from ratingspark.llm.jaccard_join import (
    _batch_comparisons,
    count_similar_documents,
    cluster_similar_documents,
)
from ratingspark.llm.shingles import Similarity
from ratingspark.operators import skew
from tests.llm.conftest import prose
from tests.support.compare import assert_rows


def compute_sets_and_similar_pairs(rows, shingle_size, threshold_pct):
    shingle_sets = {}
    for doc_id, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {" ".join(words[i : i + shingle_size]) for i in starts}
    shingle_sets.pop(None, None)
    return shingle_sets, [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets.items(), 2)
        if left
        and 100 * (n := len(left & right))
        >= threshold_pct * (len(left) + len(right) - n)
    ]


def cluster_by_brute_force(rows, shingle_size, threshold_pct):
    shingle_sets, similar_pairs = compute_sets_and_similar_pairs(
        rows, shingle_size, threshold_pct
    )
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in similar_pairs:
        merged = clusters[a] | clusters[b]
        clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(ids))
        for doc_id, ids in clusters.items()
    ]


def generate_near_duplicates(seed):
    """Generate lightly edited copies, chains of successive edits and texts with a shared prefix."""
    rng, texts = random.Random(seed), []
    for base_idx, length in enumerate((3, 8, 14, 30, 42, 63, 95, 200)):
        original = words = prose(base_idx + 10, length).split()
        for copy_idx in range(36):
            words = list(words if copy_idx % 3 else original)
            for _ in range(rng.randrange(2 + length // 50)):
                pos = rng.choice([rng.randrange(len(words) + 1), len(words)])
                new_words = prose(rng.random(), rng.randint(1, 3)).split()
                words[pos : pos + rng.randrange(3)] = new_words
            texts.append(" ".join(words))
    texts += [
        f"{prose(5, 60)} {prose(1000 + i, rng.randint(1, 25))}" for i in range(80)
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_edge_cases_and_near_duplicates(make_documents, odd_rows):
    variants = ["ONE\n", "", "É", "é", "a b c", "a b", "A  b\tc", "again " * 9]
    rows = [
        *odd_rows,
        *enumerate([*variants, *generate_near_duplicates(1)], start=100),
        (-7, "one"),
    ]
    ids, texts = zip(*rows)
    result = cluster_similar_documents(
        make_documents(texts, ids), Similarity(4, 85), block_shingles=1500
    )
    assert_rows(result, cluster_by_brute_force(rows, 4, 85))


def test_same_clusters_with_small_blocks_and_no_broadcast(
    make_documents, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(corpus, "MAX_BROADCAST_DECISIONS", -1)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    texts = generate_near_duplicates(2)
    result = cluster_similar_documents(make_documents(texts), block_shingles=400)
    assert_rows(result, cluster_by_brute_force(enumerate(texts), 5, 80))


def test_similar_document_counts_include_exact_duplicates(make_documents):
    texts = generate_near_duplicates(3)
    texts += [None, "", "", *texts[:40], *texts[:10]]
    degrees = Counter(
        chain.from_iterable(compute_sets_and_similar_pairs(enumerate(texts), 5, 80)[1])
    )
    result = count_similar_documents(make_documents(texts), block_shingles=1500).select(
        "doc_id", "n_links"
    )
    assert_rows(result, [(doc_id, degrees[doc_id]) for doc_id in range(len(texts))])


def test_large_block_is_not_replicated_per_small_block(spark):
    rows = [(0, doc_id, 1) for doc_id in range(100)] + [
        (i, 1000 + i, 1) for i in range(1, 201)
    ]
    blocks = spark.createDataFrame(rows, ["party", "doc_id", "weight"])
    block_pairs = [pair for i in range(1, 201) for pair in ((0, i), (i, 0))]
    batches = _batch_comparisons(
        spark.createDataFrame(block_pairs, ["one", "other"]), blocks, 100
    )
    assert_rows(batches.groupBy("seeks").count(), [(True, 200), (False, 2 * 100)])
    assert batches.select("meeting").distinct().count() == 2


def test_sample_clusters_match_brute_force(spark, sample_folder):
    rows = (
        corpus.read_corpus(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows(
        jobs.near_duplicate_groups(spark, sample_folder),
        cluster_by_brute_force(rows, 4, 85),
    )


def test_empty_table(make_documents):
    assert cluster_similar_documents(make_documents([])).count() == 0


@given(
    st.integers(1, 400), st.integers(30, 100), st.integers(0, 2**32), st.floats(0, 1)
)
def test_matching_probes_exceed_skip_budget(n_shared, threshold_pct, seed, split):
    similarity = Similarity(5, threshold_pct)
    n_differing = n_shared * (100 - threshold_pct) // threshold_pct
    hashes = np.random.default_rng(seed).integers(
        2**64, size=n_shared + n_differing, dtype="u8"
    )
    n_smaller_only = int(split * n_differing / 2)
    larger = hashes[n_smaller_only:]
    smaller = hashes[: n_smaller_only + n_shared]
    band = similarity.bands(len(smaller))[0]
    assert band in similarity.bands(len(larger))

    probes = similarity.signatures(larger, band)
    indexed = similarity.signatures(smaller, band)
    exact_matches = np.isin(probes.hashes, indexed.hashes[~indexed.deleted])
    deletion_matches = np.where(
        probes.deleted,
        exact_matches,
        np.isin(probes.hashes, indexed.hashes[indexed.deleted]),
    )
    # For segments with two probes, skipping the first also skips the second.
    skip_cost = (1 + (probes.segments < similarity.n_deep(band)))[
        exact_matches & ~probes.deleted
    ].sum()
    assert skip_cost + deletion_matches.sum() > similarity.spare_probes(
        len(larger), band
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (5, 5),
        (7, None),
    ]
    result = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    expected_star = [(node, 500) for node in [*range(501, 900), 999]]
    assert_rows(result, [(node, 0) for node in range(1, 100)] + expected_star)
