"""Exact Jaccard similarity self-join on word shingles, using a partition-based filter.

The filter follows Deng et al., 2015, "An Efficient Partition Based Method for Exact Set
Similarity Joins". For each band of set sizes, shingles are hashed into enough segments that two
similar sets must match on a whole segment. A set is indexed by its subset in each segment, and by
the one-deletion neighbourhoods of some subsets. A *probe* finds the sets that match on one segment
or differ there by one shingle. Each set has more probes than it needs and skips those with the
longest inverted lists, which avoids matching on boilerplate.

Inverted lists are never expanded into pairs, so the cost of a near-duplicate cluster is linear in
its size, provided most of its members are similar to each other:

1. Exact duplicates are reduced to one canonical document before signatures are generated.
2. Each candidate is assigned to a block of the most central set in any of its lists. Blocks have
   bounded size, and each is compared internally and against that centre.
3. Two blocks are compared only if a list contains sets from both that are not yet connected. The
   smaller side is shuffled to the larger, and all comparisons against one block are batched.

Verification is exact and emits only the edges of a spanning forest.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    base64,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ratingspark.cluster import release_scratch_files, materialise, run_concurrently
from ratingspark.llm.components import connected_components
from ratingspark.llm.corpus import join_document_metadata
from ratingspark.llm.shingles import ShingleBitmaps, Similarity, split_words
from ratingspark.operators.skew import lookup_join, repartition_evenly

# Target number of shingles per block. The minimum set weight also bounds the number of sets.
BLOCK_SHINGLES = 150_000
MIN_SET_WEIGHT = 150
TEXTS_PER_BATCH = 2048

_PROFILES_SCHEMA = (
    "doc_id bigint, digest binary, size bigint, n_deep array<int>, n_spare array<int>"
)
_POSTINGS_SCHEMA = (
    "signature bigint, doc_id bigint, segment int, guest boolean, deleted boolean, "
    "repeated boolean, salt int"
)


def cluster_similar_documents(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its cluster's smallest id.

    Two documents are connected if their shingle sets are similar. Null or wordless text has an empty
    set and matches nothing. Only ``doc_id`` and ``text`` are read. Each id must identify a single
    text. Duplicate rows count once, and rows with a null id are dropped.
    """
    with _generate_candidates(documents, similarity, block_shingles) as (
        profiles,
        entries,
        members,
        texts,
    ):
        components = connected_components(
            _verify_candidates(
                texts, _plan_intra_block_comparisons(members), similarity
            )
        )
        comparisons = _plan_cross_block_comparisons(
            entries, members, components, block_shingles
        )
        if not comparisons.isEmpty():
            cross_block_edges = _verify_candidates(texts, comparisons, similarity)
            components = connected_components(components.union(cross_block_edges))
    labelled = lookup_join(
        profiles, components.toDF("original", "component"), "original", "left"
    )
    return labelled.select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "original").alias("component_id"),
    )


def count_similar_documents(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each ``doc_id``, its canonical id (``original``) and its match count (``n_links``).

    Null, empty and duplicate rows are handled as in ``cluster_similar_documents``. Pairs are never
    materialised, and exact duplicates are counted without comparison. Every edge between distinct
    texts must still be found, so unlike clustering this is quadratic in near-duplicate cluster size.
    """

    def compute_degrees(group: pa.Table) -> pa.Table:
        is_query, is_target, n_copies = (
            group[c].to_numpy() for c in ("seeks", "sought", "n_copies")
        )
        degrees = ShingleBitmaps(group["text"].to_pylist(), similarity).degrees(
            is_query, is_target, n_copies
        )
        return pa.table(
            {"original": group["doc_id"].filter(is_query), "n_near": degrees}
        )

    with _generate_candidates(documents, similarity, block_shingles) as (
        profiles,
        entries,
        members,
        texts,
    ):
        copy_counts = profiles.groupBy("original").agg(count("*").alias("n_copies"))
        comparisons = _plan_all_comparisons(entries, members).join(
            copy_counts.toDF("doc_id", "n_copies"), "doc_id"
        )
        group_texts = repartition_evenly(
            join_document_metadata(texts, materialise(comparisons)), "meeting"
        )
        match_counts = group_texts.groupBy("meeting").applyInArrow(
            compute_degrees, "original bigint, n_near bigint"
        )
        n_links = (F.sum("n_copies") - 1).alias("n_links")
        totals = materialise(
            copy_counts.union(match_counts).groupBy("original").agg(n_links)
        )
    return lookup_join(profiles, totals, "original").select(
        "doc_id", "original", "n_links"
    )


@contextmanager
def _generate_candidates(
    documents: DataFrame, similarity: Similarity, block_shingles: int
) -> Iterator[tuple[DataFrame, ...]]:
    """Yield all document profiles, plus candidate lists, blocks and texts that are released on exit."""
    texts = documents.select(col("doc_id").cast("bigint"), col("text").cast("binary"))
    texts = texts.filter(col("doc_id").isNotNull())
    profiles = _build_profiles(texts, similarity)
    duplicate_ids = profiles.filter("doc_id <> original").select("doc_id")
    postings = _find_shared_postings(
        join_document_metadata(texts, duplicate_ids, "left_anti"), similarity
    )
    entries = _build_probed_lists(postings, profiles)
    members = _assign_blocks(entries, block_shingles)
    candidates = materialise(
        join_document_metadata(texts, members.select("doc_id"), "left_semi")
    )
    yield profiles, entries, members, candidates
    release_scratch_files(postings, entries, members, candidates)


def _build_profiles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each document's set ``size``, canonical id (``original``) and probe counts per band."""

    def profile_text(text: bytes | None) -> tuple:
        words = split_words(text)
        size = len(similarity.hashed_set(words))
        bands = similarity.bands(size)
        return (
            blake2b(b" ".join(words), digest_size=16).digest(),
            size,
            [similarity.n_deep(band) for band in bands],
            [similarity.spare_probes(size, band) for band in bands],
        )

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.binary(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())
        for batch in batches:
            profile_columns = zip(
                *(profile_text(text.as_py()) for text in batch["text"])
            )
            columns = [batch["doc_id"], *map(pa.array, profile_columns, types)]
            yield pa.record_batch(
                columns, ["doc_id", "digest", "size", "n_deep", "n_spare"]
            )

    raw_profiles = texts.mapInArrow(profile_batches, _PROFILES_SCHEMA).withColumn(
        "digest", base64("digest")
    )
    raw_profiles = materialise(raw_profiles.distinct())
    groups = raw_profiles.filter("size > 0").groupBy("digest")
    groups = groups.agg(F.min("doc_id").alias("original"), count("*").alias("n_copies"))
    duplicate_groups = materialise(groups.filter("n_copies > 1").drop("n_copies"))
    joined = lookup_join(raw_profiles, duplicate_groups, "digest", "left").drop(
        "digest"
    )
    profiles = materialise(
        joined.withColumn("original", coalesce("original", "doc_id"))
    )
    release_scratch_files(raw_profiles, duplicate_groups)
    return profiles


def _find_shared_postings(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the postings whose signature occurs more than once. Most corpora have few.

    A signature that repeats within a batch is already known to be shared. Its occurrences get
    different salts, so a batch sends at most one row per signature to a task.
    """

    def generate_posting_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), TEXTS_PER_BATCH):
                yield from _generate_postings(
                    batch.slice(offset, TEXTS_PER_BATCH), similarity
                )

    # Sort so that batches and salts are deterministic across task retries.
    postings = texts.sortWithinPartitions("doc_id").mapInArrow(
        generate_posting_batches, _POSTINGS_SCHEMA
    )
    n_occurrences = count("*").over(Window.partitionBy("signature", "salt"))
    shared = postings.withColumn(
        "shared", col("repeated") | (n_occurrences > 1)
    ).filter("shared")
    return materialise(
        shared.select("signature", "doc_id", "segment", "guest", "deleted")
    )


def _generate_postings(
    batch: pa.RecordBatch, similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield the postings for a batch of texts. ``guest`` marks those in the band below a set's own."""
    doc_bands, band_signatures = [], []
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
        shingle_hashes = similarity.hashed_set(split_words(text.as_py()))
        for band_index, band in enumerate(
            similarity.bands(len(shingle_hashes)) if len(shingle_hashes) else []
        ):
            doc_bands.append((doc_id, band_index))
            band_signatures.append(similarity.signatures(shingle_hashes, band))
    if not band_signatures:
        return
    doc_ids, band_indices = np.repeat(
        doc_bands, [len(sigs.hashes) for sigs in band_signatures], axis=0
    ).T
    hashes, segments, is_deletion = map(np.concatenate, zip(*band_signatures))
    # Reserve the lowest bit to distinguish whole-subset lists from one-deletion lists.
    signatures = hashes.view(np.int64) & -2
    order = np.argsort(signatures, kind="stable")
    _, first_indices, counts = np.unique(
        signatures[order], return_index=True, return_counts=True
    )
    is_repeated = np.empty(len(order), bool)
    salts = np.empty(len(order), np.int32)
    is_repeated[order] = np.repeat(counts > 1, counts)
    salts[order] = doc_ids[order] % (2**31 - 1) + 1
    salts[order[first_indices]] = 0
    yield pa.record_batch(
        [
            signatures,
            doc_ids,
            segments,
            band_indices > 0,
            is_deletion,
            is_repeated,
            salts,
        ],
        ["signature", "doc_id", "segment", "guest", "deleted", "repeated", "salt"],
    )


def _build_probed_lists(postings: DataFrame, profiles: DataFrame) -> DataFrame:
    """For each probed inverted ``list``, return the sets it indexes and the sets that ``probe`` it.

    A list's ``centre`` is its member with the most shared segments. Among near-duplicates this is
    the least edited document, which is similar to the largest number of others.
    """
    list_key = (col("signature") + col("deleted").cast("int")).alias("list")
    indexed = postings.filter(~col("guest"))
    list_lengths = indexed.groupBy("signature").agg(
        count_if(~col("deleted")).alias("n_whole"),
        count_if("deleted").alias("n_deleted"),
    )
    list_lengths = materialise(list_lengths)
    enriched = repartition_evenly(
        lookup_join(postings, list_lengths, "signature"), "doc_id"
    ).join(profiles, "doc_id")
    probes = materialise(_allocate_probes(enriched))

    index_entries = indexed.select(list_key, "doc_id")
    probed_keys = materialise(probes.select("list").distinct())
    n_shared = count_if(~col("deleted")).alias("n_shared")
    centrality = indexed.groupBy("doc_id").agg(
        struct(n_shared, "doc_id").alias("standing")
    )
    doc_stats = centrality.join(profiles.select("doc_id", "size"), "doc_id")
    matched = materialise(
        lookup_join(index_entries, probed_keys, "list", "left_semi").join(
            doc_stats, "doc_id"
        )
    )
    centres = materialise(
        matched.groupBy("list").agg(F.max("standing").alias("centre"))
    )
    combined = probes.withColumn("probe", lit(True)).unionByName(
        matched.drop("standing").withColumn("probe", lit(False))
    )
    entries = materialise(lookup_join(combined, centres, "list"))
    release_scratch_files(list_lengths, probes, probed_keys, matched, centres)
    return entries


def _allocate_probes(postings: DataFrame) -> DataFrame:
    """Select the inverted lists that each set must read, skipping its most expensive probes.

    A segment's depth-1 probe reads the list for its subset. The depth-2 probe reads the deletions
    matching that subset and the subsets matching its deletions. Depth 2 requires depth 1, so its cost
    is cumulative. Probes with no matches have zero cost and are omitted from the result.
    """
    band_index = col("guest").cast("int")
    is_whole = ~col("deleted")
    signature = col("signature")

    def build_lookup(depth: int, key: Column, cost: Column) -> Column:
        return struct(lit(depth).alias("depth"), key.alias("list"), cost.alias("cost"))

    is_deep = col("segment") < get("n_deep", band_index)
    lookups = array(
        when(is_whole, build_lookup(1, signature, col("n_whole") - (1 - band_index))),
        when(is_whole & is_deep, build_lookup(2, signature + 1, col("n_deleted"))),
        when(~is_whole, build_lookup(2, signature, col("n_whole"))),
    )
    n_spare = get("n_spare", band_index).alias("n_spare")
    exploded_lookups = inline(array_compact(lookups))
    probes = postings.select(
        "doc_id", "size", "guest", "segment", n_spare, exploded_lookups
    )
    depth_window = Window.partitionBy("doc_id", "guest", "segment").orderBy("depth")
    probe_costs = probes.withColumn("price", F.sum("cost").over(depth_window))
    cost_desc_window = Window.partitionBy("doc_id", "guest").orderBy(
        desc("price"), "segment", desc("depth")
    )
    ranked = probe_costs.withColumn("rank", dense_rank().over(cost_desc_window))
    return ranked.filter("rank > n_spare AND cost > 0").select("list", "doc_id", "size")


def _assign_blocks(entries: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each candidate a ``weight``, its lists' best ``centre`` and a ``block`` of that centre."""
    weight = greatest(F.max("size"), lit(MIN_SET_WEIGHT)).alias("weight")
    centre = F.max("centre")["doc_id"].alias("centre")
    members = materialise(entries.groupBy("doc_id").agg(weight, centre))
    with_partition_counts = lookup_join(
        members, _count_partitions_per_key(members, "centre", block_shingles), "centre"
    )
    block = xxhash64("centre", pmod(xxhash64("doc_id"), "n_parts")).alias("block")
    blocks = materialise(
        with_partition_counts.select("doc_id", "weight", "centre", block)
    )
    release_scratch_files(members)
    return blocks


def _count_partitions_per_key(
    sets: DataFrame, key: str, block_shingles: int
) -> DataFrame:
    """Count the hash partitions needed per key for a weight of about ``block_shingles`` each."""
    return sets.groupBy(key).agg(
        ceil(F.sum("weight") / block_shingles).alias("n_parts")
    )


def _plan_intra_block_comparisons(members: DataFrame) -> DataFrame:
    """Build one comparison group (``meeting``) per block, containing its members and its centre."""
    group_members = members.select(
        col("block").alias("meeting"),
        explode(array("doc_id", "centre")).alias("doc_id"),
    )
    return materialise(
        group_members.distinct().selectExpr("*", "true AS seeks", "true AS sought")
    )


def _plan_cross_block_comparisons(
    entries: DataFrame, members: DataFrame, components: DataFrame, block_shingles: int
) -> DataFrame:
    """Plan the cross-block comparisons that could still merge two components.

    If two sets in a list are not connected, at least one is outside the component of the list's
    centre (``astray``). A ``party`` is the sub-block of sets with the same ``probe`` and ``astray``
    flags in some list. ``astray`` sub-blocks are compared with each one in the list that may match.
    """
    assignments = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    assignments = assignments.withColumn(
        "component", coalesce("component", "doc_id")
    ).drop("centre")
    labelled_entries = materialise(entries.join(assignments, "doc_id"))
    centre_component = when(col("doc_id") == col("centre.doc_id"), col("component"))
    list_stats = labelled_entries.groupBy("list").agg(
        F.max(centre_component).alias("main"),
        (F.min("component") < F.max("component")).alias("divided"),
    )
    unresolved = lookup_join(
        labelled_entries,
        materialise(list_stats.filter("divided").drop("divided")),
        "list",
    )
    unresolved = unresolved.withColumn("astray", col("component") != col("main"))
    unresolved = unresolved.withColumn("party", xxhash64("block", "probe", "astray"))
    sub_block_stats = unresolved.groupBy(
        "list", "party", "block", "probe", "astray"
    ).agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        when(F.min("component") == F.max("component"), F.min("component")).alias(
            "component"
        ),
    )
    sub_block_stats, sub_blocks = run_concurrently(
        labelled_entries.sparkSession,
        partial(materialise, sub_block_stats),
        partial(materialise, unresolved.select("party", "doc_id", "weight").distinct()),
    )

    disconnected = sub_block_stats.filter("astray").select(
        "list", struct("*").alias("stray")
    )
    candidate_pairs = lookup_join(sub_block_stats, disconnected, "list")
    # A set only probes for matches that are no larger than itself.
    pairs = candidate_pairs.filter(
        "block <> stray.block AND probe <> stray.probe"
        " AND coalesce(component <> stray.component, true)"
        " AND if(probe, largest >= stray.smallest, stray.largest >= smallest)"
    )
    pairs = pairs.selectExpr("stray.party AS one", "party AS other")
    comparisons = materialise(
        _batch_comparisons(materialise(pairs.distinct()), sub_blocks, block_shingles)
    )
    release_scratch_files(labelled_entries, sub_block_stats, sub_blocks)
    return comparisons


def _batch_comparisons(
    pairs: DataFrame, sub_blocks: DataFrame, block_shingles: int
) -> DataFrame:
    """Build groups that compare all sets in sub-block ``one`` with all in ``other``, for each pair.

    The sub-block with the larger weight is the target (``host``). Its query sets are pooled across
    pairs, so it is replicated once per ``block_shingles`` of queries instead of per small sub-block.
    """
    weights = sub_blocks.groupBy("party").agg(
        struct(F.sum("weight"), "party").alias("heft")
    )
    weighted_pairs = lookup_join(pairs, weights.toDF("one", "a"), "one")
    weighted_pairs = lookup_join(
        weighted_pairs, weights.toDF("other", "b"), "other", skewed_like=pairs
    )
    directed_pairs = weighted_pairs.selectExpr(
        "greatest(a, b).party AS host", "least(a, b).party AS party"
    )
    queries = materialise(
        lookup_join(directed_pairs.distinct(), sub_blocks, "party")
        .drop("party")
        .distinct()
    )
    partition_counts = _count_partitions_per_key(queries, "host", block_shingles)
    partitioned_queries = lookup_join(queries, partition_counts, "host").select(
        "host", "doc_id", pmod(xxhash64("doc_id"), "n_parts").alias("part"), lit(True)
    )
    partition_ids = explode(sequence(lit(0), col("n_parts") - 1))
    targets = sub_blocks.withColumnRenamed("party", "host").join(
        partition_counts, "host"
    )
    combined = partitioned_queries.union(
        targets.select("host", "doc_id", partition_ids, lit(False))
    )
    return combined.toDF("host", "doc_id", "part", "seeks").selectExpr(
        "xxhash64(host, part) AS meeting", "doc_id", "seeks", "NOT seeks AS sought"
    )


def _plan_all_comparisons(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Plan comparisons of each block against every block it shares a list with, including itself."""
    list_blocks = materialise(
        entries.join(members, "doc_id").select("list", "block", "probe").distinct()
    )
    candidate_pairs = lookup_join(
        list_blocks, list_blocks.toDF("list", "other", "other_probe"), "list"
    )
    pairs = (
        candidate_pairs.filter("probe <> other_probe")
        .select("block", "other")
        .distinct()
    )
    exploded_blocks = explode(array_distinct(array("block", "other"))).alias(
        "attending"
    )
    blocks = members.withColumnRenamed("block", "attending")
    group_members = pairs.select("*", exploded_blocks).join(blocks, "attending")
    return group_members.selectExpr(
        "xxhash64(block, other) AS meeting",
        "doc_id",
        "attending = block AS seeks",
        "attending = other AS sought",
    )


def _verify_candidates(
    texts: DataFrame, comparisons: DataFrame, similarity: Similarity
) -> DataFrame:
    """Verify each comparison group, returning edges from each set to its component's smallest id."""

    def find_spanning_edges(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        ids, is_query, is_target = (
            group[name].to_numpy() for name in ("doc_id", "seeks", "sought")
        )
        labels = ShingleBitmaps(group["text"].to_pylist(), similarity).labels(
            is_query, is_target
        )
        _, first_indices, component_indices = np.unique(
            labels, return_index=True, return_inverse=True
        )
        root_ids = ids[first_indices[component_indices]]
        return pa.table({"node": ids[ids != root_ids], "to": root_ids[ids != root_ids]})

    group_texts = repartition_evenly(
        join_document_metadata(texts, comparisons), "meeting"
    )
    return group_texts.groupBy("meeting").applyInArrow(
        find_spanning_edges, "node bigint, to bigint"
    )
