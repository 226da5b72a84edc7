"""Approximate maximum inner product search using shifted space-filling curves.

An extra coordinate maps all vectors onto a sphere, where maximising the inner product is equivalent
to minimising distance. Each of several Hilbert curves gives vectors and queries a sort key, which
Spark range-partitions and sorts by. A query's candidates are the vectors within a window around its
position on any curve (Liao et al., 2001, "High Dimensional Similarity Search with Space Filling
Curves"). Candidates are scored on the original vectors, merged and reranked.

The window size is calibrated on a bounded sample of queries: their exact neighbours are computed by
brute force, and the window is sized to reach the target recall. Vectors with low intrinsic
dimensionality get narrow windows. Unstructured vectors need wide ones and cost more to search.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_repeat,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    greatest,
    hypot,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from ratingspark.cluster import materialise, run_concurrently
from ratingspark.functions.arrow import to_matrix
from ratingspark.llm.hilbert import Curve
from ratingspark.llm.ordering import running_total
from ratingspark.operators.ranking import get_top_n_per_group
from ratingspark.operators.skew import lookup_join, repartition_evenly

logger = logging.getLogger(__name__)

# A task holds about this many floats for a curve segment ("stretch"), and as many for its queries.
NUMBERS_PER_STRETCH = 2**20
SCORES_PER_BATCH = 2**20

_CANDIDATES_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_CANDIDATES_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, the ``window`` used, and the recall measured on the sample."""

    neighbours: DataFrame
    window: int
    sample_recall: float


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    n_curves: int = 8,
    target_recall: float = 0.95,
    sample_queries: int = 256,
    seed: int = 0,
) -> SearchResult:
    """Find each query's approximate top ``k``, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the inner product in double precision, with ties broken by the smaller id. A query
    never matches the vector with its own id, and gets fewer than ``k`` neighbours only if the corpus
    has no more.

    Only ``vec_id`` and ``embedding`` are read. Rows with a null id are dropped, as are vectors that
    are null, all zero, or contain a null or non-finite value. Rows are deduplicated by id, keeping
    the smallest vector. Shorter vectors are zero-padded. Empty input returns no neighbours.

    Args:
        corpus: The vectors to search. All of them are indexed.
        queries: The query vectors.
        k: The number of neighbours per query.
        n_curves: The number of Hilbert curves. Each costs one shuffled copy of the vectors.
        target_recall: The fraction of the sample's exact neighbours that the windows must contain.
        sample_queries: The maximum number of queries evaluated by brute force.
        seed: The random seed for the curves and the sample.
    """
    spark = corpus.sparkSession
    tagged = [
        _clean_vectors(df).withColumn("indexed", lit(indexed))
        for df, indexed in ((corpus, True), (queries, False))
    ]
    points = materialise(tagged[0].union(tagged[1]))
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    dimension, radius = points.agg(
        F.max(size("embedding")), F.max(when(col("indexed"), norm))
    ).first()
    dimension, radius = dimension or 1, radius or 1.0
    zeros = array_repeat(lit(0).cast("float"), dimension - size("embedding"))
    points = points.withColumn("embedding", concat("embedding", zeros))

    curves = [Curve.draw(dimension + 1, seed, curve_id) for curve_id in range(n_curves)]
    positions, ground_truth = run_concurrently(
        spark,
        lambda: materialise(_compute_curve_positions(points, curves, radius)),
        lambda: materialise(
            _find_exact_neighbours(points, dimension, k, sample_queries, seed)
        ),
    )
    window, recall = _calibrate_window(ground_truth, positions, k, target_recall)
    logger.info(
        "Windows of %d vectors each way hold %.3f of the true neighbours",
        window,
        recall,
    )
    positioned_points = materialise(points.join(positions, ["vec_id", "indexed"]))
    candidates = _search_windows(
        positioned_points, window, k, max(1, NUMBERS_PER_STRETCH // dimension)
    )
    return SearchResult(_rank_top_k(candidates.distinct(), k), window, recall)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    valid_vectors = vectors.select(col("vec_id").cast("bigint"), "embedding").filter(
        is_valid
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_embedding_matrix(
    rows: pa.Table | pa.RecordBatch, dimension: int = -1
) -> np.ndarray:
    return to_matrix(rows["embedding"], dimension).astype(np.float64)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    ranked = get_top_n_per_group(candidates, "query_id", [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _compute_curve_positions(
    points: DataFrame, curves: list[Curve], radius: float
) -> DataFrame:
    """For each vector and query, count the indexed vectors that precede it on each curve."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_embedding_matrix(batch)
            norms = np.hypot.reduce(vectors, axis=1, initial=0)
            scale = np.where(
                batch["indexed"].to_numpy(zero_copy_only=False), radius, norms
            )
            extra_coordinate = np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))
            unit_vectors = np.column_stack([vectors / scale[:, None], extra_coordinate])
            for curve_id, curve in enumerate(curves):
                rows = batch.drop_columns("embedding")
                rows = rows.append_column(
                    "curve", pa.array(np.full(len(batch), curve_id, np.int32))
                )
                yield rows.append_column("key", pa.array(curve.keys(unit_vectors)))

    keys = points.mapInArrow(
        compute_keys, "vec_id bigint, indexed boolean, curve int, key bigint"
    )
    order_cols = ["curve", "key", "indexed", "vec_id"]
    positions = running_total(keys, order_cols, col("indexed").cast("int"), "place")
    by_curve = sort_array(collect_list(struct("curve", "place")))
    return positions.groupBy("vec_id", "indexed").agg(by_curve["place"].alias("places"))


def _find_exact_neighbours(
    points: DataFrame, dimension: int, k: int, n: int, seed: int
) -> DataFrame:
    """Find the exact neighbours of at most ``n`` sampled queries by brute force."""
    queries = points.filter(~col("indexed"))
    sampled_ids = (
        queries.select("vec_id").orderBy(xxhash64("vec_id", lit(seed))).limit(n)
    )
    sample = queries.join(broadcast(sampled_ids), "vec_id").collect()
    query_ids = np.array([row.vec_id for row in sample], np.int64)
    query_matrix = np.array([row.embedding for row in sample]).reshape(-1, dimension)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full_windows = np.tile([0, len(batch)], (len(query_ids), 1))
            yield from _top_k_in_windows(
                query_ids,
                query_matrix,
                full_windows,
                batch["vec_id"].to_numpy(),
                _to_embedding_matrix(batch),
                k,
            )

    return _rank_top_k(
        points.filter("indexed").mapInArrow(score_batches, _CANDIDATES_SCHEMA), k
    )


def _calibrate_window(
    ground_truth: DataFrame, places: DataFrame, k: int, target_recall: float
) -> tuple[int, float]:
    """Return the smallest window that meets ``target_recall`` on ``ground_truth``, and its recall.

    The window size is the number of vectors on each side of the query's position. It is always
    large enough for a query at the end of a curve to get ``k`` candidates.
    """
    pairs = broadcast(ground_truth.select("query_id", "vec_id"))
    query_positions = places.filter(~col("indexed")).select("vec_id", "places")
    query_pairs = query_positions.toDF("query_id", "origins").join(pairs, "query_id")
    pair_positions = places.filter("indexed").join(broadcast(query_pairs), "vec_id")
    distances = zip_with(
        "places",
        "origins",
        lambda pos, origin: greatest(pos - origin + 1, origin - pos),
    )
    min_windows = np.array(
        [row[0] for row in pair_positions.select(array_min(distances)).collect()] or [0]
    )
    window = max(k + 1, int(np.quantile(min_windows, target_recall, method="higher")))
    return window, float(np.mean(min_windows <= window))


def _search_windows(
    points: DataFrame, window: int, k: int, segment_size: int
) -> DataFrame:
    """Split curves into segments and return each query's top ``k`` per segment its window overlaps.

    A segment with many queries is salted and replicated to bound the number of queries per task.
    """
    curve_points = points.select(
        "vec_id", "indexed", "embedding", posexplode("places").alias("curve", "place")
    )
    first_segment = expr(
        f"if(indexed, place, greatest(place - {window}, 0)) DIV {segment_size}"
    )
    last_segment = expr(f"if(indexed, place, place + {window - 1}) DIV {segment_size}")
    segmented = curve_points.withColumn(
        "stretch", explode(sequence(first_segment, last_segment))
    )
    segmented = segmented.withColumn(
        "stretch", shiftleft("stretch", 16) + col("curve")
    ).drop("curve")
    queries = segmented.filter(~col("indexed"))
    corpus = segmented.filter("indexed")
    n_copies = ceil(count("*") / segment_size).alias("n_copies")
    copy_counts = materialise(queries.groupBy("stretch").agg(n_copies))
    queries = lookup_join(queries, copy_counts, "stretch").withColumn(
        "copy", pmod(xxhash64("vec_id"), "n_copies")
    )
    corpus = corpus.join(copy_counts, "stretch").withColumn(
        "copy", explode(sequence(lit(0), col("n_copies") - 1))
    )

    def search_segment(group: pa.Table) -> pa.Table:
        group = group.sort_by([("indexed", "ascending"), ("place", "ascending")])
        n_queries = len(group) - np.count_nonzero(group["indexed"])
        query_rows = group[:n_queries]
        corpus_rows = group[n_queries:]
        if not len(query_rows) or not len(corpus_rows):
            return _CANDIDATES_ARROW_SCHEMA.empty_table()
        position_bounds = query_rows["place"].to_numpy()[:, None] + [-window, window]
        windows = np.searchsorted(corpus_rows["place"].to_numpy(), position_bounds)
        query_ids = query_rows["vec_id"].to_numpy()
        vec_ids = corpus_rows["vec_id"].to_numpy()
        candidates = _top_k_in_windows(
            query_ids,
            _to_embedding_matrix(query_rows),
            windows,
            vec_ids,
            _to_embedding_matrix(corpus_rows),
            k,
        )
        return pa.Table.from_batches(candidates, _CANDIDATES_ARROW_SCHEMA)

    partitioned = repartition_evenly(
        queries.unionByName(corpus).drop("n_copies"), "stretch", "copy"
    )
    return partitioned.groupBy("stretch", "copy").applyInArrow(
        search_segment, _CANDIDATES_SCHEMA
    )


def _top_k_in_windows(
    query_ids: np.ndarray,
    queries: np.ndarray,
    windows: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` among the rows of ``vectors`` in its ``[start, end)`` window.

    A matrix product shortlists candidates. They are rescored term by term, because the product's
    rounding depends on the matrix shapes, and identical vectors must score the same in every batch.
    """
    tolerance = 1e-15 * vectors.shape[1] * np.abs(vectors).max()
    batch_size = max(1, SCORES_PER_BATCH // len(vectors))
    for start in range(0, len(queries), batch_size):
        ids, query_batch, bounds = (
            array[start : start + batch_size] for array in (query_ids, queries, windows)
        )
        span = np.arange(bounds.min(), bounds.max())
        if not len(span):
            continue
        mask = (
            (span >= bounds[:, :1])
            & (span < bounds[:, 1:])
            & (vec_ids[span] != ids[:, None])
        )
        approx_scores = np.where(
            mask, query_batch @ vectors[span[0] : span[-1] + 1].T, -np.inf
        )
        kth = max(len(span) - k, 0)
        threshold = np.partition(approx_scores, kth, axis=1)[
            :, kth
        ] - tolerance * np.abs(query_batch).sum(axis=1)
        rows, columns = np.nonzero(mask & (approx_scores >= threshold[:, None]))
        columns = span[columns]
        scores = np.zeros(len(rows))
        for axis in range(vectors.shape[1]):
            scores += query_batch[rows, axis] * vectors[columns, axis]
        order = np.lexsort((vec_ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        yield pa.record_batch(
            [ids[rows[top_k]], vec_ids[columns[top_k]], scores[top_k]],
            _CANDIDATES_ARROW_SCHEMA,
        )
