"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Each curve orders all vectors and is split into equal-sized key ranges. A query searches its own
range and the two adjacent ones on every curve; the candidates are merged and ranked by exact score.

The required range width depends on the data. Narrow ranges suffice for clustered vectors, while no
ordering helps much for unstructured ones. The width is therefore calibrated: a bounded sample of
queries is answered by brute force, and the narrowest width that reaches the target recall is used.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    xxhash64,
)

from hazecast.llm.arrays import expand_counts, runs, to_list_array
from hazecast.llm.curves import HilbertCurves
from hazecast.llm.shipping import broadcast_object
from hazecast.session import repartition_across_cores

MATCHES = "query_id long, vec_id long, score double"

# The index is fitted on one sampled key per VECTORS_PER_MARK vectors, clamped to these bounds, and
# on at most SAMPLED_QUERIES queries. This caps the index at 2 MiB per curve.
VECTORS_PER_MARK = 1024
FEWEST_MARKS, MOST_MARKS = 1 << 14, 1 << 18
SAMPLED_QUERIES = 256

# Safety factor: a range expected to hold this many times the vectors a query needs is wide enough.
_AMPLE = 32

_SCORES_AT_ONCE = 1 << 21
_VECTORS_AT_ONCE = 4096


def filter_valid_vectors(
    rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return ``id, vector`` for rows with a non-null id and a finite, non-zero vector."""
    vector_col = col(vector)
    is_valid = forall(vector_col, lambda x: F.abs(x) < math.inf) & exists(
        vector_col, lambda x: x != 0
    )
    valid_df = rows.filter(is_valid).select(col(vec_id).cast("long"), vector_col)
    return valid_df.toDF("id", "vector").dropna()


def _unpack_vectors(
    rows: pa.Table | pa.RecordBatch, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and float64 vectors, zero-padded or truncated to ``dimensions``."""
    list_array = pa.chunked_array(pa.table(rows)["vector"]).combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    vectors = np.zeros((len(list_array), lengths.max(initial=dimensions)))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return rows["id"].to_numpy(), vectors[:, :dimensions]


def _find_top_k(
    queries: pa.Table, candidates: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return the top ``k`` candidates for each query.

    Candidates are shortlisted with a matrix product, then rescored component by component so that
    a pair gets a bit-identical score regardless of the batch it appears in.
    """
    (query_ids, query_vectors), (ids, vectors) = (
        _unpack_vectors(t, dimensions) for t in (queries, candidates)
    )
    transposed = np.ascontiguousarray(vectors.T)
    tolerance = 1e-12 * np.abs(query_vectors) @ np.abs(vectors).max(axis=0, initial=0)
    limit = min(len(ids), k + len(ids) - len(np.unique(ids)))
    results = [(ids[:0], ids[:0], np.empty(0))]
    batch_size = 1 + _SCORES_AT_ONCE // max(len(ids), 1)
    for start in range(0, len(query_vectors) if limit else 0, batch_size):
        batch = slice(start, start + batch_size)
        not_self = query_ids[batch, None] != ids
        approx_scores = np.where(not_self, query_vectors[batch] @ transposed, -np.inf)
        threshold = (
            np.partition(approx_scores, -limit, axis=1)[:, -limit] - tolerance[batch]
        )
        query_idx, candidate_idx = np.nonzero(
            not_self & ~(approx_scores < threshold[:, None])
        )
        scores = sum(
            a[query_idx] * b[candidate_idx]
            for a, b in zip(query_vectors[batch].T, transposed)
        )
        order = np.lexsort((ids[candidate_idx], -scores, query_idx))
        top = order[expand_counts(runs(query_idx)[1])[1] < limit]
        results.append(
            (query_ids[batch][query_idx[top]], ids[candidate_idx[top]], scores[top])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    deduped_df = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return deduped_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _sample_vectors(
    vectors: DataFrame, size: int, count: int, seed: int, column: Column | str
) -> pa.Table:
    """Sample ``id`` and ``column`` from up to ``count`` of ``size`` vectors, prefiltering map-side."""
    sample_key = pmod(xxhash64(lit(seed), "id", "vector"), lit(max(size, 1)))
    sampled_df = vectors.filter(sample_key < 2 * count).select(
        sample_key.alias("lot"), "id", column
    )
    return sampled_df.orderBy("lot", "id").limit(count).drop("lot").toArrow()


def max_boundary_count(size: int) -> int:
    """Return the maximum number of range boundaries to sample from ``size`` vectors."""
    return min(max(size // VECTORS_PER_MARK, FEWEST_MARKS), MOST_MARKS)


def min_range_width(size: int, k: int) -> int:
    """Return the minimum range width that gives each query ``k`` candidates among ``size`` vectors.

    Width is counted in boundaries. Each boundary is a row of the table, so more than ``k`` always
    suffice. In a large table, the many vectors between two boundaries also suffice, unless the
    sample is unlucky on every curve at once.
    """
    return min(
        k + 2, math.ceil((k + 2) * _AMPLE * max_boundary_count(size) / max(size, 1))
    )


def find_exact_neighbours(
    queries: pa.Table, vectors: DataFrame, dimensions: int, k: int
) -> DataFrame:
    """Broadcast a small set of queries and search all valid ``vectors`` by brute force."""
    broadcast_queries = broadcast_object(vectors.sparkSession, queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k(
                broadcast_queries.value, batch, dimensions, k
            ).to_batches()

    return _rank_matches(vectors.mapInArrow(search_partition, MATCHES), k)


@dataclass(frozen=True)
class CurveIndex:
    """Hilbert curves and their key ranges for a table of ``size`` vectors.

    ``marks`` holds each curve's boundaries, the sorted keys of a sample, and a range spans
    ``width`` of them. ``recall`` is the recall measured at that width on the sampled queries.
    """

    curves: HilbertCurves
    marks: np.ndarray
    size: int
    width: int = 1
    recall: float = 1.0

    @classmethod
    def fit(
        cls,
        queries: DataFrame,
        vectors: DataFrame,
        k: int,
        recall: float,
        curves: int,
        seed: int,
    ) -> Self:
        size, dimensions = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        index = cls(
            HilbertCurves.draw(curves, dimensions or 1, seed),
            np.empty((curves, 0)),
            size,
        )
        keys = index._per_curve(vectors.sparkSession, cls._keys).alias("keys")
        sampled_keys = pc.list_flatten(
            _sample_vectors(vectors, size, max_boundary_count(size), seed, keys)["keys"]
        )
        index = replace(
            index, marks=np.sort(sampled_keys.to_numpy().reshape(-1, curves).T.copy())
        )

        query_sample = _sample_vectors(
            queries, queries.count(), SAMPLED_QUERIES, seed, "vector"
        )
        ground_truth_df = find_exact_neighbours(
            query_sample, vectors, index.dimensions, k
        )
        pairs_df = broadcast(ground_truth_df.selectExpr("query_id", "vec_id AS id"))
        neighbours = vectors.join(pairs_df, "id").toArrow()
        query_ranges = index.ranges(
            query_sample.take(pc.index_in(neighbours["query_id"], query_sample["id"]))
        )
        neighbour_ranges = index.ranges(neighbours)

        width = min_range_width(size, k)
        while True:
            hits = (np.abs(query_ranges // width - neighbour_ranges // width) <= 1).any(
                axis=0
            )
            measured_recall = float(hits.mean()) if len(hits) else 1.0
            if measured_recall >= min(recall, 1):
                return replace(index, width=width, recall=measured_recall)
            width = math.ceil(1.1 * width)

    @property
    def dimensions(self) -> int:
        return self.curves.projections.shape[1]

    def ranges(self, rows: pa.Table) -> np.ndarray:
        """Return the range index of each input row, as an array with one row per curve."""
        pairs = zip(self.marks, self._keys(rows))
        return (
            np.array([np.searchsorted(boundaries, keys) for boundaries, keys in pairs])
            // self.width
        )

    def search(
        self, queries: DataFrame, vectors: DataFrame, k: int, tile_rows: int
    ) -> DataFrame:
        """Cogroup queries and vectors by range and search tiles of up to about ``tile_rows`` each."""
        probe_ranges = explode(array(col("range") - 1, "range", col("range") + 1))
        probes_df = self._placed(queries).withColumn("range", probe_ranges)
        max_queries_per_range = (
            probes_df.groupBy("curve", "range").count().agg(F.max("count")).first()[0]
            or 1
        )
        query_splits = math.ceil(max_queries_per_range / tile_rows)
        vector_splits = math.ceil(
            max(self.size, 1) * self.width / max(self.marks.shape[1], 1) / tile_rows
        )

        def add_salt(
            rows: DataFrame,
            salt_col: str,
            num_salts: int,
            replica_col: str,
            num_replicas: int,
        ) -> DataFrame:
            salted_df = rows.withColumn(salt_col, pmod(F.hash("id"), lit(num_salts)))
            return salted_df.withColumn(
                replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
            )

        key = ("curve", "range", "part", "lane")
        dimensions = self.dimensions
        left = repartition_across_cores(
            add_salt(probes_df, "lane", query_splits, "part", vector_splits), *key
        )
        right = repartition_across_cores(
            add_salt(
                self._placed(vectors), "part", vector_splits, "lane", query_splits
            ),
            *key,
        )
        tiles = left.groupBy(*key).cogroup(right.groupBy(*key))
        return _rank_matches(
            tiles.applyInArrow(lambda a, b: _find_top_k(a, b, dimensions, k), MATCHES),
            k,
        )

    def _keys(self, rows: pa.Table) -> np.ndarray:
        starts = range(0, max(len(rows), 1), _VECTORS_AT_ONCE)
        batches = (
            _unpack_vectors(rows.slice(start, _VECTORS_AT_ONCE), self.dimensions)
            for start in starts
        )
        return np.hstack([self.curves.keys(*batch) for batch in batches])

    def _per_curve(
        self, spark: SparkSession, method: Callable[[Self, pa.Table], np.ndarray]
    ) -> Column:
        """Apply ``method`` to ``id, vector``, returning an array column with one value per curve."""
        broadcast_index = broadcast_object(spark, self)

        @arrow_udf("array<long>")
        def apply_per_curve(ids: pa.Array, vectors: pa.Array) -> pa.Array:
            values = method(
                broadcast_index.value, pa.table({"id": ids, "vector": vectors})
            )
            return to_list_array(values.T.ravel(), np.full(len(ids), len(values)))

        return apply_per_curve("id", "vector")

    def _placed(self, rows: DataFrame) -> DataFrame:
        ranges_df = rows.withColumn(
            "ranges", self._per_curve(rows.sparkSession, CurveIndex.ranges)
        )
        return ranges_df.select(
            "id", "vector", posexplode_outer("ranges").alias("curve", "range")
        )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    curves: int = 16,
    tile_rows: int = 20_000,
    seed: int = 0,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``k`` inner products found per query.

    Every row of ``vectors`` is indexed, and is a candidate unless it has the query's id. Scores are
    exact in double precision, and ties go to the smaller id. A query with fewer than ``k``
    candidates returns all of them. If either input is empty, so is the result.

    Rows are dropped if their id is null or their vector is null, empty, zero or has a null or
    non-finite component. Short vectors are zero-padded. Rows that share an id are deduplicated,
    keeping the best score. Other columns are ignored.
    """
    queries, vectors = (
        filter_valid_vectors(df, vec_id, vector) for df in (queries, vectors)
    )
    index = CurveIndex.fit(queries, vectors, k, recall, curves, seed)
    return index.search(queries, vectors, k, tile_rows)
