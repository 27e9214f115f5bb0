"""Exact top-k inner-product search over integer vectors with a pivot-distance index.

Vectors are keyed by their nearest pivot and the distance to it (Jagadish et al., "iDistance",
2005). The sorted keys are split into equal-sized shards, so a skewed pivot or a heavily duplicated
vector spans many shards. A query first searches its home shard, which covers its own key. Its k-th
score there is compared with the bounds from `annuli` to prune the remaining shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.annuli import (
    NO_SCORE,
    AnnulusBounds,
    Shard,
    compute_distances,
    find_nearest_pivots,
    compute_norms,
)
from tideline.operators.numbering import number_rows
from tideline.sources.scratch import materialize

# These limits keep the shard directory (one row per pivot and shard) under 30 MB.
MAX_PIVOTS = 1024
MAX_SHARDS = 2**20

_QUERIES_PER_TASK = 2048
_ANNULUS_ROWS = 256
_BOUNDS_PER_BATCH = 2**20
_KMEANS_PASSES = 5


@dataclass(frozen=True)
class PivotIndex:
    """A sharded vector index.

    `rows` has columns `shard`, `vec_id` and `vector`. `layout` holds the pivots and each shard's
    annulus bounds.
    """

    rows: DataFrame
    layout: Broadcast

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return up to `k` top inner-product matches for each of `queries` (`vec_id`, `vector`).

        The result has `query_id`, `rank` (1-based), `vec_id` and `score`, with ties broken by lower
        ID. Rows with the query's own ID are excluded. Queries that `build_index` would reject
        return no rows. Queries that share an ID are deduplicated by taking the minimum vector.
        """
        valid_queries = _filter_valid_vectors(queries).groupBy(
            F.col("vec_id").alias("query_id")
        )
        valid_queries = valid_queries.agg(
            F.min("vector").alias("vector"), F.lit(NO_SCORE).alias("floor")
        )
        home_queries = materialize(
            self._route(valid_queries.withColumn("shard", F.lit(-1)), to_home=True)
        )
        home_hits = materialize(self._visit(home_queries, k))
        kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
        bounded_queries = home_queries.drop("floor").join(
            home_hits.groupBy("query_id").agg(kth_score), "query_id", "left"
        )
        bounded_queries = bounded_queries.withColumn(
            "floor", F.coalesce("floor", F.lit(NO_SCORE))
        )
        other_hits = self._visit(
            materialize(self._route(bounded_queries, to_home=False)), k
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            home_hits.unionByName(other_hits)
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(F.col("rank") <= k)
        )

    def _route(self, queries: DataFrame, to_home: bool) -> DataFrame:
        """Route each query to its home shard, or to other shards that may reach its `floor`."""
        layout = self.layout

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pivots, shards, *annulus_columns = layout.value
            if not len(shards):
                return
            annuli = AnnulusBounds(*annulus_columns)
            chunk_size = math.ceil(_BOUNDS_PER_BATCH / len(shards))
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    yield _route_queries_to_shards(
                        batch.slice(start, chunk_size), pivots, shards, annuli, to_home
                    )

        queries = queries.select("query_id", "vector", "floor", "shard")
        return queries.mapInArrow(
            route_batches, "query_id long, vector array<long>, floor long, shard int"
        )

    def _visit(self, routed_queries: DataFrame, k: int) -> DataFrame:
        """Run the queries routed to each shard, salting and replicating hot shards."""
        layout = self.layout

        def search_shard(rows: pa.Table, queries: pa.Table) -> pa.Table:
            pivots = layout.value[0]
            query_ids = queries["query_id"].to_numpy()
            shard = Shard(
                rows["vec_id"].to_numpy(),
                _to_padded_matrix(rows, pivots),
                pivots,
                _ANNULUS_ROWS,
            )
            min_scores = queries["floor"].to_numpy()
            ids, scores = shard.search(
                query_ids, _to_padded_matrix(queries, pivots), min_scores, k
            )
            hits = np.nonzero((scores > NO_SCORE) & (scores >= min_scores[:, None]))
            results = {
                "query_id": query_ids[hits[0]],
                "vec_id": ids[hits],
                "score": scores[hits],
            }
            return pa.table(results)

        num_salts = F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("lanes")
        salt_counts = F.broadcast(routed_queries.groupBy("shard").agg(num_salts))
        all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        query_salt = F.pmod(F.xxhash64("query_id"), "lanes")
        rows = (
            self.rows.join(salt_counts, "shard")
            .withColumn("lane", all_salts)
            .drop("lanes")
        )
        queries = (
            routed_queries.join(salt_counts, "shard")
            .withColumn("lane", query_salt)
            .drop("lanes")
        )
        return (
            rows.groupBy("shard", "lane")
            .cogroup(queries.groupBy("shard", "lane"))
            .applyInArrow(search_shard, "query_id long, vec_id long, score long")
        )


def build_index(
    vectors: DataFrame, sample_rows: int = 10_000, shard_values: int = 2**20
) -> PivotIndex:
    """Build an index over `vectors` (`vec_id`, integer `vector`), ignoring other columns.

    Pivots are fitted by k-means on at most `sample_rows` vectors, which only affects speed. Each
    shard holds about `shard_values` components. Short vectors are zero-padded, and duplicate rows
    are all indexed. Rows with a null ID, vector or component are excluded, as are vectors with a
    norm of 2**31 or more, whose scores could overflow.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_vectors, max_dimensions = valid_vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    dimensions = max(max_dimensions or 0, 1)
    sample = valid_vectors.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()
    pivots = _fit_pivots(sample, dimensions, min(math.isqrt(num_vectors), MAX_PIVOTS))

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_padded_matrix(batch, pivots)
            keys = [*find_nearest_pivots(matrix, pivots), compute_norms(matrix)]
            yield pa.record_batch(
                [*batch.columns, *keys], [*batch.column_names, *key_names]
            )

    key_names = ["pivot", "radius", "norm"]
    keyed = valid_vectors.mapInArrow(
        add_keys,
        "vec_id long, vector array<long>, pivot int, radius double, norm double",
    )
    ordered = number_rows(keyed, F.col("pivot"), F.col("radius"), F.col("vec_id")).rows
    shard_rows = max(shard_values // dimensions, math.ceil(num_vectors / MAX_SHARDS), 1)
    rows = ordered.withColumn(
        "shard", F.floor((F.col("position") - 1) / shard_rows).cast("int")
    )
    directory = rows.groupBy("shard", "pivot").agg(
        F.min("radius"), F.max("radius"), F.max("norm")
    )
    layout = [pivots, *(column.to_numpy() for column in directory.toArrow().columns)]
    sc = vectors.sparkSession.sparkContext
    return PivotIndex(rows.select("shard", "vec_id", "vector"), sc.broadcast(layout))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.where(F.col("vec_id").isNotNull() & (squared_norm < 2.0**62))


def _to_padded_matrix(
    rows: pa.Table | pa.RecordBatch, reference: np.ndarray
) -> np.ndarray:
    """Convert the `vector` column to a matrix, zero-padded to the width of `reference`."""
    vectors = rows["vector"]
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), reference.shape[1]), np.int64)
    has_value = (
        np.arange(reference.shape[1]) < vectors.value_lengths().to_numpy()[:, None]
    )
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def _fit_pivots(sample: pa.Table, dimensions: int, count: int) -> np.ndarray:
    origin = np.zeros((1, dimensions))
    points = _to_padded_matrix(sample, origin).astype(float)
    if not len(points):
        return origin
    pivots = points[:count]
    for _ in range(_KMEANS_PASSES):
        _, cluster_ids = np.unique(
            find_nearest_pivots(points, pivots)[0], return_inverse=True
        )
        sums = np.column_stack(
            [np.bincount(cluster_ids, component) for component in points.T]
        )
        pivots = sums / np.bincount(cluster_ids)[:, None]
    return pivots


def _route_queries_to_shards(
    queries: pa.RecordBatch,
    pivots: np.ndarray,
    shards: np.ndarray,
    annuli: AnnulusBounds,
    to_home: bool,
) -> pa.RecordBatch:
    vectors = _to_padded_matrix(queries, pivots)
    if to_home:
        radii = compute_distances(vectors, pivots)[:, annuli.pivot]
        query_indices = np.arange(len(queries))
        target_shards = shards[(radii + annuli.gaps(radii)).argmin(axis=1)]
    else:
        is_candidate = (
            annuli.score_bounds(vectors, pivots) >= queries["floor"].to_numpy()[:, None]
        )
        query_indices, annulus_indices = np.nonzero(
            is_candidate & (shards != queries["shard"].to_numpy()[:, None])
        )
        query_indices, target_shards = np.divmod(
            np.unique(query_indices * MAX_SHARDS + shards[annulus_indices]), MAX_SHARDS
        )
    routed_queries = queries.drop_columns("shard").take(query_indices)
    return routed_queries.append_column("shard", pa.array(target_shards, pa.int32()))
