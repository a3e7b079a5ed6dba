"""Exact top-k search by inner product with multi-resolution segment statistics.

Vectors are cut into segments, and each segment is described by its mean and its
deviation from it. By the Cauchy-Schwarz inequality these bound an inner product
from above. Bounds go from one segment to many; only candidates that stay above
a query's k-th best score so far are compared exactly. Queries meet candidates in
blocks, and each pair of blocks returns at most k rows per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehold.llm.common import per_batch, read_table, saved

LEVELS = (1, 4, 16)
#: Vectors per block.
BLOCK = 4096


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` for each component, null for a vector with a null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _blocks(vectors: DataFrame, name: str) -> DataFrame:
    """Vectors gathered in blocks: ``<name>``, ``<name>_ids``, ``<name>_sizes`` and ``<name>_values``."""
    parts = max(1, -(-vectors.count() // BLOCK))
    rows = vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(name)).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
    return rows.select(name, F.col("rows.vec_id").alias(f"{name}_ids"),
                       F.transform("rows", lambda x: F.size(x["vector"])).alias(f"{name}_sizes"),
                       F.flatten("rows.vector").alias(f"{name}_values"))


def _matrix(sizes: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(sizes), width), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _statistics(rows: np.ndarray, level: int) -> np.ndarray:
    """Scaled mean and deviation of each segment; their products add up to a bound."""
    parts = rows.reshape(len(rows), level, -1).astype(np.float64)
    means = parts.mean(2, keepdims=True)
    return np.concatenate([means[:, :, 0] * parts.shape[2] ** 0.5, np.sqrt(((parts - means) ** 2).sum(2))], 1)


def best_matches(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, row id, score) of the k best rows for each query, without the query's own row."""
    levels = [(_statistics(queries, level), _statistics(rows, level)) for level in LEVELS]
    slack = 1e-9 * (1 + np.abs(levels[0][0]).max(initial=0) * np.abs(levels[0][1]).max(initial=0)) + 1e-6
    real = rows.astype(np.float64)
    largest = np.abs(real).max(initial=0) * np.abs(queries.astype(np.float64)).max(initial=0)
    exact = largest * rows.shape[1] < 2 ** 53  # whole numbers that a double holds
    found = []
    for at in range(0, len(queries), 256):
        part, own = queries[at:at + 256], query_ids[at:at + 256]
        bound = levels[0][0][at:at + 256] @ levels[0][1].T
        bound[own[:, None] == row_ids] = -np.inf
        least = np.full(len(part), -np.inf)
        if len(rows) > k + 1:
            likely = np.argpartition(-(levels[-1][0][at:at + 256] @ levels[-1][1].T), k + 1, axis=1)[:, :k + 1]
            scores = np.einsum("ij,ikj->ik", part, rows[likely]).astype(np.float64)
            scores[row_ids[likely] == own[:, None]] = -np.inf
            least = np.sort(scores, 1)[:, 1]
        open_ = bound >= least[:, None] - slack
        open_[own[:, None] == row_ids] = False
        for left, right in levels[1:]:
            columns = np.flatnonzero(open_.any(0))
            open_[:, columns] &= left[at:at + 256] @ right[columns].T >= least[:, None] - slack
        if exact:  # one product for all survivors, then only those that reach the k-th best score
            columns = np.flatnonzero(open_.any(0))
            open_[:, columns] &= part.astype(np.float64) @ real[columns].T >= least[:, None]
        one, two = np.nonzero(open_)
        scores = np.concatenate([np.zeros(0, np.int64), *(
            np.einsum("ij,ij->i", part[one[i:i + 65536]], rows[two[i:i + 65536]]) for i in range(0, len(one), 65536))])
        order = np.lexsort((row_ids[two], -scores, one))
        one, two, scores = one[order], two[order], scores[order]
        place = np.arange(len(one)) - np.searchsorted(one, one)
        keep = place < k
        found.append((own[one[keep]], row_ids[two[keep]], scores[keep]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
            ) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query: ``query_id, rank, vec_id, score``.

    ``is_query`` tells, from ``vec_id``, which rows are queries; a query is not
    its own match. Ties go to the smaller id. Null vectors and vectors with null
    or non-finite components take no part; shorter vectors count as padded with
    zeros. Scores must fit a long. With fewer candidates, all are returned.
    """
    valid = saved(vectors.select(F.col(id_col).cast("long").alias("vec_id"), whole_numbers(F.col(vector_col)).alias("vector"))
                  .dropna())
    rows, queries = _blocks(valid, "r"), _blocks(valid.where(is_query), "q")
    count = max(1, -(-valid.count() // BLOCK))
    every = F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda x: x.cast("long"))
    pairs = queries.withColumn("r", F.explode(every)).join(rows, "r").drop("r", "q")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for i in range(batch.num_rows):
            ids, sizes, values, row_ids, row_sizes, row_values = (c[i].values.to_numpy() for c in batch.columns)
            width = max(int(max(sizes.max(), row_sizes.max())), 1)
            width += -width % LEVELS[-1]
            out.append(best_matches(_matrix(sizes, values, width), ids, _matrix(row_sizes, row_values, width), row_ids, k))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                          names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(per_batch(run), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches in ``embeddings`` for every vector whose id is divisible by 20."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
