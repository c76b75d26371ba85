"""Approximate nearest neighbours with an inverted multi-index.

Each vector, scaled to length one, is cut in halves, and each half goes to the
nearest of its own centroids; the pair of centroids is the vector's cell.  A
query walks the cells in order of summed distance with a heap until the cells
it has met hold a given share of all entries, and the entries of those cells are
ranked by their true cosine.  The centroids are trained on a bounded sample, and
the share is measured on it, so that the wanted recall is reached; every row is
indexed.  Vectors that occur many times enter with their smallest ids only,
since no others can be among the nearest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_validity.llm.staging import stored

#: Vectors on which the centroids are trained and the recall is measured.
SAMPLE = 8_000
#: Entries, and queries, multiplied with each other at a time.
BLOCK = 1_000


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves, and the share of all entries that a query has to meet."""

    left: np.ndarray
    right: np.ndarray
    share: float

    def distances(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of scaled vectors to the left and the right centroids, up to a constant per row."""
        cut = self.left.shape[1]
        return tuple((c * c).sum(axis=1) - 2 * rows @ c.T for rows, c in ((rows[:, :cut], self.left), (rows[:, cut:], self.right)))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: neither null nor zero, and all components finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _scaled(rows: np.ndarray) -> np.ndarray:
    # dividing by the largest component first keeps the squares finite
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _centroids(rows: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    centres = rows[np.random.default_rng(7).choice(len(rows), count, replace=False)].copy()
    for _ in range(rounds):
        nearest = ((centres * centres).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
        for i in np.unique(nearest):
            centres[i] = rows[nearest == i].mean(axis=0)
    return centres


def walk(left: np.ndarray, right: np.ndarray, counts: dict[int, int], wanted: float) -> Iterator[int]:
    """Cells by growing sum of a left and a right distance, until they hold ``wanted`` entries."""
    a, b = left.argsort(kind="stable"), right.argsort(kind="stable")
    waiting = [(left[a[0]] + right[b[0]], 0, 0)]
    met = 0
    while waiting and met < wanted:
        _, i, j = heapq.heappop(waiting)
        cell = int(a[i]) * len(b) + int(b[j])
        if cell in counts:
            met += counts[cell]
            yield cell
        if j + 1 < len(b):
            heapq.heappush(waiting, (left[a[i]] + right[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(waiting, (left[a[i + 1]] + right[b[0]], i + 1, 0))


def train_index(sample: np.ndarray, centroids: int, nearest: int, recall: float, tests: int = 300) -> MultiIndex:
    """Trains on scaled vectors; ``share`` lets ``tests`` of them find ``recall`` of their true nearest in the sample."""
    cut = sample.shape[1] // 2
    count = min(centroids, len(sample))
    index = MultiIndex(_centroids(sample[:, :cut], count), _centroids(sample[:, cut:], count), 1.0)
    others = min(nearest, len(sample) - 1)
    if not others:
        return index
    left, right = index.distances(sample)
    cells = left.argmin(axis=1) * count + right.argmin(axis=1)
    sizes = np.bincount(cells, minlength=count * count)
    needed = []
    for i in range(min(tests, len(sample))):
        near = sample @ sample[i]
        near[i] = -2
        sums = (left[i][:, None] + right[i][None, :]).ravel()
        order = sums.argsort(kind="stable")
        met = np.empty(len(order))
        met[order] = sizes[order].cumsum()
        needed.extend(met[cells[np.argpartition(-near, others)[:others]]])
    return MultiIndex(index.left, index.right, float(np.quantile(needed, recall)) / len(sample))


def nearest_vectors(
    table: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    nearest: int = 5,
    recall: float = 0.96,
) -> DataFrame:
    """Rows (query, rank, key, score): for every query row its nearest other rows by cosine, ties to the smaller key.

    Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do those of another length than most.  A query gets all other
    rows if there are fewer than ``nearest``.
    """
    spark = table.sparkSession
    valid = table.withColumn("_query", is_query).filter(usable(F.col(vector)))
    rows = stored(valid.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"), "_query"), "vectors")
    out = "query long, rank int, key long, score double"
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], out)
    rows = rows.filter(F.size("vector") == lengths["n"])

    copies = Window.partitionBy("vector").orderBy("key")
    entries = rows.withColumn("_n", F.row_number().over(copies)).filter(F.col("_n") <= nearest + 1).select("key", "vector")
    picked = rows.select("key", "vector").orderBy(F.xxhash64("key"), "key").limit(SAMPLE).toPandas()
    centroids = 1 << int(np.clip(np.log2(np.sqrt(lengths["count"]) / 12), 2, 10))
    index = spark.sparkContext.broadcast(train_index(_scaled(np.stack(picked["vector"])), centroids, nearest, recall))

    def placed(batches):
        for batch in batches:
            left, right = index.value.distances(_scaled(_matrix(batch.column(1))))
            cell = left.argmin(axis=1) * right.shape[1] + right.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int64)), *batch.columns], ["cell", "key", "vector"])

    inverted = stored(entries.mapInArrow(placed, "cell long, key long, vector array<double>"), "inverted-index")
    counts = {r["cell"]: r["count"] for r in inverted.groupBy("cell").count().collect()}
    wanted = max(index.value.share * sum(counts.values()), 40 * nearest)
    sizes = spark.sparkContext.broadcast(counts)

    def visits(batches):
        for whole in batches:
            for first in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(first, BLOCK)
                left, right = index.value.distances(_scaled(_matrix(batch.column(1))))
                visitors: dict[int, list[int]] = {}
                for i in range(batch.num_rows):
                    for cell in walk(left[i], right[i], sizes.value, wanted):
                        visitors.setdefault(cell, []).append(i)
                for cell, found in visitors.items():
                    chosen = batch.take(pa.array(found))
                    rows_ = [[cell], [chosen.column(0).to_numpy()], [chosen.column(1).flatten().to_numpy()]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows_[0], pa.int64()), pa.array(rows_[1], pa.list_(pa.int64())), pa.array(rows_[2], pa.list_(pa.float64()))],
                        ["cell", "queries", "query_vectors"],
                    )

    asked = rows.filter("_query").select("key", "vector")
    visited = asked.mapInArrow(visits, "cell long, queries array<long>, query_vectors array<double>")
    sized = spark.createDataFrame([(c, -(-n // BLOCK)) for c, n in counts.items()], "_cell long, parts long")
    blocks = (
        inverted.join(F.broadcast(sized), F.col("cell") == F.col("_cell"))
        .groupBy("cell", F.pmod(F.xxhash64("key"), "parts").alias("part"))
        .agg(F.collect_list(F.struct("key", "vector")).alias("entries"))
    )

    def ranked(batches):
        for batch in batches:
            for queries, vectors, entries_ in zip(*batch.columns, strict=True):
                ids, found = queries.values.to_numpy(), entries_.values
                keys = found.field(0).to_numpy()
                asked_rows, rows_ = (_scaled(x.to_numpy().reshape(n, -1)) for x, n in ((vectors.values, len(ids)), (found.field(1).flatten(), len(keys))))
                score = asked_rows @ rows_.T
                score[ids[:, None] == keys[None, :]] = -np.inf
                # by score, then by key
                by_key = keys.argsort()
                best = by_key[(-score[:, by_key]).argsort(axis=1, kind="stable")[:, :nearest]]
                value = np.take_along_axis(score, best, axis=1).ravel()
                real = np.isfinite(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[real]) for x in (np.repeat(ids, best.shape[1]), keys[best].ravel(), value)], ["query", "key", "score"]
                )

    found = visited.join(blocks, "cell").select("queries", "query_vectors", "entries")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return (
        found.mapInArrow(ranked, "query long, key long, score double")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= nearest)
        .select("query", "rank", "key", "score")
    )
