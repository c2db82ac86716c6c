"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under its leaf. A query
walks the tree best-bin-first: a priority queue holds the branches not taken, nearest
centre first, and leaves are opened in that order. How many leaves a query opens is
calibrated on the sample: the number is widened until the wanted recall is reached.
Queries meet vectors in a join on the leaf, and crowded leaves are split over tasks.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaydesk.llm.shared import stored

# Tasks carry this module's code, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Vectors the tree is fitted on, queries it is calibrated on, and the recall wanted there.
SAMPLE_ROWS, CALIBRATION_QUERIES, RECALL = 20_000, 300, 0.97
#: Branches per node, vectors per leaf aimed at, and the most leaves.
BRANCHES, LEAF_ROWS, MOST_LEAVES = 8, 500, 16_384
#: Vectors of a leaf, and queries, that one task compares at most, about.
CHUNK_ROWS = 4_000


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, from the differences themselves."""
    out = np.empty((len(queries), len(vectors)))
    for row, query in zip(out, queries):
        gap = vectors - query
        np.sqrt(np.einsum("ij,ij->i", gap, gap), out=row)
    return out


def k_means(vectors: np.ndarray, k: int, draws: np.random.Generator, steps: int = 12) -> np.ndarray:
    centres = vectors[draws.choice(len(vectors), k, replace=False)]
    for _ in range(steps):
        nearest = np.argmin((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)
        centres = np.array([vectors[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(k)])
    return centres


class VectorTree:
    """Inner nodes hold their children's centres; a child below zero is leaf ``-child - 1``."""

    def __init__(self, sample: np.ndarray, leaves: int, branches: int = BRANCHES, seed: int = 0):
        self.nodes: list[tuple[np.ndarray, list[int]]] = []
        self.leaves, self.visits = 0, 1
        self._grow(sample, max(1.0, len(sample) / leaves), branches, np.random.default_rng(seed))

    def _grow(self, rows: np.ndarray, target: float, branches: int, draws: np.random.Generator) -> int:
        k = min(branches, int(np.ceil(len(rows) / target)))
        distinct = len(np.unique(rows, axis=0)) if k > 1 else 1
        if k < 2 or distinct < 2:
            self.leaves += 1
            if not self.nodes:
                self.nodes.append((rows[:1], [-1]))
            return -self.leaves
        centres = k_means(rows, min(k, distinct), draws)
        nearest = np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)
        used = np.unique(nearest)
        number = len(self.nodes)
        self.nodes.append((centres[used], []))
        if len(used) == 1:
            self.leaves += 1
            self.nodes[number][1].append(-self.leaves)
        else:
            for c in used:
                self.nodes[number][1].append(self._grow(rows[nearest == c], target, branches, draws))
        return number

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), np.int64)
        moving = np.arange(len(vectors))
        while len(moving):
            for node in np.unique(at[moving]):
                rows = moving[at[moving] == node]
                centres, children = self.nodes[node]
                at[rows] = np.array(children)[np.argmin((centres ** 2).sum(axis=1) - 2 * vectors[rows] @ centres.T, axis=1)]
            moving = moving[at[moving] >= 0]
        return -at - 1

    def nearest_leaves(self, query: np.ndarray, visits: int, held: np.ndarray | None = None,
                       least: int = 0) -> list[int]:
        """The first ``visits`` leaves in best-bin-first order, and further ones until
        ``least`` vectors are met, where ``held`` says how many each leaf has."""
        queue, found, met = [(0.0, 0)], [], 0
        while queue and (len(found) < visits or met < least):
            _, node = heapq.heappop(queue)
            while node >= 0:
                centres, children = self.nodes[node]
                gaps = ((centres - query) ** 2).sum(axis=1)
                best = int(np.argmin(gaps))
                for c, child in enumerate(children):
                    if c != best:
                        heapq.heappush(queue, (float(gaps[c]), child))
                node = children[best]
            found.append(-node - 1)
            met += held[-node - 1] if held is not None else 0
        return found

    def calibrate(self, sample: np.ndarray, k: int, queries: int = CALIBRATION_QUERIES, recall: float = RECALL) -> None:
        """Set ``visits`` to the fewest leaves that find ``recall`` of the true ``k``
        nearest vectors of the sample."""
        leaf = self.leaf_of(sample)
        needed = []
        for q in range(0, len(sample), max(1, len(sample) // queries)):
            order = {leaf_number: i for i, leaf_number in enumerate(self.nearest_leaves(sample[q], self.leaves))}
            gap = distances(sample[q:q + 1], sample)[0]
            gap[q] = np.inf
            needed += [order[x] for x in leaf[np.argsort(gap, kind="stable")[:min(k, len(sample) - 1)]]]
        self.visits = int(np.ceil(np.quantile(needed, recall, method="higher"))) + 1 if needed else 1


def usable(vector: Column) -> Column:
    """Not null, not all zero, and without null or non-finite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vector.isNotNull() & F.exists(vector, lambda x: x != 0) & ~F.coalesce(odd, F.lit(True))


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL) -> DataFrame:
    """For each query its ``k`` nearest vectors found, without itself: ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance. Ties go to the
    smaller id.

    Both tables have ``vec_id`` and ``embedding``, of one length; other columns are
    ignored, and so are rows without an id or a :func:`usable` vector. Repeated rows count
    once. Of equal vectors only the ``k`` + 1 smallest ids are compared, since no other can
    be among anyone's nearest.
    """
    def taking_part(table: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return table.select("vec_id", vector.alias("embedding")).where(F.col("vec_id").isNotNull() & usable(vector))

    rows, asked = taking_part(vectors), taking_part(queries).distinct()
    result = "query_id long, rank int, vec_id long, score double"
    total = rows.count()
    share = min(1.0, SAMPLE_ROWS / max(1, total))
    sample = [r[0] for r in rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < F.lit(share * (1 << 30)))
              .select("embedding").collect()]
    if not sample:
        return vectors.sparkSession.createDataFrame([], result)
    points = np.array(sample)
    tree = VectorTree(points, int(np.clip(total // LEAF_ROWS, 1, min(MOST_LEAVES, max(1, len(points) // 8)))))
    tree.calibrate(points, k, recall=recall)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.leaf_of(np.array(batch["embedding"].tolist())))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=[tree.nearest_leaves(np.asarray(v), tree.visits, held, k + 1)
                                     for v in batch["embedding"]])

    same = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (rows.withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= k + 1)
                .withColumn("before", F.lag("vec_id").over(same)).where("before IS NULL OR before <> vec_id")
                .select("vec_id", "embedding"))
    filed = stored(distinct.mapInPandas(file, "vec_id long, embedding array<double>, leaf long"), "vectors")
    leaf_rows = filed.groupBy("leaf").count()
    held = np.zeros(tree.leaves, np.int64)
    for r in leaf_rows.collect():
        held[r["leaf"]] = r["count"]
    routed = stored(asked.mapInPandas(route, "vec_id long, embedding array<double>, leaf array<long>"), "queries")
    visits = routed.select("vec_id", "embedding", F.explode("leaf").alias("leaf"))

    # A crowded leaf is cut into chunks of vectors and parts of queries; every chunk meets every
    # part. There are at most MOST_LEAVES leaves, so this table can go to every task.
    cuts = F.broadcast(leaf_rows.select("leaf", F.ceil(F.col("count") / CHUNK_ROWS).alias("chunks")).join(
        visits.groupBy("leaf").count().select("leaf", F.ceil(F.col("count") / CHUNK_ROWS).alias("parts")), "leaf"))

    def one_of(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count))

    def each_of(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    candidates = filed.join(cuts, "leaf").select(
        "vec_id", "embedding", "leaf", one_of("chunks").alias("chunk"), each_of("parts").alias("part"))
    visiting = visits.join(cuts, "leaf").select(
        "vec_id", "embedding", "leaf", each_of("chunks").alias("chunk"), one_of("parts").alias("part"))

    def compare(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(held):
            held = held.sort_values("vec_id")
            ids, content = held["vec_id"].to_numpy(), np.array(held["embedding"].tolist())
            for query, vector in zip(asking["vec_id"], asking["embedding"]):
                gap = distances(np.asarray(vector)[None, :], content)[0]
                gap[ids == query] = np.inf
                best = np.argsort(gap, kind="stable")[:k]
                best = best[np.isfinite(gap[best])]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": gap[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (visiting.groupBy("leaf", "chunk", "part").cogroup(candidates.groupBy("leaf", "chunk", "part"))
             .applyInPandas(compare, "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base: str, k: int = 10, every: int = 100) -> DataFrame:
    """The ``k`` nearest vectors of each embedding in ``base`` whose id is divisible by ``every``."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet")
    return search(vectors, vectors.where(F.col("vec_id") % every == 0), k)
