"""Approximate nearest neighbours through a low-dimensional random projection and a kd-tree.

A Gaussian projection keeps distances in a known way: the squared projected distance
of a pair, over its squared true distance, follows a chi-square distribution. So points
are tried in the order of their projected distance, and the search can stop as soon as
a nearer point would have turned up already with a chosen probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DIMENSIONS = 8
# Vectors that one task indexes. The top of the tree splits space into cells of about this size.
CELL_VECTORS = 20_000
# Projected vectors that the top of the tree is fitted on, and how many of them a cell needs at least.
SAMPLE_VECTORS = 100_000
SAMPLE_PER_CELL = 8
LEAF_VECTORS = 32


def chi_square_quantile(probability: float, dimensions: int = DIMENSIONS) -> float:
    """Value that a chi-square variable with an even number of ``dimensions`` stays below with ``probability``."""
    def below(x: float) -> float:
        term = total = 1.0
        for i in range(1, dimensions // 2):
            term *= x / 2 / i
            total += term
        return 1 - math.exp(-x / 2) * total

    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


def _projection(size: int) -> np.ndarray:
    """The fixed Gaussian projection for vectors of ``size`` numbers."""
    return np.random.default_rng(size).standard_normal((size, DIMENSIONS))


@dataclass
class Cells:
    """The top of the kd-tree: splits that part space into 2 ** ``depth`` cells."""

    depth: int
    axis: np.ndarray
    limit: np.ndarray

    @staticmethod
    def fit(points: np.ndarray, depth: int) -> "Cells":
        """Each split halves ``points`` along their widest side."""
        axis, limit = np.zeros(2 ** depth - 1, "i8"), np.full(2 ** depth - 1, np.inf)
        waiting = [(0, points)]
        while waiting:
            node, own = waiting.pop()
            if node >= len(axis) or not len(own):
                continue
            axis[node] = np.ptp(own, axis=0).argmax()
            side = own[:, axis[node]]
            limit[node] = np.partition(side, (len(own) - 1) // 2)[(len(own) - 1) // 2]
            waiting += [(2 * node + 1, own[side <= limit[node]]), (2 * node + 2, own[side > limit[node]])]
        return Cells(depth, axis, limit)

    def of(self, points: np.ndarray) -> np.ndarray:
        """The number of each point's cell."""
        node = np.zeros(len(points), "i8")
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.limit[node])
        return node - len(self.axis)


@dataclass
class Routes:
    """Which tasks hold each cell's vectors, and the box around all of them."""

    cells: Cells
    counts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray  # the first part of each cell, and one more for the end

    def part(self, cell: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """A cell with too many vectors, such as copies of one, is dealt over several parts by id."""
        return self.first[cell] + (pd.util.hash_array(ids) % np.diff(self.first)[cell].astype("u8")).astype("i8")

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from ``point`` to each cell's box; empty cells are infinitely far."""
        return (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(1)

    def home(self, point: np.ndarray, k: int) -> int:
        """The nearest cell with over ``k`` vectors, or the nearest one if none has so many."""
        boxes = self.distances(point)
        full = self.counts > k
        return int(np.where(full, boxes, np.inf).argmin() if full.any() else boxes.argmin())

    def within(self, point: np.ndarray, radius: float) -> np.ndarray:
        """All parts of the cells that reach into ``radius`` (squared) around ``point``."""
        near = np.flatnonzero((self.distances(point) <= radius) & (self.counts > 0))
        return np.concatenate([np.zeros(0, "i8"), *(np.arange(self.first[c], self.first[c + 1]) for c in near)])


@dataclass
class Tree:
    """A kd-tree: each leaf's box and members. Splits halve the widest side, until leaves are small."""

    low: np.ndarray
    high: np.ndarray
    members: list[np.ndarray]

    @staticmethod
    def build(points: np.ndarray, leaf: int) -> "Tree":
        leaves, work = [], [np.arange(len(points))]
        while work:
            own = work.pop()
            inside = points[own]
            widths = np.ptp(inside, axis=0)
            if len(own) <= leaf or not widths.max() > 0:
                leaves.append(own)
                continue
            order = np.argsort(inside[:, widths.argmax()], kind="stable")
            work += [own[order[: len(own) // 2]], own[order[len(own) // 2:]]]
        return Tree(np.array([points[x].min(0) for x in leaves]), np.array([points[x].max(0) for x in leaves]), leaves)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from ``point`` to each leaf's box."""
        return (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(1)


def _nearest(query: np.ndarray, flat: np.ndarray, own_id: int, vectors: np.ndarray, ids: np.ndarray,
             projected: np.ndarray, tree: Tree, k: int, bound: float, quantile: float) -> list[tuple[float, int]]:
    """The ``k`` nearest found in one cell, by (distance, id). ``bound`` is a squared distance known to hold k vectors."""
    best_distance, best_id = np.zeros(0), np.zeros(0, "i8")
    boxes = tree.distances(flat)
    order = np.argsort(boxes, kind="stable")
    at, step = 0, 4
    while at < len(order):
        # A nearer vector would lie within this projected radius with the chosen probability.
        radius = bound * quantile * (1 + 1e-9) + 1e-12
        now = [x for x in order[at:at + step] if boxes[x] <= radius]
        if not now:
            break
        at, step = at + step, min(step * 2, 256)
        rows = np.concatenate([tree.members[x] for x in now])
        near = ((projected[rows] - flat) ** 2).sum(1) <= radius
        rows = rows[near & (ids[rows] != own_id)]
        if not len(rows):
            continue
        distance = np.concatenate([best_distance, ((vectors[rows] - query) ** 2).sum(1)])
        found = np.concatenate([best_id, ids[rows]])
        keep = np.lexsort((found, distance))[:k]
        best_distance, best_id = distance[keep], found[keep]
        if len(keep) == k:
            bound = min(bound, best_distance[-1])
    return list(zip(np.sqrt(best_distance).tolist(), best_id.tolist()))


def _valid(vectors: DataFrame) -> DataFrame:
    """Vectors that can be compared: not null or zero, all components finite."""
    vector = F.col("embedding").cast("array<double>")
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(
        "vec_id IS NOT NULL AND vector IS NOT NULL AND exists(vector, x -> x <> 0)"
        " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), "f8")


def _routes(vectors: DataFrame) -> dict[int, Routes]:
    """For each length of vectors, the cells fitted on a sample and the boxes around all vectors in them."""
    spark = vectors.sparkSession
    sizes = {r["size"]: r["n"] for r in vectors.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).collect()}
    share = min(1.0, SAMPLE_VECTORS / max(1, sum(sizes.values())))

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for size, g in f.groupby(f["vector"].map(len)):
                yield pd.DataFrame({"size": size, "flat": list(_matrix(g["vector"]) @ _projection(size))})

    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000).limit(
        2 * SAMPLE_VECTORS).mapInPandas(project, "size int, flat array<double>").toPandas()
    tops = {}
    for size, n in sizes.items():
        flat = np.array(sample.loc[sample["size"] == size, "flat"].tolist(), "f8").reshape(-1, DIMENSIONS)
        cells = min(n / CELL_VECTORS, len(flat) / SAMPLE_PER_CELL)
        tops[size] = Cells.fit(flat, max(0, math.ceil(math.log2(max(1, cells)))))
    shared = spark.sparkContext.broadcast(tops)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for size, g in f.groupby(f["vector"].map(len)):
                flat = _matrix(g["vector"]) @ _projection(size)
                sides = pd.DataFrame(flat).groupby(shared.value[size].of(flat))
                low, high, n = sides.min(), sides.max(), sides.size()
                for axis in range(DIMENSIONS):
                    yield pd.DataFrame({"size": size, "cell": n.index, "axis": axis, "low": low[axis], "high": high[axis], "n": n})

    boxes = vectors.mapInPandas(measure, "size int, cell long, axis int, low double, high double, n long").groupBy(
        "size", "cell", "axis").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")).toPandas()
    routes, start = {}, 0
    for size, top in tops.items():
        own = boxes[boxes["size"] == size]
        cells = 2 ** top.depth
        low, high, counts = np.full((cells, DIMENSIONS), np.inf), np.full((cells, DIMENSIONS), np.inf), np.zeros(cells, "i8")
        low[own["cell"], own["axis"]], high[own["cell"], own["axis"]], counts[own["cell"]] = own["low"], own["high"], own["n"]
        first = start + np.append(0, np.cumsum(np.maximum(1, -(-counts // (2 * CELL_VECTORS)))))
        routes[size], start = Routes(top, counts, low, high, first), int(first[-1])
    return routes


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, confidence: float = 0.99) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (both vec_id, embedding), by Euclidean distance.

    Returns query_id, rank (from 1), vec_id and score, the exact distance in double precision; ties
    go to the smaller vec_id. A query's own vec_id is left out. Each true neighbour is found with
    at least probability ``confidence``. Vectors that are null, zero or hold null or
    non-finite components take no part. Vectors of different lengths are never compared. If fewer
    than ``k`` candidates exist, all are returned. Repeated rows count as vectors of their own.

    The top of the kd-tree is fitted on a bounded sample and parts all vectors into cells. A query first
    searches the nearest cell. The distance of the neighbours there bounds how far others can be, so it then goes
    only to the cells that the stopping test can't rule out.
    """
    vectors, queries = _valid(vectors), _valid(queries).dropDuplicates()
    routes = _routes(vectors)
    if not routes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = vectors.sparkSession.sparkContext.broadcast(routes)
    quantile = chi_square_quantile(confidence)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for size, g in f.groupby(f["vector"].map(len)):
                to, ids = shared.value[size], g["vec_id"].to_numpy("i8")
                cell = to.cells.of(_matrix(g["vector"]) @ _projection(size))
                yield pd.DataFrame({"part": to.part(cell, ids), "is_query": False, "vec_id": ids,
                                    "vector": g["vector"].to_numpy(), "bound": 0.0})

    def ask_nearest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for size, g in f.groupby(f["vector"].map(len)):
                if size in shared.value:
                    to, ids = shared.value[size], g["vec_id"].to_numpy("i8")
                    home = np.array([to.home(p, k) for p in _matrix(g["vector"]) @ _projection(size)])
                    yield pd.DataFrame({"part": to.part(home, ids), "is_query": True, "vec_id": ids,
                                        "vector": g["vector"].to_numpy(), "bound": math.inf})

    def ask_within_reach(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for vec_id, vector, bound in zip(f["vec_id"], f["vector"], f["bound"]):
                size = len(vector)
                parts = shared.value[size].within(vector @ _projection(size), bound * quantile * (1 + 1e-9) + 1e-12)
                yield pd.DataFrame({"part": parts, "is_query": True, "vec_id": vec_id,
                                    "vector": [vector] * len(parts), "bound": bound})

    def answers(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[list[tuple[float, int]]]]]:
        """A part's vectors come first and are indexed; its queries then stream past."""
        part, held, index = None, [], None
        for f in frames:
            for (own, is_query), g in f.groupby(["part", "is_query"]):
                if own != part:
                    part, held, index = own, [], None
                if not is_query:
                    held.append(g)
                    continue
                if index is None and held:
                    rows = pd.concat(held)
                    points = _matrix(rows["vector"])
                    flat = points @ _projection(points.shape[1])
                    index, held = (points, rows["vec_id"].to_numpy("i8"), flat, Tree.build(flat, LEAF_VECTORS)), []
                yield g, [
                    _nearest(v, v @ _projection(len(v)), i, *index, k, bound, quantile) if index else []
                    for i, v, bound in zip(g["vec_id"], g["vector"], g["bound"])]

    def bounds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for g, found in answers(frames):
            yield g[["vec_id", "vector"]].assign(bound=[x[-1][0] ** 2 * (1 + 1e-12) if len(x) == k else math.inf for x in found])

    def neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for g, found in answers(frames):
            yield pd.DataFrame([(q, i, d) for q, x in zip(g["vec_id"], found) for d, i in x],
                               columns=["query_id", "vec_id", "score"])

    rows = "part long, is_query boolean, vec_id long, vector array<double>, bound double"
    placed = vectors.mapInPandas(place, rows)

    def together(asked: DataFrame) -> DataFrame:
        return placed.union(asked).repartition("part").sortWithinPartitions("part", "is_query")

    bounded = together(queries.mapInPandas(ask_nearest, rows)).mapInPandas(
        bounds, "vec_id long, vector array<double>, bound double")
    found = together(bounded.mapInPandas(ask_within_reach, rows)).mapInPandas(
        neighbours, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth of the ``embeddings`` table, out of all of them."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
