"""Approximate nearest neighbours: one small-world graph per shard of vectors.

Every shard holds a hierarchical navigable small-world graph over its vectors,
stored as flat arrays of neighbours. A query walks the graph of every shard;
the shards' results are merged and measured exactly. Equal vectors share one
node, so a very common vector takes no more room than any other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.common import stored

SHARD_ROWS = 8192
"""Expected vectors in a shard."""
QUERY_ROWS = 1024
"""Expected queries in a block."""
LINKS = 12
"""Neighbours kept per node and upper layer; twice as many in the lowest one."""
BUILD_WIDTH = 64
SEARCH_WIDTH = 96


class Graph:
    """Layers of neighbour lists over ``vectors``; ``flat[layer]`` has one row per node, filled up with -1."""

    def __init__(self, vectors: np.ndarray, levels: np.ndarray, flat: list[np.ndarray]):
        self.vectors, self.levels, self.flat = vectors, levels, flat
        self.entry = int(np.argmax(levels)) if len(levels) else -1

    @classmethod
    def build(cls, vectors: np.ndarray, links: int = LINKS, width: int = BUILD_WIDTH) -> Graph:
        n = len(vectors)
        chance = np.random.default_rng(n).random(n)
        levels = np.floor(-np.log(np.maximum(chance, 1e-12)) / np.log(links)).astype(np.int32)
        order = np.argsort(-levels, kind="stable")  # the upper layers first: the entry never changes
        vectors, levels = vectors[order], levels[order]
        most = [2 * links] + [links] * (int(levels[0]) if n else 0)
        flat = [np.full((int((levels >= k).sum()), 2 * m), -1, dtype=np.int32) for k, m in enumerate(most)]
        graph, counts = cls(vectors, levels, flat), [np.zeros(len(f), dtype=np.int64) for f in flat]
        graph.order = order
        for node in range(1, n):
            near = [(graph._distance(vectors[node], 0), 0)]
            for k in range(len(flat) - 1, -1, -1):
                near = graph._walk(vectors[node], near, k, width if k <= levels[node] else 1, node)
                if k > levels[node]:
                    continue
                for other in graph._spread(near, links):
                    for a, b in ((node, other), (other, node)):
                        if counts[k][a] == flat[k].shape[1]:  # full: keep a spread of the closest
                            old = flat[k][a]
                            away = ((vectors[old] - vectors[a]) ** 2).sum(axis=1)
                            kept = graph._spread(sorted(zip(away.tolist(), old.tolist(), strict=True)), most[k])
                            flat[k][a] = -1
                            flat[k][a, : len(kept)] = kept
                            counts[k][a] = len(kept)
                        flat[k][a, counts[k][a]] = b
                        counts[k][a] += 1
        return graph

    def _distance(self, query: np.ndarray, node: int) -> float:
        return float(((self.vectors[node] - query) ** 2).sum())

    def _spread(self, near: list[tuple[float, int]], most: int) -> list[int]:
        """The closest nodes, without those that lie closer to one already chosen."""
        nodes = np.array([i for _, i in near])
        away = np.array([d for d, _ in near])
        rows = self.vectors[nodes]
        norms = (rows**2).sum(axis=1)
        between = norms[:, None] + norms - 2 * rows @ rows.T
        open_, chosen = np.ones(len(near), dtype=bool), []
        while len(chosen) < most and open_.any():
            i = int(np.argmax(open_))
            chosen.append(int(nodes[i]))
            open_ &= between[i] > away
            open_[i] = False
        return chosen

    def _walk(self, query, near, layer: int, width: int, limit: int) -> list[tuple[float, int]]:
        """The ``width`` closest nodes found from ``near``, closest first. Nodes from ``limit`` on don't exist yet."""
        seen = np.zeros(limit + 1, dtype=bool)
        seen[[i for _, i in near]] = True
        ahead = list(near)
        heapq.heapify(ahead)
        best = [(-d, i) for d, i in near]
        heapq.heapify(best)
        lists, vectors = self.flat[layer], self.vectors
        while ahead:
            d, node = heapq.heappop(ahead)
            if len(best) >= width and d > -best[0][0]:
                break
            others = lists[node]
            others = others[others >= 0]
            others = others[~seen[others]]
            if not len(others):
                continue
            seen[others] = True
            away = vectors[others] - query
            away = np.einsum("ij,ij->i", away, away)
            if len(best) >= width:
                closer = away < -best[0][0]
                others, away = others[closer], away[closer]
            for d, i in zip(away.tolist(), others.tolist(), strict=True):
                if len(best) < width:
                    heapq.heappush(best, (-d, i))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, i))
                else:
                    continue
                heapq.heappush(ahead, (d, i))
        return sorted((-d, i) for d, i in best)

    def search(self, query: np.ndarray, k: int, width: int = SEARCH_WIDTH) -> list[int]:
        """Row numbers, closest first."""
        if not len(self.vectors):
            return []
        near = [(self._distance(query, self.entry), self.entry)]
        for layer in range(len(self.flat) - 1, -1, -1):
            near = self._walk(query, near, layer, max(k, width) if layer == 0 else 1, len(self.vectors))
        return [i for _, i in near[:k]]


def usable(vector: Column) -> Column:
    """Whether a vector is present, finite throughout and not zero."""
    values = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, members: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard: its vectors, their ids and the neighbour arrays of every layer.

    ``vectors`` has ``vec_id`` and ``embedding``; unusable vectors are left out.
    Equal vectors share a node that keeps their ``members`` smallest ids, which
    are all that a search for fewer results can return. Vectors of different
    length go to different shards, as no distance between them is defined.
    """
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    first = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    nodes = stored(
        rows.withColumn("_place", first).where(F.col("_place") <= members).groupBy("v").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")),
        "vectors",
    )
    shards = nodes.groupBy(F.size("v").alias("width")).agg(F.ceil(F.count("*") / F.lit(shard_rows)).alias("shards"))

    def build(batch: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(batch["v"])
        graph = Graph.build(points.astype(np.float32))
        row = {
            "width": points.shape[1],
            "shard": int(batch["shard"].iloc[0]),
            "ids": [batch["ids"].iloc[i].tolist() for i in graph.order],
            "vectors": points[graph.order].tobytes(),
            "levels": graph.levels.tobytes(),
            "neighbours": [f.tobytes() for f in graph.flat],
        }
        return pd.DataFrame([row])

    schema = "width int, shard int, ids array<array<long>>, vectors binary, levels binary, neighbours array<binary>"
    placed = nodes.join(shards, F.size("v") == F.col("width")).withColumn(
        "shard", F.pmod(F.xxhash64("v"), "shards").cast("int")
    )
    # A graph takes long to build from few bytes: a fixed number of partitions keeps Spark from joining small ones.
    amount = shards.agg(F.sum("shards")).first()[0] or 1
    spread = placed.repartition(4 * amount, "width", "shard")
    return stored(spread.groupBy("width", "shard").applyInPandas(build, schema), "graphs")


def search(index: DataFrame, queries: DataFrame, k: int, width: int = SEARCH_WIDTH) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found, by Euclidean distance.

    ``queries`` has ``vec_id`` and ``embedding``; a row never finds its own id.
    Blocks of queries are sent to every shard, and each shard returns ``k`` rows
    per query at most. Ties go to the smaller id.
    """
    rows = queries.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    amount = F.greatest(F.lit(1), F.ceil(F.lit(rows.count() / QUERY_ROWS)))
    blocks = (
        rows.groupBy(F.size("v").alias("width"), F.pmod(F.xxhash64("vec_id"), amount).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "v")).alias("queries"))
        .join(index.groupBy("width").agg(F.collect_set("shard").alias("shards")), "width")
        .select("width", F.explode("shards").alias("shard"), "queries")
    )

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                exact = np.frombuffer(row.vectors, dtype=np.float64).reshape(-1, row.width)
                levels = np.frombuffer(row.levels, dtype=np.int32)
                flat = [np.frombuffer(f, dtype=np.int32).reshape(int((levels >= n).sum()), -1) for n, f in enumerate(row.neighbours)]
                graph = Graph(exact.astype(np.float32), levels, flat)
                out = []
                for query in row.queries:
                    point = np.asarray(query["v"])
                    near = graph.search(point.astype(np.float32), k + 1, width)
                    away = np.sqrt(((exact[near] - point) ** 2).sum(axis=1)).tolist()
                    found = sorted((d, i) for d, at in zip(away, near, strict=True) for i in row.ids[at] if i != query["vec_id"])
                    out += [(query["vec_id"], i, d) for d, i in found[:k]]
                yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = blocks.join(index, ["width", "shard"]).mapInPandas(find, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
