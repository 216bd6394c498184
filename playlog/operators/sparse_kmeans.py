"""Euclidean k-means over long, sparse vectors: rows of ``source_id, position, value``.

A row gives one entry of a source's vector; entries without a row are 0. Every
source needs at least one row, if only with value 0. Vectors may have as many
positions as there are tracks or plays.

Most positions of long playlists belong to few sources. K-means needs only
distances, so the part of the vectors at positions that only the
:data:`LONGEST` longest have is turned into as many coordinates as there are such
sources, with the same distances. What is left is narrow: a pass reads one row
per source, adds up the members of each centre and shuffles only these sums.
Fits with different numbers of centres share their passes.

Vectors that stay wide, such as those over millions of tracks, are fitted in
blocks of neighbouring positions. A distance is |x|^2 - 2xc + |c|^2, and each
block knows its share of it: it has all entries that its part of a centre is the
mean of. Then neither a vector nor a centre is ever held in one place; a pass
shuffles one row per source and block and broadcasts the sources' labels.

The vectors are meant to have Euclidean length 0 or 1, as rounding is judged by
that. Distances closer than :data:`SAME` count as equal.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.sources.tables import new_output, remove

PRODUCTS = "source_id long, products array<double>"
SAME = 1e-12
"""Squared distances that differ by less are equal."""
STARTS_PER_CENTRE = 3
"""Sources compared with each other for every start that is needed."""
TOLERANCE = 1e-4
"""A seeded fit ends when a pass lowers the cost by less than this share."""
BLOCKS_PER_CORE = 4
"""Blocks of positions for each core, about equal in entries."""
LONGEST = 1000
"""Sources with the most entries, whose own positions are turned into coordinates."""
PER_TASK = 500_000
"""Entries for which a pass over narrow vectors starts another task, while cores are free."""
NARROW = 2_000_000
"""Numbers in all centres of a pass up to which each task holds them whole."""
CHUNK = 4096
"""Positions whose products are taken at once."""


@dataclass
class Fit:
    """A finished fit; ``labels`` can be read until :meth:`close`."""

    labels: DataFrame  # source_id, cluster, sq_dist
    centres: DataFrame  # position, c0, c1, ...
    k: int
    cost: float
    path: str

    def close(self) -> None:
        remove(self.labels.sparkSession, self.path)


def cached_entries(entries: DataFrame) -> DataFrame:
    """Persist the entries as ``block, source_id, positions, values``, a row per source and block.

    The entries are read twice, first to find the blocks' borders, and are kept
    until then.
    """
    blocks = BLOCKS_PER_CORE * entries.sparkSession.sparkContext.defaultParallelism
    single = entries.where("source_id IS NOT NULL").select("source_id", "position", "value").persist(StorageLevel.MEMORY_AND_DISK)
    ranged = single.repartitionByRange(blocks, "position")
    points = ranged.withColumn("block", F.spark_partition_id()).repartitionById(blocks, "block").groupBy("block", "source_id").agg(
        F.collect_list(F.col("position").cast("long")).alias("positions"), F.collect_list("value").alias("values")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        count = points.count()
    finally:
        single.unpersist()
    if not count:
        points.unpersist()
        raise ValueError("k-means needs at least one point; the input is empty")
    return points


def _single(points: DataFrame) -> DataFrame:
    """The blocks' entries as ``source_id, position, value`` again."""
    return points.selectExpr("source_id", "inline(arrays_zip(positions, values))").toDF("source_id", "position", "value")


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a column of lists, and the size of each list."""
    return (
        np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]),
        np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in column.chunks]),
    )


def _block_means(block: pa.Table, members: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's part of every centre: ``(means, positions, place, values, sizes)``.

    ``means`` has a row per centre and a column per position; ``place`` is the
    column of each entry and ``sizes`` each source's number of entries.
    """
    flat, sizes = _lists(block["positions"])
    values, _ = _lists(block["values"])
    place, positions = pd.factorize(flat)
    clusters, counts = _lists(block["clusters"])
    firsts = np.cumsum(counts) - counts
    sums = np.zeros(len(members) * len(positions))
    for nth in range(counts.max(initial=0)):
        has = counts > nth
        rows = np.repeat(has, sizes)
        cluster = np.repeat(clusters[firsts[has] + nth].astype(np.int64), sizes[has])
        np.add.at(sums, cluster * len(positions) + place[rows], values[rows])
    means = sums.reshape(len(members), -1) / np.array(members, dtype=float)[:, None]
    return means, positions, place, values, sizes


def _with_clusters(points: DataFrame, clusters: DataFrame) -> DataFrame:
    listed = F.coalesce("clusters", F.array().cast("array<int>")).alias("clusters")
    return points.join(F.broadcast(clusters), "source_id", "left").select("block", "source_id", "positions", "values", listed)


def _listed(rows: np.ndarray) -> pa.ListArray:
    """A column of lists, one for each row of the array."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _added(products: DataFrame) -> DataFrame:
    """The sum of each source's arrays, which are all equally long."""

    def totals(bucket: pa.Table) -> pa.Table:
        encoded = bucket["source_id"].combine_chunks().dictionary_encode("encode")
        source = encoded.indices.to_numpy()
        order = np.argsort(source, kind="stable")
        flat, _ = _lists(bucket["products"])
        firsts = np.flatnonzero(np.diff(source[order], prepend=-1))
        found = np.add.reduceat(flat.reshape(len(source), -1)[order], firsts)
        return pa.table([encoded.dictionary, _listed(found)], names=["source_id", "products"])

    buckets = BLOCKS_PER_CORE * products.sparkSession.sparkContext.defaultParallelism
    return products.groupBy(F.pmod(F.xxhash64("source_id"), F.lit(buckets))).applyInArrow(
        lambda _, bucket: totals(bucket), PRODUCTS
    )


def _products(points: DataFrame, clusters: DataFrame, members: list[int], active: list[int]) -> DataFrame:
    """``source_id, products``: each vector's product with itself and with every active centre.

    ``clusters`` lists the centres that a source is a member of. The row without
    a source has the centres' squared norms.
    """

    def shares(block: pa.Table) -> pa.Table:
        means, _, place, values, sizes = _block_means(block, members)
        starts = np.cumsum(sizes) - sizes
        found = np.zeros((len(sizes) + 1, len(active) + 1))
        found[:-1, 0] = np.add.reduceat(values * values, starts)
        for n, j in enumerate(active, 1):
            found[:-1, n] = np.add.reduceat(values * means[j][place], starts)
            found[-1, n] = means[j] @ means[j]
        sources = pa.chunked_array([*block["source_id"].chunks, pa.nulls(1, pa.int64())])
        return pa.table([sources, _listed(found)], names=["source_id", "products"])

    return _added(_with_clusters(points, clusters).groupBy("block").applyInArrow(shares, PRODUCTS))


def _centres(points: DataFrame, clusters: DataFrame, members: list[int]) -> DataFrame:
    """``position, c0, c1, ...``: the means of the listed members."""
    names = [f"c{j}" for j in range(len(members))]

    def parts(block: pa.Table) -> pa.Table:
        means, positions, *_ = _block_means(block, members)
        return pa.table([pa.array(positions), *map(pa.array, means)], names=["position", *names])

    schema = "position long, " + ", ".join(f"{c} double" for c in names)
    return _with_clusters(points, clusters).groupBy("block").applyInArrow(parts, schema)


def _labelled(products: DataFrame, norms: list[float], fits: list[range]) -> DataFrame:
    """``source_id, clusters, sq_dists``: for each fit the nearest centre, the lowest number on a tie."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, _ = _lists(pa.chunked_array([batch["products"]]))
            rows = flat.reshape(batch.num_rows, len(norms) + 1)
            away = rows[:, :1] - 2 * rows[:, 1:] + np.array(norms)
            clusters, least, at = [], [], 0
            for fit in fits:
                own = away[:, at : at + len(fit)]
                least.append(own.min(axis=1))
                clusters.append(fit.start + np.argmax(own <= least[-1][:, None] + SAME, axis=1))
                at += len(fit)
            far = np.stack(least, axis=1)
            columns = [batch["source_id"], _listed(np.stack(clusters, axis=1).astype(np.int32)), _listed(np.where(far > SAME, far, 0.0))]
            yield pa.RecordBatch.from_arrays(columns, names=["source_id", "clusters", "sq_dists"])

    return products.where("source_id IS NOT NULL").mapInArrow(nearest, "source_id long, clusters array<int>, sq_dists array<double>")


def _lloyd(points: DataFrame, starts: list[int], ks: list[int], max_iter: int, tolerance: float | None, keep: bool = False) -> list[Fit | float]:
    """Refine fits of several sizes from the first of the given sources, all in the same passes.

    A fit ends when no label changes, or the cost hardly falls. Returns the
    costs, or with ``keep`` the only fit. Centres are numbered through all fits.
    """
    spark = points.sparkSession
    ends = np.cumsum([len(starts[:k]) for k in ks]).tolist()
    running = fits = [range(a, b) for a, b in zip([0, *ends], ends)]
    first = [(s, [f[i] for f in fits if i < len(f)]) for i, s in enumerate(starts[: max(ks)])]
    clusters = spark.createDataFrame(first, "source_id long, clusters array<int>")
    members, seen, costs, path, left = [1] * ends[-1], {}, {}, None, {}
    for step in range(max_iter + 1):
        new = new_output(spark, "products")
        products = _products(points, clusters, members, [j for f in running for j in f])
        products.write.parquet(new)
        products = spark.read.schema(products.schema).parquet(new)
        labels = _labelled(products, products.where("source_id IS NULL").first()["products"][1:], running)
        stats = labels.selectExpr("source_id", "inline(arrays_zip(clusters, sq_dists))").groupBy("clusters").agg(
            F.count("*"), F.sum("sq_dists"), F.bit_xor(F.xxhash64("source_id"))
        ).collect()
        going = []
        for fit in running:
            found = {cluster: (count, code) for cluster, count, _, code in stats if cluster in fit}
            before, cost = costs.get(fit), sum(s[2] for s in stats if s[0] in fit)
            if found != seen.get(fit) and (tolerance is None or before is None or before - cost > tolerance * before):
                going.append(fit)
            seen[fit], costs[fit] = found, cost
        if not going or step == max_iter:
            break
        for centre in (j for fit in going for j in fit):
            count = next((s[1] for s in stats if s[0] == centre), 0)
            if count:
                members[centre] = count
                left.pop(centre, None)
            elif centre not in left:  # it stays where it is: the mean of those that left
                folder = new_output(spark, "members")
                had = clusters.where(F.array_contains("clusters", centre)).select("source_id", F.lit(centre).alias("centre"))
                had.write.parquet(folder)
                left[centre] = spark.read.schema(had.schema).parquet(folder)
        if path:
            remove(spark, path)
        path, clusters = new, labels.select("source_id", "clusters")
        if going != running:
            wanted = [j for fit in going for j in fit]
            clusters = clusters.select("source_id", F.filter("clusters", lambda c: c.isin(wanted)).alias("clusters"))
        running = going
        old = [had for centre, had in left.items() if any(centre in fit for fit in running)]
        if old:
            old = reduce(DataFrame.unionByName, old).groupBy("source_id").agg(F.collect_list("centre").alias("old"))
            both = F.concat("clusters", F.coalesce("old", F.array().cast("array<int>")))
            clusters = clusters.join(old, "source_id", "left").select("source_id", both.alias("clusters"))
    result = [costs[fit] for fit in fits]
    if keep:
        centres, folder = _centres(points, clusters, members), new_output(spark, "centres")
        centres.write.parquet(folder)
        single = labels.selectExpr("source_id", "clusters[0] AS cluster", "sq_dists[0] AS sq_dist")
        result = [Fit(single, spark.read.schema(centres.schema).parquet(folder), ends[-1], *result, new)]
    else:
        remove(spark, new)
    if path:
        remove(spark, path)
    return result


def _shared_places(block: pa.Table, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(place, shared, sizes)``: each entry's place among the block's positions, and which of these other sources have too."""
    flat, sizes = _lists(block["positions"])
    place, positions = pd.factorize(flat)
    shared = np.zeros(len(positions), dtype=bool)
    shared[place[np.repeat(~np.isin(block["source_id"].to_numpy(), longest), sizes)]] = True
    return place, shared, sizes


def _own_coordinates(points: DataFrame, longest: np.ndarray) -> np.ndarray:
    """A row for each of the longest sources, as far apart as their entries at positions that no other source has."""

    def products(block: pa.Table) -> pa.Table:
        place, shared, sizes = _shared_places(block, longest)
        own = ~shared[place]
        column = (np.cumsum(~shared) - 1)[place[own]]
        order = np.argsort(column, kind="stable")
        column = column[order]
        source = np.repeat(np.searchsorted(longest, block["source_id"].to_numpy()), sizes)[own][order]
        values = _lists(block["values"])[0][own][order]
        found = np.zeros((len(longest), len(longest)))
        ends = np.searchsorted(column, np.arange(0, np.count_nonzero(~shared) + CHUNK, CHUNK))
        for n, (a, b) in enumerate(zip(ends, ends[1:])):
            who, row = np.unique(source[a:b], return_inverse=True)
            part = np.zeros((len(who), CHUNK))
            part[row, column[a:b] - n * CHUNK] = values[a:b]
            found[np.ix_(who, who)] += part @ part.T
        some = found.any(axis=1)
        return pa.table([pa.array(longest[some]), _listed(found[some])], names=["source_id", "products"])

    rows = _added(points.groupBy("block").applyInArrow(products, PRODUCTS)).toArrow()
    total = np.zeros((len(longest), len(longest)))
    if rows.num_rows:
        total[np.searchsorted(longest, rows["source_id"].to_numpy())] = _lists(rows["products"])[0].reshape(rows.num_rows, -1)
    squares, axes = np.linalg.eigh(total)
    kept = squares > 1e-15 * max(squares[-1], 1)
    kept[-1] = True  # every source keeps an entry
    return axes[:, kept] * np.sqrt(np.maximum(squares[kept], 0))


def _narrow(points: DataFrame, centres: int) -> tuple[DataFrame, int] | None:
    """Persisted ``source_id, positions, values`` with the same distances in few positions, and their number.

    None if so many centres would still be too large.
    """
    spark = points.sparkSession
    size = F.sum(F.size("positions"))
    sizes = points.groupBy("source_id").agg(size.alias("size"))
    longest = np.sort([r[0] for r in sizes.orderBy(F.desc("size"), "source_id").limit(LONGEST).collect()])

    def count(block: pa.Table) -> pa.Table:
        _, shared, _ = _shared_places(block, longest)
        return pa.table([block["block"][:1], pa.array([np.count_nonzero(shared)])], names=["block", "count"])

    counts = dict(sorted(points.groupBy("block").applyInArrow(count, "block int, count long").collect()))
    width = sum(counts.values())
    if (width + len(longest)) * centres > NARROW:
        return None
    starts = dict(zip(counts, np.cumsum([0, *counts.values()]).tolist()))

    def common(block: pa.Table) -> pa.Table:
        place, shared, sizes = _shared_places(block, longest)
        kept = shared[place]
        ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(sizes)])].astype(np.int32)
        column = starts[block["block"][0].as_py()] + np.cumsum(shared) - 1
        lists = [pa.ListArray.from_arrays(ends, x) for x in (column[place[kept]], _lists(block["values"])[0][kept])]
        return pa.table([block["source_id"], *lists], names=["source_id", "positions", "values"])

    own = _own_coordinates(points, longest)
    places = np.tile(np.arange(width, width + own.shape[1]), (len(longest), 1))
    added = pa.table([pa.array(longest), _listed(places), _listed(own)], names=["source_id", "positions", "values"])
    schema = "source_id long, positions array<long>, values array<double>"
    both = points.groupBy("block").applyInArrow(common, schema).unionByName(spark.createDataFrame(added, schema))
    tasks = min(spark.sparkContext.defaultParallelism, 1 + points.agg(size).first()[0] // PER_TASK)
    whole = both.repartition(tasks, "source_id").groupBy("source_id").agg(
        *(F.flatten(F.collect_list(c)).alias(c) for c in ("positions", "values"))
    )
    return whole.persist(StorageLevel.MEMORY_AND_DISK), width + own.shape[1]


def _packed(vectors: DataFrame) -> DataFrame:
    """Persist ``source_id, positions, values`` with each list as bytes, which every pass reads as they are."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch["source_id"]]
            for name, kind in (("positions", np.int32), ("values", np.float64)):
                flat, sizes = _lists(pa.chunked_array([batch[name]]))
                columns.append(pa.array([x.tobytes() for x in np.split(flat.astype(kind), np.cumsum(sizes)[:-1])], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=["source_id", "positions", "values"])

    packed = vectors.mapInArrow(pack, "source_id long, positions binary, values binary").persist(StorageLevel.MEMORY_AND_DISK)
    packed.count()
    return packed


def _unpacked(column: pa.BinaryArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`_lists` for lists kept as bytes."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data[ends[0] : ends[-1]], kind), np.diff(ends) // np.dtype(kind).itemsize


def _dense(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """``(source ids, vectors)`` of a few packed sources at a time."""
    step = max(1, NARROW // width)
    for rows in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
        columns, sizes = _unpacked(rows["positions"], np.int32)
        vectors = np.zeros((rows.num_rows, width))
        vectors[np.repeat(np.arange(rows.num_rows), sizes), columns] = _unpacked(rows["values"], np.float64)[0]
        yield rows["source_id"], vectors


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centre, the lowest number on a tie, and its squared distance."""
    away = np.einsum("ij,ij->i", vectors, vectors)[:, None] - 2 * vectors @ centres.T + (centres**2).sum(axis=1)
    least = away.min(axis=1)
    return np.argmax(away <= least[:, None] + SAME, axis=1), np.where(least > SAME, least, 0.0)


def _member_sums(vectors: DataFrame, fits: list[np.ndarray], tasks: int) -> list[np.ndarray]:
    """For each fit a row per centre: its members, their squared distances and the sum of their vectors."""
    context = vectors.sparkSession.sparkContext
    shared, width = context.broadcast(fits), fits[0].shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros((len(centres), width + 2)) for centres in shared.value]
        for batch in batches:
            for _, rows in _dense(batch, width):
                for total, centres in zip(found, shared.value):
                    cluster, away = _nearest(rows, centres)
                    member = (cluster == np.arange(len(centres))[:, None]).astype(float)
                    total += np.column_stack([member.sum(axis=1), member @ away, member @ rows])
        found = np.concatenate(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), _listed(found)], names=["source_id", "products"])

    parts = vectors.mapInArrow(sums, PRODUCTS)
    rows = (parts if tasks == 1 else _added(parts)).toArrow()
    shared.unpersist()
    flat = _lists(rows["products"])[0].reshape(rows.num_rows, -1)
    return np.split(flat[np.argsort(rows["source_id"].to_numpy())], np.cumsum([len(c) for c in fits])[:-1])


def _labels(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """``source_id, cluster, sq_dist`` of every source."""
    shared, width = vectors.sparkSession.sparkContext.broadcast(centres), centres.shape[1]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sources, rows in _dense(batch, width):
                cluster, away = _nearest(rows, shared.value)
                yield pa.RecordBatch.from_arrays([sources, pa.array(cluster.astype(np.int32)), pa.array(away)], names=["source_id", "cluster", "sq_dist"])

    return vectors.mapInArrow(label, "source_id long, cluster int, sq_dist double")


def _refine(points: DataFrame, starts: list[int], ks: list[int], max_iter: int, tolerance: float | None, keep: bool = False) -> list[Fit | float]:
    """As :func:`_lloyd`, which it leaves the fits to whose centres are too large to hold."""
    narrow = _narrow(points, sum(len(starts[:k]) for k in ks))
    if narrow is None:
        return _lloyd(points, starts, ks, max_iter, tolerance, keep)
    vectors, width = _packed(narrow[0]), narrow[1]
    narrow[0].unpersist()
    try:
        tasks = vectors.rdd.getNumPartitions()
        chosen = vectors.where(F.col("source_id").isin(starts)).toArrow().combine_chunks()
        found = {s.as_py(): row for batch in chosen.to_batches() for ids, rows in _dense(batch, width) for s, row in zip(ids, rows)}
        fits = [np.array([found[s] for s in starts[:k]]) for k in ks]
        # Centres that the members of each centre were nearest to; at first a centre is its start.
        made, members = [None] * len(fits[0]), [1] * len(fits[0])
        costs, running = [None] * len(ks), list(range(len(ks)))
        for step in range(max_iter + 1):
            going = []
            for n, sums in zip(running, _member_sums(vectors, [fits[n] for n in running], tasks)):
                count, before, cost = sums[:, 0], costs[n], float(sums[:, 1].sum())
                moved = np.where(count[:, None] > 0, sums[:, 2:] / np.maximum(count, 1)[:, None], fits[n])
                costs[n] = cost
                falls = tolerance is None or before is None or before - cost > tolerance * before
                if step < max_iter and falls and np.abs(moved - fits[n]).max() > SAME:
                    going.append(n)
                    if keep:
                        made = [fits[n] if c else m for c, m in zip(count, made)]
                        members = [int(c) or m for c, m in zip(count, members)]
                    fits[n] = moved
            running = going
            if not running:
                break
        return [_written(points, vectors, fits[0], starts, made, members, costs[0])] if keep else costs
    finally:
        vectors.unpersist()


def _written(
    points: DataFrame, vectors: DataFrame, centres: np.ndarray, starts: list[int],
    made: list[np.ndarray | None], members: list[int], cost: float,
) -> Fit:
    """The fit with its labels and, over all positions, its centres: the means of their members."""
    spark = points.sparkSession
    path, folder = new_output(spark, "labels"), new_output(spark, "centres")
    labels = _labels(vectors, centres)
    labels.write.parquet(path)
    first = [(s, j) for j, (s, m) in enumerate(zip(starts, made)) if m is None]
    had = [spark.createDataFrame(first, "source_id long, cluster int")]
    for old in {id(m): m for m in made if m is not None}.values():
        of = [j for j, m in enumerate(made) if m is old]
        had.append(_labels(vectors, old).where(F.col("cluster").isin(of)).select("source_id", "cluster"))
    clusters = reduce(DataFrame.unionByName, had).groupBy("source_id").agg(F.collect_list("cluster").alias("clusters"))
    means = _centres(points, clusters, members)
    means.write.parquet(folder)
    return Fit(spark.read.schema(labels.schema).parquet(path), spark.read.schema(means.schema).parquet(folder), len(centres), cost, path)


def reproducible_starts(points: DataFrame, k: int) -> list[int]:
    """The k sources with the smallest lower-case hex MD5 of their decimal id."""
    sources = points.select("source_id").distinct()
    return [r[0] for r in sources.orderBy(F.md5(F.col("source_id").cast("string")), "source_id").limit(k).collect()]


def seeded_starts(points: DataFrame, k: int, seed: int = 42) -> list[int]:
    """Up to k sources with different vectors, spread out.

    A few random sources with different vectors for each start are compared
    with each other; each start is then drawn with a chance in proportion to its
    squared distance from those before. The first starts of a larger k are those
    of a smaller one if ``k`` is cut afterwards.
    """
    rounded = F.round(F.col("value") * 1e9).cast("long")
    same = _single(points).where(rounded != 0).groupBy("source_id").agg(F.bit_xor(F.xxhash64("position", rounded)).alias("code"))
    every = points.select("source_id").distinct().join(same, "source_id", "left")
    different = every.groupBy("code").agg(F.min("source_id").alias("source_id"))
    drawn = different.orderBy(F.xxhash64(F.lit(seed), "source_id"), "source_id").limit(STARTS_PER_CENTRE * k).select("source_id")
    ids = [r[0] for r in drawn.collect()]
    chosen = _single(points.where(F.col("source_id").isin(ids)))
    pairs = chosen.join(chosen.select("position", F.col("source_id").alias("other"), F.col("value").alias("theirs")), "position")
    dots = {(a, b): dot for a, b, dot in pairs.groupBy("source_id", "other").agg(F.sum(F.col("value") * F.col("theirs"))).collect()}

    def away(a: int, b: int) -> float:
        distance = dots[a, a] + dots[b, b] - 2 * dots.get((a, b), 0.0)
        return distance if distance > SAME else 0.0

    chance = random.Random(seed)
    starts = ids[:1]
    left = {i: away(i, ids[0]) for i in ids}
    while len(starts) < k and any(left.values()):
        starts.append(chance.choices(list(left), list(left.values()))[0])
        left = {i: min(d, away(i, starts[-1])) for i, d in left.items()}
    return starts


def fit(
    points: DataFrame, k: int = 8, max_iter: int = 100, seed: int = 42,
    reproducible: bool = False, starts: list[int] | None = None,
) -> Fit:
    """Fit on the result of :func:`cached_entries`.

    There are fewer centres where there are fewer different vectors. With
    ``reproducible`` the start follows :func:`reproducible_starts` and the fit
    ends only when no label changes. ``starts`` are sources to start from
    instead.
    """
    if starts is None:
        starts = reproducible_starts(points, k) if reproducible else seeded_starts(points, k, seed)
    return _refine(points, starts, [k], max_iter, None if reproducible else TOLERANCE, keep=True)[0]


def costs(points: DataFrame, ks: Iterable[int], reproducible: bool = False, max_iter: int = 100, seed: int = 42) -> dict[int, float]:
    """Cost of a fit for each k; all fits share their passes and the choice of starts."""
    ks = list(ks)
    starts = reproducible_starts(points, max(ks)) if reproducible else seeded_starts(points, max(ks), seed)
    return dict(zip(ks, _refine(points, starts, ks, max_iter, None if reproducible else TOLERANCE)))


def dense_centres(fitted: Fit) -> DataFrame:
    """``cluster, center``: every centre as one array over all positions, which must have no gaps."""
    each = F.posexplode(F.array(*(F.col(f"c{j}") for j in range(fitted.k)))).alias("cluster", "value")
    listed = F.array_sort(F.collect_list(F.struct("position", "value")))
    return fitted.centres.select("position", each).groupBy("cluster").agg(
        F.transform(listed, lambda e: e["value"]).alias("center")
    )
