"""Exact nearest neighbours among many points, searched cell by cell.

A sample of the points are pivots, and every point belongs to the cell of its nearest pivot. A
query first searches its own cell. The distance of what it finds there rules out each cell that
can't hold anything nearer, and the query searches the others. Cells are cut into blocks of
points and tiles of queries, so that no task holds more than one of each, however full a cell is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.session import materialize

POINTS_PER_CELL = 2_000
# The pivots go to every task, so their number is bounded.
MAX_CELLS = 1_024
POINTS_PER_BLOCK = 8_192
QUERIES_PER_TILE = 2_048


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of each row of ``a`` to each row of ``b``; fast, right up to rounding."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _place(points: DataFrame, axes: list[str], pivots: np.ndarray) -> DataFrame:
    """Add each point's ``cell`` and its distance ``to_pivot``."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            away = _distances(batch[axes].to_numpy(), pivots)
            cell = away.argmin(1)
            yield batch.assign(cell=cell, to_pivot=away[np.arange(len(batch)), cell])

    return points.mapInPandas(place, f"{_ddl(points)}, cell int, to_pivot double")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _with_own_cells(queries: DataFrame, axes: list[str], pivots: np.ndarray, sizes: np.ndarray, k: int) -> DataFrame:
    """Add the cells that each query searches first, ``own``: the nearest ones that together hold ``k`` points."""
    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            order = _distances(batch[axes].to_numpy(), pivots).argsort(1, kind="stable")
            before = sizes[order].cumsum(1) - sizes[order]
            yield batch.assign(own=[cells[few] for cells, few in zip(order, (before < k) & (sizes[order] > 0))])

    return queries.mapInPandas(own, f"{_ddl(queries)}, own array<int>")


def _other_cells(queries: DataFrame, axes: list[str], pivots: np.ndarray, sizes: np.ndarray, radii: np.ndarray) -> DataFrame:
    """A row for each query and further ``cell`` that may hold a point nearer than its ``reach``."""
    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            away = _distances(batch[axes].to_numpy(), pivots)
            # A point is no further from its own pivot than the cell's radius, or than from any other pivot.
            least = np.maximum(away - radii, (away - away.min(1)[:, None]) / 2)
            wanted = (sizes > 0) & (least - 1e-6 * (1 + away) < batch["reach"].to_numpy()[:, None])  # less a little for rounding
            for row, cells in zip(wanted, batch["own"]):
                row[cells] = False
            row, cell = np.nonzero(wanted)
            yield batch[kept].iloc[row].assign(cell=cell)

    kept = [c for c in queries.columns if c not in ("own", "reach")]
    return queries.mapInPandas(others, f"{_ddl(queries.select(kept))}, cell int")


def _search(queries: DataFrame, points: DataFrame, query_id: str, point_id: str, axes: list[str], blocks: DataFrame, k: int) -> DataFrame:
    """The ``k`` points nearest to each query within each block of the cells that it names."""
    tiles = queries.groupBy("cell").agg(F.ceil(F.count("*") / QUERIES_PER_TILE).cast("int").alias("tiles"))
    share = lambda key, parts: F.pmod(F.xxhash64(key), F.col(parts)).cast("int")
    asked = queries.join(tiles, "cell").join(blocks, "cell").select(
        query_id, *axes, "cell", share(query_id, "tiles").alias("tile"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    held = points.join(tiles, "cell").join(blocks, "cell").select(
        point_id, *axes, "cell", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), share(point_id, "blocks").alias("block"))

    def nearest(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        a, b = asked[axes].to_numpy(), held[axes].to_numpy()
        n = min(k, len(b)) if len(a) else 0
        found = _distances(a, b).argpartition(n - 1, 1)[:, :n] if n else np.empty((len(a), 0), int)
        row, at = np.repeat(np.arange(len(a)), n), found.ravel()
        return pd.DataFrame({query_id: asked[query_id].to_numpy()[row], point_id: held[point_id].to_numpy()[at],
                             "distance": np.sqrt(((a[row] - b[at]) ** 2).sum(1))})

    schema = f"{_ddl(asked.select(query_id))}, {_ddl(held.select(point_id))}, distance double"
    keys = ["cell", "tile", "block"]
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(nearest, schema)


def nearest_points(queries: DataFrame, points: DataFrame, query_id: str, point_id: str, axes: list[str], k: int, folder: str,
                   points_per_cell: int = POINTS_PER_CELL) -> DataFrame:
    """The ``k`` nearest of ``points`` for each query: both ids, ``position`` from 1 and ``distance``.

    Both tables have unique ids and finite ``axes``. There are fewer rows with fewer points.
    ``folder`` is a new one, for tables that several steps read.
    """
    queries, points = queries.select(query_id, *axes), points.select(point_id, *axes)
    cells = min(MAX_CELLS, -(-points.count() // points_per_cell))
    sample = points.orderBy(F.xxhash64(point_id), point_id).limit(cells).select(*axes).toPandas()
    if sample.empty:
        return queries.sparkSession.createDataFrame([], f"{_ddl(queries.select(query_id))}, {_ddl(points.select(point_id))}, position int, distance double")
    pivots = sample.to_numpy()
    points = materialize(_place(points, axes, pivots), f"{folder}/points")
    sizes, radii = np.zeros(cells, int), np.zeros(cells)
    for r in points.groupBy("cell").agg(F.count("*").alias("n"), F.max("to_pivot").alias("radius")).collect():
        sizes[r.cell], radii[r.cell] = r.n, r.radius
    blocks = points.groupBy("cell").agg(F.ceil(F.count("*") / POINTS_PER_BLOCK).cast("int").alias("blocks"))

    search = lambda asked: _search(asked, points, query_id, point_id, axes, blocks, k)
    queries = materialize(_with_own_cells(queries, axes, pivots, sizes, k), f"{folder}/queries")
    near = materialize(search(queries.withColumn("cell", F.explode("own"))), f"{folder}/near")
    by_distance = Window.partitionBy(query_id).orderBy("distance", point_id)
    ranked = lambda found: found.withColumn("position", F.row_number().over(by_distance)).where(F.col("position") <= k)
    reach = ranked(near).groupBy(query_id).agg(F.max("distance").alias("reach"))
    far = search(_other_cells(queries.join(reach, query_id), axes, pivots, sizes, radii))
    return ranked(near.unionByName(far)).select(query_id, point_id, "position", "distance")
