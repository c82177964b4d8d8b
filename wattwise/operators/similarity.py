"""Meters whose typical day looks alike.

The index puts every load shape into the cell of its nearest centre.  A meter then looks for neighbours in the
cells nearest to it, where distances are exact.  Few meters make one cell, and the result is exact as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattwise.operators.master import METER

BLOCK = 2000


def _centres(shapes: DataFrame, cells: int, sample: int, seed: int) -> np.ndarray:
    """Centres of ``cells`` cells, learned from about ``sample`` of the shapes."""
    share = min(1.0, sample / shapes.count())
    known = shapes.filter(F.pmod(F.xxhash64(METER, F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))
    model = KMeans(k=cells, seed=seed, maxIter=10, featuresCol="v").fit(known.select(array_to_vector("shares").alias("v")))
    return np.array(model.clusterCenters())


def similar_meters(shapes: DataFrame, k: int = 10, cell_size: int = 5000, visits: int = 12, sample: int = 50_000, seed: int = 7) -> DataFrame:
    """The ``k`` meters nearest to each meter by the distance between their load shapes.

    Args:
        shapes: ``meter_point_id, shares`` (see ``daily_load_shapes``), read several times, so pass stored ones.
        cell_size: meters in a cell on average.  More in a cell take more comparisons but miss fewer neighbours.
        visits: nearest cells in which each meter looks for neighbours.
        sample: shapes from which the cells' centres are learned.  All shapes are put into cells.

    Returns ``meter_point_id, rank, neighbour_id, distance``; equal distances are ordered by ``neighbour_id``.
    A cell that many alike meters fill is compared block by block in several tasks.
    """
    n = shapes.count()
    cells = max(1, n // cell_size)
    centres = _centres(shapes, cells, sample, seed) if cells > 1 else np.zeros((1, 1))
    visits = min(visits, len(centres))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.stack(batch["shares"]) if len(centres) > 1 and len(batch) else np.zeros((len(batch), 1))
            distances = (centres**2).sum(1) - 2 * points @ centres.T
            yield batch.assign(cells=list(np.argsort(distances, axis=1, kind="stable")[:, :visits].astype(np.int32)))

    placed = shapes.select(METER, "shares").mapInPandas(place, f"{METER} bigint, shares array<double>, cells array<int>")
    # A large cell is held in blocks of members.  Its visitors are split as often, and each meets every block.
    sizes = placed.groupBy(F.col("cells")[0].alias("cell")).agg(F.ceil(F.count(F.lit(1)) / (2 * cell_size)).cast("int").alias("blocks"))
    own_block, every_block = F.pmod(F.xxhash64(METER), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = placed.withColumn("cell", F.col("cells")[0]).join(F.broadcast(sizes), "cell").select(
        "cell", own_block.alias("block"), every_block.alias("part"), F.col(METER).alias("neighbour_id"), F.col("shares").alias("shape"))
    visitors = placed.select(METER, "shares", F.explode("cells").alias("cell")).join(F.broadcast(sizes), "cell").select(
        "cell", every_block.alias("block"), own_block.alias("part"), METER, "shares")

    def nearest(visiting: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        ids, points = held["neighbour_id"].to_numpy(), np.stack(held["shape"]) if len(held) else np.zeros((0, 1))
        found = []
        for at in range(0, len(visiting) if len(held) else 0, BLOCK):
            own = visiting[METER].to_numpy()[at:at + BLOCK]
            mine = np.stack(visiting["shares"].iloc[at:at + BLOCK])
            rough = (mine**2).sum(1)[:, None] + (points**2).sum(1) - 2 * mine @ points.T
            rough[own[:, None] == ids] = np.inf
            # The rough distances choose somewhat more than needed; differences then give exact ones.
            chosen = np.argpartition(rough, min(2 * k, len(ids)) - 1, axis=1)[:, :2 * k]
            exact = np.sqrt(((mine[:, None] - points[chosen])**2).sum(2))
            exact[own[:, None] == ids[chosen]] = np.inf
            order = np.lexsort((ids[chosen], exact), axis=1)[:, :k]
            rows = np.arange(len(own))[:, None]
            found.append(pd.DataFrame({METER: np.repeat(own, order.shape[1]), "neighbour_id": ids[chosen][rows, order].ravel(),
                                       "distance": exact[rows, order].ravel()}))
        out = pd.concat(found) if found else pd.DataFrame({METER: [], "neighbour_id": [], "distance": []})
        return out[np.isfinite(out["distance"])]

    candidates = visitors.groupBy("cell", "block", "part").cogroup(members.groupBy("cell", "block", "part")).applyInPandas(
        nearest, f"{METER} bigint, neighbour_id bigint, distance double")
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy(METER).orderBy("distance", "neighbour_id")))
    return ranked.filter(F.col("rank") <= k).select(METER, "rank", "neighbour_id", "distance")
