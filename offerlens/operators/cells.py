"""Partition index vectors into cells.

``assign_cells`` runs MLlib k-means over all vectors.  Run until it settles, every
vector sits in the cell whose centroid, the mean of the cell's members, is
nearest.  Only the centroids (at most ``cells`` x width values) travel to the
driver and back.  Searches use the cells of ``cell_index`` instead, which need not
settle and grow with the index.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.session import checkpoint_root

DEFAULT_CELLS = 64
KMEANS_SEED = 17
# Iterations that give good cells for a search.
SEARCH_ITERATIONS = 20
# Iterations after which cells that must settle count as failed.
SETTLE_ITERATIONS = 2000
# Cells are settled when no centroid moves further than this.
SETTLED_MOVE = 1e-9


def assign_cells(vectors: DataFrame, cells: int = DEFAULT_CELLS, seed: int = KMEANS_SEED,
                 settled: bool = False, max_iter: int | None = None
                 ) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """``(offer_id, embedding, cell)`` plus the cell ids and centroids.

    With ``settled``, k-means runs until no centroid moves, and raises an error if
    ``max_iter`` iterations are not enough.  No vectors give no cells.
    """
    checkpoint_root(vectors.sparkSession)
    data = vectors.select("offer_id", "embedding",
                          array_to_vector(F.col("embedding")).alias("features"))
    distinct = data.select(F.xxhash64("embedding")).distinct().count()
    if not distinct:
        none = vectors.select("offer_id", "embedding", F.lit(0).alias("cell"))
        return none, np.zeros(0, np.int64), np.zeros((0, 1))
    limit = max_iter or (SETTLE_ITERATIONS if settled else SEARCH_ITERATIONS)
    # equal vectors count by weight, so the starting centroids all differ
    weighted = data.groupBy("embedding").agg(F.count("*").cast("double").alias("copies")) \
        .withColumn("features", array_to_vector("embedding"))
    model = KMeans(k=min(cells, distinct), seed=seed, maxIter=limit, tol=SETTLED_MOVE,
                   initMode="random", weightCol="copies", featuresCol="features",
                   predictionCol="cell").fit(weighted)
    if settled and model.summary.numIter >= limit:
        raise RuntimeError(f"cells still move after {limit} iterations")
    centroids = np.array(model.clusterCenters(), dtype=np.float64)
    assigned = model.transform(data).select("offer_id", "embedding", F.col("cell").cast("int"))
    return assigned.checkpoint(), np.arange(len(centroids)), centroids
