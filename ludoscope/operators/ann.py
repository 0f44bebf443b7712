"""Approximate nearest neighbours over label sets: an inverted-file (IVF) index.

Candidates are clustered with Spark ML k-means under cosine distance on the
same vectors the exact similarity uses (label indicators plus score).  Each
candidate is stored in its three nearest clusters and each seed probes the few
clusters whose centroids are nearest to it, and only those
(seed, cluster) cells are scored, exactly, by the block kernel of
``similarity``.  There are about sqrt(n) clusters and the number of probes is
fixed, so the work per seed grows with sqrt(n) instead of n.  Labels are hashed
into a fixed number of features, so every label counts however many there are.
Seeds whose probes return fewer than k candidates
are scored exactly against all candidates, so no seed gets fewer rows than
the exact job.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludoscope.operators.similarity import top_similar

from ludoscope.session import ship_package

LABEL_FEATURES = 4096
PROBES = 8
# Each candidate is stored in its nearest clusters (soft assignment).
CANDIDATE_HOMES = 3


def _probe_udf(vocab: list, centroids: np.ndarray, n_probe: int):
    index = {label: i for i, label in enumerate(vocab)}
    norms = np.linalg.norm(centroids, axis=1)
    unit = np.divide(centroids, norms[:, None], out=np.zeros_like(centroids), where=norms[:, None] > 0)
    width = len(vocab)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def probes(labels: pd.Series, score: pd.Series) -> pd.Series:
        x = np.zeros((len(labels), width + 1))
        for r, ls in enumerate(labels):
            if ls is not None:
                for label in ls:
                    i = index.get(label)
                    if i is not None:
                        x[r, i] = 1.0
        x[:, width] = score.to_numpy(dtype=np.float64)
        sims = x @ unit.T
        order = np.argsort(-sims, axis=1, kind="stable")[:, :n_probe]
        return pd.Series([row.astype(np.int32).tolist() for row in order])

    return probes


def with_terms(df: DataFrame) -> DataFrame:
    """Add ``terms``: the feature of each label."""
    labels = F.coalesce("labels", F.array().cast("array<string>"))
    return df.withColumn("terms", F.transform(labels, lambda label: F.pmod(
        F.xxhash64(label), F.lit(LABEL_FEATURES)).cast("string")))


def approx_top_similar(seeds: DataFrame, candidates: DataFrame, k: int = 5,
                       n_probe: int = PROBES, seed: int = 7) -> DataFrame:
    """Per seed, k similar candidates found through an IVF index; exact similarities.

    ``candidates`` should be materialised: k-means reads it once per iteration.
    A seed probes its ``n_probe`` nearest clusters, and each candidate is stored in
    its three nearest clusters.
    """
    ship_package(seeds.sparkSession)
    n_cands = candidates.count()
    if n_cands == 0:
        return top_similar(seeds, candidates, k)
    clusters = max(1, round(math.sqrt(n_cands)))
    termed = with_terms(candidates)
    vectorizer = CountVectorizer(inputCol="terms", outputCol="lv", binary=True,
                                 vocabSize=LABEL_FEATURES).fit(termed)
    assembled = VectorAssembler(inputCols=["lv", "score"], outputCol="features").transform(
        vectorizer.transform(termed))
    model = KMeans(k=clusters, distanceMeasure="cosine", seed=seed, maxIter=20,
                   featuresCol="features", predictionCol="cluster").fit(assembled)
    centroids = np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    vocab = list(vectorizer.vocabulary)
    homes = _probe_udf(vocab, centroids, min(CANDIDATE_HOMES, len(centroids)))
    cand_cells = termed.select("item_id", "labels", "score",
                               F.explode(homes("terms", "score")).alias("cluster"))
    probes = _probe_udf(vocab, centroids, min(n_probe, len(centroids)))
    seed_cells = with_terms(seeds).select("seed_id", "labels", "score",
                                          F.explode(probes("terms", "score")).alias("cluster"))
    found = top_similar(seed_cells, cand_cells, k, group="cluster")
    # Seeds whose probed clusters held too few candidates are scored exactly.
    wanted = seeds.select("seed_id").join(
        candidates.select(F.col("item_id").alias("seed_id"), F.lit(1).alias("_self")), "seed_id", "left"
    ).select("seed_id", F.least(F.lit(k), F.lit(n_cands) - F.coalesce("_self", F.lit(0))).alias("want"))
    got = found.groupBy("seed_id").agg(F.count(F.lit(1)).alias("got"))
    short = (wanted.join(got, "seed_id", "left")
             .where(F.coalesce("got", F.lit(0)) < F.col("want")).select("seed_id"))
    exact = top_similar(seeds.join(short, "seed_id", "left_semi"), candidates, k)
    return found.join(short, "seed_id", "left_anti").unionByName(exact)
