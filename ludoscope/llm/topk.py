"""Exact top-k search by inner product over all vectors.

Vectors are kept in blocks as postings: for every term the rows that hold it
and their weights.  A query row adds, term after term, its weight times those
postings to a dense array with one score for each row of the block.  The k best
of each block are found by partition selection and merged.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludoscope.session import ensure_checkpoint_dir, ship_package

#: Vectors in a block of candidates, and queries that are scored together.
BLOCK_ROWS = 8192
QUERY_ROWS = 512


def build_postings(vectors: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and weights of every term, for vectors that may differ in length."""
    width = max((len(v) for v in vectors), default=0)
    dense = np.zeros((width, len(vectors)), np.int64)
    for row, v in enumerate(vectors):
        dense[:len(v), row] = v
    return [(rows := np.flatnonzero(line), line[rows]) for line in dense]


def score_rows(queries: list[np.ndarray], postings, n_rows: int) -> np.ndarray:
    """Scores of every query (row) with every vector of the block (column)."""
    scores = np.zeros((len(queries), n_rows), np.int64)
    for array, query in zip(scores, queries):
        for term in np.flatnonzero(query[:len(postings)]):
            rows, weights = postings[term]
            if len(rows) == n_rows:
                array += query[term] * weights
            else:
                array[rows] += query[term] * weights
    return scores


def select_top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def quantise(vector, scale: float) -> np.ndarray | None:
    """``floor(scale * x)`` of every component, or None if one is null or not finite."""
    if vector is None:
        return None
    values = np.array([np.nan if x is None else x for x in vector], np.float64)
    if not np.isfinite(values).all():
        return None
    return np.clip(np.floor(values * scale), -2.0 ** 62, 2.0 ** 62).astype(np.int64)


def search_top_k(vectors: DataFrame, is_query, k: int = 10, scale: float = 1024.0,
                 key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k best matches of each query row.

    ``is_query`` maps an array of ids to a mask.  All rows but the query's own
    are candidates, repeated ids included.  Rows without an id and vectors that
    are null or hold a null or non-finite component take no part.  Shorter
    vectors count as zero beyond their end; sums beyond 64 bits wrap around.
    With fewer than k candidates all are returned.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)

    def pack(rows: list, size: int):
        for start in range(0, len(rows), size):
            yield pickle.dumps(rows[start:start + size])

    def to_blocks(batches):
        held = []
        for batch in batches:
            for row, vec_id, vector_ in zip(batch["row"], batch["id"], batch["vector"]):
                values = quantise(vector_, scale)
                if values is not None:
                    held.append((row, vec_id, values))
            while len(held) >= BLOCK_ROWS:
                yield pd.DataFrame({"block": list(pack(held[:BLOCK_ROWS], BLOCK_ROWS))})
                held = held[BLOCK_ROWS:]
        yield pd.DataFrame({"block": list(pack(held, BLOCK_ROWS))}, dtype=object)

    def to_queries(batches):
        held = []
        for batch in batches:
            for block in batch["block"]:
                rows = pickle.loads(block)
                mask = is_query(np.array([r[1] for r in rows], np.int64))
                held += [r for r, chosen in zip(rows, mask) if chosen]
        yield pd.DataFrame({"queries": list(pack(held, QUERY_ROWS))}, dtype=object)

    def score(batches):
        for batch in batches:
            for block, queries in zip(batch["block"], batch["queries"]):
                rows, asked = pickle.loads(block), pickle.loads(queries)
                ids, own = (np.array([r[i] for r in rows]) for i in (1, 0))
                postings = build_postings([r[2] for r in rows])
                found = []
                for start in range(0, len(asked), 64):
                    part = asked[start:start + 64]
                    for (row, query_id, _), line in zip(
                            part, score_rows([q[2] for q in part], postings, len(rows))):
                        others = np.flatnonzero(own != row)
                        best = others[select_top(line[others], ids[others], k)]
                        found.append(pd.DataFrame({"row": row, "query_id": query_id,
                                                   "vec_id": ids[best], "score": line[best]}))
                yield pd.concat(found)

    blocks = (vectors.where(F.col(key).isNotNull())
              .select(F.monotonically_increasing_id().alias("row"),
                      F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
              .mapInPandas(to_blocks, "block binary").checkpoint())
    n_blocks = blocks.count()
    queries = (blocks.coalesce(max(1, n_blocks // 8)).mapInPandas(to_queries, "queries binary")
               .withColumn("part", F.monotonically_increasing_id()).checkpoint())
    parts = [r["part"] for r in queries.select("part").collect()]
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    asked = F.explode(F.array(*[F.lit(p) for p in parts])).alias("part")
    return (blocks.select("block", asked).join(queries, "part").select("block", "queries")
            .repartition(n_blocks * len(parts)).mapInPandas(score, "row long, query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
