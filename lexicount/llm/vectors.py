"""Exact top-k inner products by branch and bound over blocks of dimensions.

Vectors lie in columns: one row of an array per dimension. For a query, the
dimensions with its largest components come first. After each block of them,
what the others can still add is at most the product of the remaining lengths
of query and candidate; candidates that cannot reach the query's k-th best
score any more are dropped, and the rest moves together for the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicount.runtime import scratch_path, staged

BLOCK = 16
# Queries are sent to the tasks in groups of at most this many bytes.
QUERY_BYTES = 16 * 1024 * 1024


def best_candidates(query: np.ndarray, columns: np.ndarray, masses: np.ndarray, k: int, reached: float) -> np.ndarray:
    """Positions of all candidates that may be among the k best for `query`.

    columns: dimensions x candidates; masses: their squared lengths; reached:
    a score that k other candidates have already. Ties with the k-th best stay.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    alive = np.arange(columns.shape[1])
    scores, rest, own = np.zeros(len(alive)), masses.copy(), float(query @ query)
    for at in range(0, len(order), BLOCK):
        dims = order[at : at + BLOCK]
        part = columns[dims] if len(alive) == columns.shape[1] else columns[np.ix_(dims, alive)]
        scores += query[dims] @ part
        rest -= np.einsum("ij,ij->j", part, part)
        own -= float(query[dims] @ query[dims])
        reach = np.sqrt(np.maximum(rest, 0) * max(own, 0)) * (1 + 1e-9) + 1e-6
        if len(alive) > k:
            reached = max(reached, float(np.partition(scores - reach, -k)[-k]))
        keep = scores + reach >= reached
        if not keep.all():
            alive, scores, rest = alive[keep], scores[keep], rest[keep]
    return alive


def _usable(vectors: DataFrame) -> DataFrame:
    """Scaled vectors without null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)


def _scaled(embeddings: pd.Series, scale: int) -> np.ndarray:
    return np.floor(scale * np.stack(embeddings.to_list()).astype(np.float64))


def top_products(vectors: DataFrame, every: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k highest integer inner products of each query with all other
    vectors: query_id, rank (from 1), vec_id, score.

    vectors: vec_id, embedding. Components count as floor(scale * x). Queries
    are the rows whose vec_id is divisible by `every`; candidates are all rows
    with another vec_id. Ties go to the smaller vec_id. Vectors that are null,
    or have a null or non-finite component, take no part, and neither do rows
    without vec_id. Of query rows with one vec_id and vector, one asks. Vectors
    of another length than the query's are no candidates for it. Inner products
    are exact up to 2**53.
    """
    usable, spark = _usable(vectors), vectors.sparkSession
    queries = staged(usable.where(F.col("vec_id") % every == 0).distinct(), "queries")
    count, width = queries.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    per_group = max(1, QUERY_BYTES // (8 * max(1, width)))
    groups = -(-count // per_group)
    found = scratch_path(spark, "nearest")
    schema = "query_id long, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(found)
    for group in range(groups):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toPandas()
        by_width = {n: (g["vec_id"].to_numpy(), _scaled(g["embedding"], scale)) for n, g in own.groupby(own["embedding"].map(len)) if n}
        asked = spark.sparkContext.broadcast(by_width)

        def search(batches: Iterator[pd.DataFrame], asked=asked) -> Iterator[pd.DataFrame]:
            best: dict[tuple[int, int], pd.DataFrame] = {}
            for batch in batches:
                for n, part in batch.groupby(batch["embedding"].map(len)):
                    if n not in asked.value:
                        continue
                    ids, columns = part["vec_id"].to_numpy(), np.ascontiguousarray(_scaled(part["embedding"], scale).T)
                    masses = np.einsum("ij,ij->j", columns, columns)
                    for at, (query_id, query) in enumerate(zip(*asked.value[n])):
                        before = best.get((n, at))
                        reached = before["score"].iloc[-1] if before is not None and len(before) == k else -np.inf
                        # one more may be needed, as the query's own row is among the candidates
                        places = best_candidates(query, columns, masses, k + int((ids == query_id).sum()), reached)
                        places = places[ids[places] != query_id]
                        rows = pd.DataFrame({"vec_id": ids[places], "score": (query @ columns[:, places]).astype(np.int64)})
                        rows = rows if before is None else pd.concat([before, rows])
                        best[n, at] = rows.sort_values(["score", "vec_id"], ascending=[False, True]).head(k)
            for (n, at), rows in best.items():
                yield rows.assign(query_id=asked.value[n][0][at])[["query_id", "vec_id", "score"]]

        usable.mapInPandas(search, schema).write.mode("append").parquet(found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = spark.read.schema(schema).parquet(found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
