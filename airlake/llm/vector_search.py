"""Exact search for the vectors with the highest inner products.

Vectors are grouped into buckets by their length. For each query the score still to beat gives a
cosine threshold in every bucket: over 1 skips the bucket, a high one prunes by the query's
strongest coordinates, a low one by length alone. Products are verified for what remains.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.session import stage
from airlake.sources.tables import table_path

BUCKET_ROWS = 16_384
BLOCK_QUERIES = 4_096
FOCUS = 8
#: Local cosine from which looking at single coordinates first saves work.
COORDINATES_FROM = 0.5


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _top(k: int):
    """Best ``k`` rows of one bucket for each query of one block, as far as they can still count."""

    def search(queries: pa.Table, bucket: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and bucket.num_rows:
            ids, norms, vectors = bucket["vec_id"].to_numpy(), bucket["norm"].to_numpy(), _matrix(bucket["vector"])
            order = np.lexsort((ids, -norms))
            ids, norms, vectors = ids[order], norms[order], vectors[order]
            wanted = _matrix(queries["vector"])
            # Doubles hold products exactly up to 2^53 and multiply much faster than integers.
            exact = float(np.abs(vectors).max(initial=0)) * float(np.abs(wanted).max(initial=0)) * vectors.shape[1] < 2**53
            if exact:
                vectors, wanted = vectors.astype(float), wanted.astype(float)
            for own, norm, least, query in zip(
                queries["vec_id"].to_numpy(), queries["norm"].to_numpy(),
                queries["least"].to_numpy(zero_copy_only=False), wanted, strict=True,
            ):
                rows = slice(0, len(ids))
                if least > 0:
                    reach = norms * norm * (1 + 1e-9)
                    if reach[0] < least:
                        continue
                    near = int(np.searchsorted(-reach, -least, "right"))
                    rows = slice(0, near)
                    if least / reach[0] >= COORDINATES_FROM:
                        focus = np.argsort(-np.abs(query))[:FOCUS]
                        part = vectors[:near, focus].astype(float)
                        rest = np.sqrt(np.maximum(norms[:near] ** 2 - (part**2).sum(axis=1), 0) * (1 + 1e-9))
                        left = np.sqrt(max(norm**2 - float((query[focus].astype(float) ** 2).sum()), 0) * (1 + 1e-9))
                        rows = np.flatnonzero((part @ query[focus].astype(float) + rest * left) * (1 + 1e-9) + 1e-3 >= least)
                score, candidates = vectors[rows] @ query, ids[rows]
                kept = candidates != own
                if not np.isnan(least):
                    kept &= score >= least
                score, candidates = score[kept], candidates[kept]
                if len(score) > k:
                    bound = np.partition(score, len(score) - k)[len(score) - k]
                    score, candidates = score[score >= bound], candidates[score >= bound]
                best = np.lexsort((candidates, -score))[:k]
                found.append((np.full(len(best), own), candidates[best], score[best].astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
        return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]})

    return search


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and ``vector``, an array of whole numbers; rows where ``is_query`` holds
    are searched for among all others. Ties go to the smaller vec_id. Rows with a NULL id or a
    vector that is NULL, empty or has a NULL take no part; vectors of different dimension are not
    compared. Rows of one vec_id are never each other's result.
    """
    spark = vectors.sparkSession
    known = vectors.where("vec_id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)").select(
        "vec_id", "vector", is_query.alias("is_query"), F.size("vector").alias("dims"),
        F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)).alias("norm"),
    )
    known = stage(spark, known, "vectors")
    n, n_queries = known.agg(F.count("*"), F.count_if("is_query")).first()
    # The id's hash splits groups of equal length, such as copies of one vector.
    ranged = known.repartitionByRange(max(1, -(-n // BUCKET_ROWS)), "dims", "norm", F.xxhash64("vec_id"))
    bucketed = stage(spark, ranged.withColumn("bucket", F.spark_partition_id()), "vector-buckets")
    blocks = max(1, -(-n_queries // BLOCK_QUERIES))
    queries = bucketed.where("is_query").select(
        "vec_id", "vector", "dims", "norm", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    )
    buckets = bucketed.groupBy("bucket", "dims").agg(F.max("norm").alias("longest"))
    first = F.row_number().over(Window.partitionBy("dims").orderBy(F.col("longest").desc(), "bucket")) == 1
    buckets = buckets.select("bucket", "dims", "longest", first.alias("first"))

    def searched(which: Column, asked: DataFrame) -> DataFrame:
        """Queries against the buckets that may beat their ``least``, in blocks of bounded size."""
        chosen = buckets.where(which).select("bucket", "dims", "longest")
        sides = chosen.drop("longest").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        rows = bucketed.join(sides, ["bucket", "dims"]).select("block", "bucket", "dims", "vec_id", "norm", "vector")
        reach = F.col("norm") * F.col("longest") * (1 + 1e-9)
        wanted = asked.join(chosen, "dims").where(F.col("least").isNull() | (reach >= F.col("least")))
        # New names for the columns, as both sides come from the same table.
        wanted = wanted.select([F.col(c).alias(c) for c in ("block", "bucket", "dims", "vec_id", "norm", "vector", "least")])
        keys = ("block", "bucket", "dims")
        return wanted.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
            _top(k), "query_id bigint, vec_id bigint, score bigint"
        )

    opening = stage(spark, searched(F.col("first"), queries.withColumn("least", F.lit(None).cast("double"))), "opening")
    least = opening.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("least"))
    least = least.where(F.col("n") >= k).select(F.col("query_id").alias("vec_id"), "least")
    others = searched(~F.col("first"), queries.join(least, "vec_id", "left"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        opening.unionByName(others).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten highest products of every hundredth embedding, in steps of 1/1024."""
    rows = spark.read.parquet(table_path(sf_dir, "embeddings")).where(
        "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    )
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    return top_products(rows.select("vec_id", steps.alias("vector")), F.col("vec_id") % 100 == 0, 10)
