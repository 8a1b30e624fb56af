"""Shards of nearly equal size for any number of documents.

Size-weighted samples of the keys give splitters, the splitters cut the key space into ranges,
and ranges that turn out overfull (one key may hold a third of all rows) are subdivided. Exact
sizes of the resulting cells then place every document at its byte offset in the whole, so each
shard gets its share to within one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.session import stage
from airlake.sources.tables import table_path

RANGES_PER_SHARD = 4
SAMPLES_PER_RANGE = 50
#: Rows that one task may have to put in order.
CELL_ROWS = 1_000_000
ROW_BYTES = 8


def _range_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """Number of the range that holds ``key``, as a balanced tree of comparisons."""
    if not splitters:
        return F.lit(first)
    middle = len(splitters) // 2
    return F.when(key < splitters[middle], _range_of(key, splitters[:middle], first)).otherwise(
        _range_of(key, splitters[middle + 1 :], first + middle + 1)
    )


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of every document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes (none for NULL) plus ROW_BYTES. Shards hold equal bytes to
    within one document; slots count from 0 in each shard. The key is a hash of the text, so equal
    texts lie next to each other and part only where a shard or an overfull range ends. A NULL
    text has no checksum. Repeated rows are placed one by one; an empty table gives no rows.
    ``grown_shard`` is always NULL, as sizes and not ids decide.
    """
    spark = docs.sparkSession
    rows = stage(
        spark,
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES).alias("size"),
            F.crc32("text").alias("text_crc32"),
            F.xxhash64("text").alias("key"),
        ),
        "shard-rows",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE / max(total, 1))
    drawn = F.pmod(F.xxhash64("doc_id", "key", F.lit("sample")), F.lit(1 << 40)) / float(1 << 40) < chance
    cuts = [i / ranges for i in range(1, ranges)]
    found = rows.where(drawn).agg(F.percentile_approx("key", cuts, 10_000)).first()[0]
    splitters = sorted(set(found or []))

    ranged = rows.withColumn("range", _range_of(F.col("key"), splitters))
    parts = ranged.groupBy("range").agg(
        F.greatest(
            F.ceil(F.sum("size") / max(1.0, 2 * total / ranges)), F.ceil(F.count("*") / CELL_ROWS), F.lit(1)
        ).alias("parts")
    )
    # One row for each range: at most shards * RANGES_PER_SHARD.
    celled = ranged.join(F.broadcast(parts), "range").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.col("parts"))
    )
    cell = ("range", "part")
    before = Window.orderBy(*cell).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        celled.groupBy(*cell).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            *cell,
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        )
    )
    order = Window.partitionBy(*cell).orderBy("key", "doc_id", "size")
    placed = stage(
        spark,
        celled.withColumn("start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("nth", F.row_number().over(order) - 1)
        .join(offsets, list(cell))
        .select(
            "doc_id", "size", "text_crc32",
            F.expr(f"cast((bytes_before + start) * {shards} div {max(total, 1)} as int)").alias("shard"),
            (F.col("rows_before") + F.col("nth")).alias("place"),
        ),
        "shard-places",
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("place") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards."""
    return assign_shards(spark.read.parquet(table_path(sf_dir, "documents")), 24)
