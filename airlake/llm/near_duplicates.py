"""Classes of nearly equal documents by probability MinHash.

A text is its set of five-word shingles, weighted by how often each occurs. In ProbMinHash every
shingle is a Poisson process, faster with more weight, whose arrivals fall on random registers;
a register keeps the shingle that arrived first. Two texts agree in a register with the
probability Jaccard similarity of their weighted shingles. A shingle's arrivals end once they come
later than all registers hold. Bands of registers name candidates, which are then verified by the
exact Jaccard similarity of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.llm import textbytes as tb
from airlake.llm.components import components
from airlake.session import stage
from airlake.sources.tables import table_path

SHINGLE_WORDS = 5
#: 24 bands of 6 registers miss a pair of similarity 0.8 once in 1500 times.
BANDS, BAND_REGISTERS = 24, 6
REGISTERS = BANDS * BAND_REGISTERS


def text_key() -> Column:
    """Sixteen bytes that stand for a whole text; NULL for NULL."""
    return F.unhex(F.md5("text"))


def _shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and the text of each. A text of fewer words is one shingle."""
    data = tb.lowered(data)
    starts, ends, offsets = tb.words(data, bounds)
    hashed = np.append(tb.RangeHash(data)(starts, ends), np.zeros(SHINGLE_WORDS, np.uint64))
    n = np.diff(offsets)
    counts = np.where(n >= SHINGLE_WORDS, n - SHINGLE_WORDS + 1, np.minimum(n, 1))
    at = tb.ragged(offsets[:-1], counts)
    text = np.repeat(np.arange(len(n)), counts)
    shingles = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE_WORDS):
        shingles = tb.mix(shingles + np.where(at + i < offsets[text + 1], hashed[at + i], np.uint64(0)))
    return shingles, text


def _first_arrivals(shingles: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """The shingle that each register of each text keeps."""
    _, once, counts = np.unique(shingles ^ tb.mix(text.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    shingles, text, weight = shingles[once], text[once], 1.0 + np.log(counts)
    earliest, kept = np.full(n_texts * REGISTERS, np.inf), np.zeros(n_texts * REGISTERS, np.uint64)
    time, draw = np.zeros(len(shingles)), shingles
    while len(shingles):
        draw = tb.mix(draw + np.uint64(0xA0761D6478BD642F))
        wait = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53)
        time = time + wait / weight
        register = text * REGISTERS + (tb.mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        first = time == earliest[register]
        kept[register[first]] = shingles[first]
        live = time < earliest.reshape(n_texts, REGISTERS).max(axis=1)[text]
        shingles, text, weight, time, draw = shingles[live], text[live], weight[live], time[live], draw[live]
    return kept.reshape(n_texts, REGISTERS)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band values of each text that has a word."""
    for batch in batches:
        data, bounds = tb.text_bytes(batch["text"])
        for first, last, part, limits in tb.chunks(data, bounds):
            shingles, text = _shingles(part, limits)
            some = np.unique(text)
            kept = _first_arrivals(shingles, np.searchsorted(some, text), len(some))
            bands = np.zeros((len(some), BANDS), np.uint64)
            for band in range(BANDS):
                value = np.full(len(some), band, np.uint64)
                for i in range(BAND_REGISTERS):
                    value = tb.mix(value + kept[:, band * BAND_REGISTERS + i])
                bands[:, band] = value
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(some) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64))
            )
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(first + some)), lists], names=["key", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text as sorted 32-bit values."""
    for batch in batches:
        data, bounds = tb.text_bytes(batch["text"])
        for first, last, part, limits in tb.chunks(data, bounds):
            shingles, text = _shingles(part, limits)
            edges = np.searchsorted(text, np.arange(last - first + 1))
            values = (shingles >> np.uint64(32)).astype(np.uint32)
            sets = [np.unique(values[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["key"].slice(first, last - first), pa.array(sets, pa.binary())], names=["key", "shingles"]
            )


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of each set, with the size of the set."""
    for batch in batches:
        sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in batch["shingles"]]
        sizes = np.array([len(x) for x in sets], np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch["key"].take(pa.array(np.repeat(np.arange(len(sets)), sizes))),
                pa.array(np.concatenate([*sets, np.empty(0, np.uint32)]).astype(np.int64)),
                pa.array(np.repeat(sizes, sizes)),
            ],
            names=["key", "shingle", "size"],
        )


def _similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for one, other in zip(batch["one"], batch["other"], strict=True):
            one, other = np.frombuffer(one.as_buffer(), np.uint32), np.frombuffer(other.as_buffer(), np.uint32)
            both = np.concatenate([one, other])
            both.sort()
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            found.append(shared / max(1, len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(found, pa.float64())], names=["a", "b", "similarity"])


def text_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Texts with a near-duplicate and the root of their class: node, root, as MD5 keys.

    Bands put texts in buckets. Each bucket's texts are compared with its centre, the text that
    meets most others in all its buckets, such as the original of many altered copies.
    Where that leaves a bucket in several classes, its texts are compared across classes as far as
    their rarest shingles allow a link. So no link within a bucket is lost, and neither copies nor
    texts of one class are expanded into pairs.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", text_key().alias("key")).where("text IS NOT NULL")
    signatures = texts.select("key", "text").mapInArrow(_signatures, "key binary, bands array<bigint>")
    members = stage(spark, signatures.dropDuplicates(["key"]), "signatures").select("key", F.explode("bands").alias("band"))
    # Sizes and centres are tables of their own, so that Spark can split the joins at a large bucket.
    sizes = stage(spark, members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    shared = stage(spark, members.join(sizes, "band"), "shared-bands")
    company = stage(spark, shared.groupBy("key").agg(F.sum("n").alias("company")), "company")
    centres = shared.join(company, "key").groupBy("band").agg(F.max(F.struct("company", "key"))["key"].alias("centre"))
    buckets = stage(spark, shared.drop("n").join(stage(spark, centres, "centres"), "band"), "buckets")

    wanted = buckets.select("key").distinct()
    one_each = texts.groupBy("key").agg(F.min("doc_id").alias("doc_id")).join(wanted, "key")
    one_each = one_each.select(F.col("key").alias("k"), F.col("doc_id").alias("d"))
    chosen = texts.join(one_each, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("key") == F.col("k")))
    sets = stage(spark, chosen.select("key", "text").mapInArrow(_shingle_sets, "key binary, shingles binary"), "shingles")

    def verified(pairs: DataFrame) -> DataFrame:
        one = sets.select(F.col("key").alias("a"), F.col("shingles").alias("one"))
        other = sets.select(F.col("key").alias("b"), F.col("shingles").alias("other"))
        rows = pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other")
        return stage(spark, rows.mapInArrow(_similarities, "a binary, b binary, similarity double"), "similarities")

    near = verified(buckets.where("key <> centre").select(F.col("key").alias("a"), F.col("centre").alias("b")).distinct())
    links = near.where(F.col("similarity") >= threshold)
    roots = components(links)

    # Texts that met one of another class in some bucket. Sets of that similarity share a shingle
    # among the rarest of both, so these alone are joined; unique shingles rule most texts out.
    placed = buckets.join(roots.withColumnRenamed("node", "key"), "key", "left").select(
        "band", "key", F.coalesce("root", "key").alias("root")
    )
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    apart = stage(spark, placed.join(mixed.select("band"), "band").select("key", "root").distinct(), "texts-apart")
    known = sets.join(apart.select("key"), "key").mapInArrow(_unpacked, "key binary, shingle bigint, size int").distinct()
    known = stage(spark, known, "shingles-apart")
    uses = known.groupBy("shingle").agg(F.count("*").alias("uses"))
    rarest = Window.partitionBy("key").orderBy("uses", "shingle")
    telling = (
        known.join(uses, "shingle").withColumn("nth", F.row_number().over(rarest))
        .where((F.col("nth") <= F.floor(F.col("size") * (1 - threshold) + 1e-9) + 1) & (F.col("uses") > 1))
        .select("key", "shingle", (F.col("size") - F.col("nth")).alias("rest"), "size").join(apart, "key")
    )
    telling = stage(spark, telling, "telling-shingles")
    usual = telling.groupBy("shingle").agg(F.mode("root").alias("usual"))
    x = telling.join(usual, "shingle").where("root <> usual").select(
        "shingle", *[F.col(c).alias(f"{c}_x") for c in ("key", "root", "rest", "size")]
    )
    # All that two texts share stands at or behind their first common shingle.
    enough = (F.col("size_x") + F.col("size")) * (threshold / (1 + threshold)) - 1e-6
    across = x.join(telling, "shingle").where(
        (F.col("root_x") != F.col("root")) & (1 + F.least("rest_x", "rest") >= enough)
    ).select(F.least("key_x", "key").alias("a"), F.greatest("key_x", "key").alias("b"))
    more = verified(across.distinct()).where(F.col("similarity") >= threshold)
    return roots if more.isEmpty() else components(links.unionByName(more).select("a", "b"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of every document row: doc_id, class_id, class_size, key, class_key.

    Documents share a class if a chain of links joins them: equal texts, or texts whose five-word
    shingles have a Jaccard similarity of at least ``threshold``. ``class_id`` is the least doc_id
    of the class. Words are compared without case and punctuation. A NULL text is a class of its
    own, with a NULL key; texts without a word are alike only if equal.
    """
    spark = docs.sparkSession
    rows = stage(spark, docs.select("doc_id", text_key().alias("key")), "document-keys")
    roots = text_classes(docs, threshold).select(F.col("node").alias("key"), "root")
    known = rows.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    known = stage(spark, known.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")), "text-roots")
    classes = known.groupBy("root").agg(
        F.min(F.struct("first", "key")).alias("least"), F.sum("n").alias("class_size")
    )
    return rows.join(known.select("key", "root"), "key", "left").join(classes, "root", "left").select(
        "doc_id",
        F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("least.first")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        "key",
        F.col("least.key").alias("class_key"),
    )


def one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class, the one whose id names the class.

    A NULL text is a class of its own; empty texts are copies of each other. Any other columns are kept.
    """
    classes = stage(docs.sparkSession, near_duplicates(docs, threshold), "classes")
    kept = classes.where("doc_id <=> class_id AND key <=> class_key")
    own_id, own_key = tb.unused("_id", docs.columns), tb.unused("_key", docs.columns)
    ids = kept.select(F.col("doc_id").alias(own_id), F.col("key").alias(own_key)).distinct()
    same = F.col("doc_id").eqNullSafe(F.col(own_id)) & text_key().eqNullSafe(F.col(own_key))
    rows = docs.join(ids, same, "left_semi")
    repeated = kept.groupBy("doc_id", "key").count().where("count > 1 AND key IS NOT NULL")
    return rows if repeated.isEmpty() else rows.dropDuplicates(["doc_id", "text"])


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return near_duplicates(docs).select("doc_id", "class_id", "class_size")
