"""Removal of passages that occur more than once in a corpus, to the byte.

A byte goes if it lies in a string of LENGTH bytes that also starts anywhere else. Looking at each
such window alone would mean one row for every byte, so windows are handled in runs:

1. Each window is anchored at the least hash among its first positions. Equal windows have equal
   anchors, and a window holds the CORE bytes behind its anchor; only windows whose core occurs
   twice can repeat.
2. Windows of one anchor are cut into runs of up to RUN starts. All windows of a run share its
   middle. If the whole run occurs twice, every window in it repeats.
3. Runs that share only the middle lie at the ends of repeated passages. What stands to the left
   and right of their middles is put in suffix order (Lyndon grouping); neighbours that agree on a
   whole window show which starts repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm import textbytes as tb
from airlake.llm.near_duplicates import text_key
from airlake.llm.suffixes import repeated_starts
from airlake.session import stage
from airlake.sources.tables import table_path

LENGTH = 400
GRAM = 16
REACH = 200
CORE = LENGTH - REACH + 1
RUN = 64
#: Positions that one anchor search handles at once; their numbers fit in ANCHOR_BITS.
ANCHOR_BITS = 22
#: Noncharacters in an order that no text has.
OWN_REPLACEMENT = "\ufdd0\ufdd1\ufdd0"
#: Middles with more different surroundings than this are counted window by window instead of
#: sorted in one task; both ways are exact.
SORTED_RUNS = 2_000
SORT_TASKS = 2_000


def _anchors(hashed: tb.RangeHash, first: int, last: int) -> np.ndarray:
    """For each window start ``first..last - 1``, the position of the least hash in its reach."""
    found = []
    low = np.uint64((1 << ANCHOR_BITS) - 1)
    step = (1 << ANCHOR_BITS) - REACH
    for a in range(first, last, step):
        b = min(last, a + step)
        at = np.arange(a, b + REACH - 1)
        least = (hashed(at, at + GRAM) & ~low) | (at - a).astype(np.uint64)
        span = 1
        while span * 2 <= REACH:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < REACH:
            least = np.minimum(least[: span - REACH], least[REACH - span :])
        found.append((least & low).astype(np.int64) + a)
    return np.concatenate(found) if found else np.empty(0, np.int64)


def _anchored_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one anchor: first start, number of starts, anchor, hash of the core."""
    for batch in batches:
        data, bounds = tb.text_bytes(batch["text"])
        for first, _, part, limits in tb.chunks(data, bounds):
            hashed = tb.RangeHash(part)
            windows = np.maximum(np.diff(limits) - LENGTH + 1, 0)
            if not windows.any():
                continue
            starts = tb.ragged(limits[:-1], windows)
            anchors = _anchors(hashed, int(starts[0]), int(starts[-1]) + 1)[starts - starts[0]]
            opens = np.ones(len(starts), bool)
            opens[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
            at = np.flatnonzero(opens)
            anchor, text = anchors[at], np.repeat(np.arange(len(windows)), windows)[at]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"].take(pa.array(first + text)),
                    pa.array((starts[at] - limits[text]).astype(np.int32)),
                    pa.array(np.diff(np.append(at, len(starts))).astype(np.int32)),
                    pa.array((anchor - limits[text]).astype(np.int32)),
                    pa.array(hashed(anchor, anchor + CORE).view(np.int64)),
                ],
                names=["key", "start", "n", "anchor", "core"],
            )


def _lists(batch: pa.RecordBatch, name: str, first: int, last: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Lengths and flattened fields of the lists of structs in rows ``first..last``."""
    column = batch[name].slice(first, last - first)
    flat = column.flatten()
    fields = {flat.type.field(i).name: flat.field(i).to_numpy(zero_copy_only=False) for i in range(flat.type.num_fields)}
    return column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), fields


def _short_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of at most RUN starts at fixed distances from their anchor, by middle and by whole."""
    for batch in batches:
        data, bounds = tb.text_bytes(batch["text"])
        for first, last, part, limits in tb.chunks(data, bounds):
            hashed = tb.RangeHash(part)
            counts, run = _lists(batch, "runs", first, last)
            text = np.repeat(np.arange(last - first), counts)
            start, n, anchor = (run[c].astype(np.int64) for c in ("start", "n", "anchor"))
            near, far = (anchor - start - n + 1) // RUN, (anchor - start) // RUN
            parts = far - near + 1
            nth = tb.ragged(near, parts)
            text, start, n, anchor = (np.repeat(x, parts) for x in (text, start, n, anchor))
            last_start = np.minimum(start + n - 1, anchor - nth * RUN)
            start = np.maximum(start, anchor - nth * RUN - RUN + 1)
            middle = anchor - nth * RUN
            own = limits[text]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"].take(pa.array(first + text)),
                    pa.array(start.astype(np.int32)),
                    pa.array((last_start - start + 1).astype(np.int32)),
                    pa.array((middle - start).astype(np.int32)),
                    pa.array(hashed(own + middle, own + middle + LENGTH - RUN + 1).view(np.int64)),
                    pa.array((hashed(own + start, own + last_start + LENGTH) + (middle - start).astype(np.uint64)).view(np.int64)),
                    batch["copies"].take(pa.array(first + text)),
                ],
                names=["key", "start", "n", "before", "middle", "whole", "copies"],
            )


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes to the left and right of the given runs' middles."""
    for batch in batches:
        data, bounds = tb.text_bytes(batch["text"])
        counts, run = _lists(batch, "runs", 0, batch.num_rows)
        start = run["start"].astype(np.int64) + np.repeat(bounds[:-1], counts)
        middle = start + run["before"]
        right, end = middle + LENGTH - RUN + 1, start + run["n"] - 1 + LENGTH
        content = data.tobytes()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(run["middle"]),
                pa.array(run["whole"]),
                pa.array([content[a:b] for a, b in zip(start.tolist(), middle.tolist(), strict=True)], pa.binary()),
                pa.array([content[a:b] for a, b in zip(right.tolist(), end.tolist(), strict=True)], pa.binary()),
            ],
            names=["middle", "whole", "before", "after"],
        )


def _repeated_starts(rows: pa.Table) -> pa.Table:
    """For runs with equal middles, a bit for each start whose window another run has too."""
    sides = (rows[c].to_pylist() for c in ("middle", "before", "after"))
    return pa.table({
        "middle": rows["middle"], "whole": rows["whole"], "starts": pa.array(repeated_starts(*sides, RUN, 256))
    })


def _counted_starts(runs: DataFrame) -> DataFrame:
    """The same bits as ``_repeated_starts`` by counting each window, for very common middles."""
    windows = runs.select(
        "middle", "whole", F.posexplode(F.expr(
            f"transform(sequence(0, length(before) + length(after) + 1 - {RUN}), i -> struct("
            f"length(before) - i AS shift, substring(before, i + 1) AS left,"
            f" substring(after, 1, {RUN - 1} - length(before) + i) AS right))"
        )).alias("i", "window"),
    )
    twice = windows.groupBy("middle", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return windows.join(twice, ["middle", "window"]).groupBy("middle", "whole").agg(
        F.expr("bit_or(shiftleft(1L, i))").alias("starts")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated windows."""
    for batch in batches:
        data, bounds = tb.text_bytes(batch["text"])
        counts, run = _lists(batch, "runs", 0, batch.num_rows)
        edges = np.concatenate([[0], np.cumsum(counts)])
        bits = np.unpackbits(run["starts"].astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        removed, spans, kept = [], [], []
        for i in range(batch.num_rows):
            own = data[bounds[i] : bounds[i + 1]]
            row, shift = np.nonzero(bits[edges[i] : edges[i + 1]])
            starts = run["start"][edges[i] : edges[i + 1]][row] + shift
            depth = np.zeros(len(own) + 1, np.int32)
            np.add.at(depth, starts, 1)
            np.add.at(depth, starts + LENGTH, -1)
            gone = np.cumsum(depth[:-1]) > 0
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])) + bool(len(gone) and gone[0]))
            kept.append(own[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["key"], pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            names=["key", "n_removed", "n_spans", "kept"],
        )


def cut_texts(docs: DataFrame) -> DataFrame:
    """Texts that lose something: key, n_removed, n_spans, kept (the remaining bytes).

    Each different text has one row, with the MD5 of the whole text as its key. Windows are judged
    on the texts as given and never reach over two texts; overlapping repeats count. Copies of a
    text repeat all of it. Texts shorter than LENGTH, empty and NULL texts lose nothing.
    """
    spark = docs.sparkSession
    texts = docs.where(F.octet_length("text") >= LENGTH).select("doc_id", "text", text_key().alias("key"))
    runs = stage(
        spark,
        texts.select("key", "text").mapInArrow(_anchored_runs, "key binary, start int, n int, anchor int, core bigint"),
        "anchored-runs",
    )
    # As a table of its own, so that Spark can split the join where one core is very common.
    common = runs.groupBy("core").agg(F.count("*").alias("uses")).where("uses > 1").select("core")
    common = stage(spark, common, "common-cores")
    suspect = runs.join(common, "core").select("key", "start", "n", "anchor").distinct()
    suspect = suspect.groupBy("key").agg(F.collect_list(F.struct("start", "n", "anchor")).alias("runs"))
    one_each = texts.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")).join(suspect, "key")
    one_each = one_each.select(F.col("key").alias("k"), F.col("doc_id").alias("d"), "copies", "runs")
    suspects = stage(
        spark,
        texts.join(one_each, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("key") == F.col("k")))
        .select("key", "text", "copies", "runs"),
        "suspect-texts",
    )

    short = stage(
        spark,
        suspects.mapInArrow(
            _short_runs, "key binary, start int, n int, before int, middle bigint, whole bigint, copies bigint"
        ),
        "short-runs",
    )
    wholes = short.groupBy("middle", "whole").agg(
        F.sum("copies").alias("uses"), F.min(F.struct("key", "start", "n", "before")).alias("at")
    )
    middles = wholes.groupBy("middle").agg(F.count("*").alias("variants"), F.min("uses").alias("least"))
    wholes = stage(spark, wholes.join(middles, "middle").where("uses > 1 OR variants > 1"), "run-variants")
    every = F.expr("shiftrightunsigned(-1L, 64 - at.n)")  # a bit for each of n starts
    repeated = wholes.where("uses > 1").select("middle", "whole", every.alias("starts"))

    unclear = wholes.where("variants > 1 AND least = 1").select(
        F.col("at.key").alias("key"), F.struct("at.start", "at.n", "at.before", "middle", "whole").alias("run")
    )
    sides = stage(
        spark,
        suspects.select("key", "text").join(unclear.groupBy("key").agg(F.collect_list("run").alias("runs")), "key")
        .mapInArrow(_surroundings, "middle bigint, whole bigint, before binary, after binary")
        .dropDuplicates(["middle", "whole"])
        .join(middles.select("middle", "variants"), "middle"),
        "run-surroundings",
    )
    few = sides.where(F.col("variants") <= SORTED_RUNS)
    groups = few.count() // SORTED_RUNS + 1
    # Few bytes take long to sort, so the groups are dealt to a fixed number of tasks, not one by size.
    dealt = few.withColumn("part", F.pmod(F.xxhash64("middle"), F.lit(groups))).repartition(min(groups, SORT_TASKS), "part")
    by_suffix = dealt.groupBy("part").applyInArrow(
        _repeated_starts, "middle bigint, whole bigint, starts bigint"
    )
    by_count = _counted_starts(sides.where(F.col("variants") > SORTED_RUNS))
    starts = repeated.union(by_suffix).union(by_count).groupBy("middle", "whole").agg(F.expr("bit_or(starts)").alias("starts"))
    # A table of its own as well, so that Spark can split the join where one passage is very common.
    starts = stage(spark, starts.where("starts <> 0"), "repeated-starts")
    found = short.join(starts, ["middle", "whole"]).select("key", "start", "starts").distinct()
    found = found.groupBy("key").agg(F.collect_list(F.struct("start", "starts")).alias("runs"))
    return stage(
        spark,
        suspects.select("key", "text").join(found, "key")
        .mapInArrow(_cut, "key binary, n_removed bigint, n_spans bigint, kept binary").dropDuplicates(["key"]),
        "cut-texts",
    )


def without_repeats(docs: DataFrame, cut: DataFrame | None = None) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; every row stays, if with an empty text.

    ``cut`` has key and kept of the texts that lose something, by default those of ``cut_texts``.
    A character of which a part is cut goes as a whole. ``n_chars`` follows where there is one.
    NULL and empty texts stay as they are.
    """
    own_key, kept = tb.unused("_key", docs.columns), tb.unused("_kept", docs.columns)
    cut = (cut_texts(docs) if cut is None else cut).select(F.col("key").alias(own_key), F.col("kept").alias(kept))
    left = F.col(kept).cast("string")
    # Replacement characters of the text itself are set apart from those that stand for cut characters.
    apart = F.make_valid_utf8(F.replace(left, F.lit("\ufffd"), F.lit(OWN_REPLACEMENT)))
    trimmed = F.replace(F.replace(apart, F.lit("\ufffd"), F.lit("")), F.lit(OWN_REPLACEMENT), F.lit("\ufffd"))
    text = F.when(F.col(own_key).isNull(), F.col("text")).otherwise(F.coalesce(F.try_validate_utf8(left), trimmed))
    rows = docs.join(cut, text_key() == F.col(own_key), "left").withColumn("text", text).select(docs.columns)
    return rows.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else rows


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses: doc_id, n_bytes, n_removed, n_spans, kept_sha256, text.

    ``text`` is what is left; of a character that is cut in part, U+FFFD. The digest is of the exact bytes.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text", text_key().alias("key"))
    # A merge join at every size: what is joined are texts, of which even few are too many to broadcast.
    return docs.join(cut_texts(docs).hint("merge"), "key", "left").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.sha2(F.coalesce("kept", F.col("text").cast("binary"), F.lit(b"")), 256).alias("kept_sha256"),
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.make_valid_utf8(F.col("kept").cast("string"))).alias("text"),
    )
