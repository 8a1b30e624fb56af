"""Removal of repeated passages, measured in words.

A word goes if it lies in a run of WORDS words that stands byte for byte elsewhere too. Looking at
each such window alone would mean one row for every word, so windows are handled in runs:

1. Each window is anchored at the least hash among its first words. Equal windows have equal
   anchors and the CORE words from there on; only windows whose core occurs twice can repeat.
2. All windows of one anchor are a run. If the whole run occurs twice, every window in it repeats.
3. Runs that share only the core lie at the ends of repeated passages. The words to the left and
   right of their cores are put in suffix order (Lyndon grouping); neighbours that agree on a
   whole window show which starts repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm import textbytes as tb
from airlake.llm.near_duplicates import text_key
from airlake.llm.repeats import SORT_TASKS, SORTED_RUNS
from airlake.llm.suffixes import repeated_starts
from airlake.session import stage

#: The shortest passage of over 50 words.
WORDS = 51
GRAM = 3
REACH = 26
CORE = WORDS - REACH + 1
#: First bytes of Chinese characters and kana (U+3000 to U+9FFF), which are written without blanks.
SINGLE = (0xE3, 0xE9)


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``textbytes.words``, but each Chinese character or kana is a word of its own."""
    starts, ends, offsets = tb.words(data, bounds)
    single = np.flatnonzero((data >= SINGLE[0]) & (data <= SINGLE[1]))
    if len(single):
        # What follows such a character begins a word as well, unless the word ends there.
        starts = np.union1d(starts, np.concatenate([single, np.setdiff1d(single + 3, ends)]))
        ends = np.union1d(ends, starts)
        ends = ends[np.searchsorted(ends, starts, "right")]
        offsets = np.searchsorted(starts, bounds)
    return starts, ends, offsets


def _anchors(grams: np.ndarray) -> np.ndarray:
    """For each place, the place of the least value among the REACH values from there on."""
    low = np.uint64((1 << 32) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while span * 2 <= REACH:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < REACH:
        least = np.minimum(least[: span - REACH], least[REACH - span :])
    return (least & low).astype(np.int64)


def _anchored_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one anchor: first word, number of windows, words before the core, hashes of core and whole."""
    for batch in batches:
        data, bounds = tb.text_bytes(batch["text"])
        for first, _, part, limits in tb.chunks(data, bounds):
            starts, ends, offsets = _words(part, limits)
            windows = np.maximum(np.diff(offsets) - WORDS + 1, 0)
            if not windows.any():
                continue
            hashed = tb.RangeHash(part)
            begin = tb.ragged(offsets[:-1], windows)
            anchors = _anchors(hashed(starts[: 1 - GRAM], ends[GRAM - 1 :]))[begin]
            opens = np.ones(len(begin), bool)
            opens[1:] = (anchors[1:] != anchors[:-1]) | (begin[1:] != begin[:-1] + 1)
            at = np.flatnonzero(opens)
            n = np.diff(np.append(at, len(begin)))
            begin, anchor, text = begin[at], anchors[at], np.repeat(np.arange(len(windows)), windows)[at]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"].take(pa.array(first + text)),
                    pa.array((begin - offsets[text]).astype(np.int32)),
                    pa.array(n.astype(np.int32)),
                    pa.array((anchor - begin).astype(np.int32)),
                    pa.array(hashed(starts[anchor], ends[anchor + CORE - 1]).view(np.int64)),
                    pa.array(hashed(starts[begin], ends[begin + n + WORDS - 2]).view(np.int64)),
                ],
                names=["key", "start", "n", "before", "core", "whole"],
            )


def _runs_of(batch: pa.RecordBatch, first: int, last: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The text of each run listed in rows ``first..last``, and the runs' fields."""
    column = batch["runs"].slice(first, last - first)
    flat = column.flatten()
    counts = column.value_lengths().to_numpy(zero_copy_only=False)
    fields = {flat.type.field(i).name: flat.field(i).to_numpy(zero_copy_only=False) for i in range(flat.type.num_fields)}
    return np.repeat(np.arange(last - first), counts), fields


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the words to the left and right of the given runs' cores, each with the blanks towards the core."""
    for batch in batches:
        data, bounds = tb.text_bytes(batch["text"])
        for first, last, part, limits in tb.chunks(data, bounds):
            starts, ends, offsets = _words(part, limits)
            hashed = tb.RangeHash(part)
            text, run = _runs_of(batch, first, last)
            left = run["before"].astype(np.int64)
            right = run["n"] + WORDS - 1 - CORE - left
            begin = offsets[text] + run["start"]
            before, after = tb.ragged(begin, left), tb.ragged(begin + left + CORE, right)
            sides = [
                pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(n)]).astype(np.int32)), pa.array(values.view(np.int64))
                )
                for n, values in (
                    (left, hashed(starts[before], starts[before + 1])), (right, hashed(ends[after - 1], ends[after]))
                )
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(run["core"]), pa.array(run["whole"]), *sides], names=["core", "whole", "before", "after"]
            )


def _repeated_starts(rows: pa.Table) -> pa.Table:
    """For runs with equal cores, a bit for each start whose window another run has too."""
    numbers: dict[int, int] = {}
    before, after = (
        [[numbers.setdefault(word, len(numbers)) for word in words] for words in rows[side].to_pylist()]
        for side in ("before", "after")
    )
    starts = repeated_starts(rows["core"].to_pylist(), before, after, REACH, len(numbers))
    return pa.table({"whole": rows["whole"], "starts": pa.array(starts)})


def _counted_starts(runs: DataFrame) -> DataFrame:
    """The same bits as ``_repeated_starts`` by counting each window, for very common cores."""
    windows = runs.select(
        "core", "whole", F.posexplode(F.expr(
            f"transform(sequence(0, size(before) + size(after) + 1 - {REACH}), i -> struct("
            f"size(before) - i AS shift, slice(before, i + 1, {REACH}) AS left,"
            f" slice(after, 1, {REACH - 1} - size(before) + i) AS right))"
        )).alias("i", "window"),
    )
    twice = windows.groupBy("core", "window").agg(F.count("*").alias("uses")).where("uses > 1").drop("uses")
    return windows.join(twice, ["core", "window"]).select("whole", F.expr("shiftleft(1L, i)").alias("starts"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated windows."""
    for batch in batches:
        data, bounds = tb.text_bytes(batch["text"])
        for first, last, part, limits in tb.chunks(data, bounds):
            starts, ends, offsets = _words(part, limits)
            text, run = _runs_of(batch, first, last)
            row, shift = np.nonzero((run["starts"][:, None] >> np.arange(REACH)) & 1)
            at = (offsets[text] + run["start"])[row] + shift
            depth = np.zeros(len(part) + 1, np.int32)
            np.add.at(depth, starts[at], 1)
            np.add.at(depth, ends[at + WORDS - 1], -1)
            stays = np.cumsum(depth[:-1]) == 0
            kept = [part[a:b][stays[a:b]].tobytes() for a, b in zip(limits[:-1], limits[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["key"].slice(first, last - first), pa.array(kept, pa.binary())], names=["key", "kept"]
            )


def cut_texts(docs: DataFrame) -> DataFrame:
    """Texts that lose something: key, kept (the remaining bytes, always whole characters).

    Each different text has one row, with the MD5 of the whole text as its key. Windows are judged
    on the texts as given and never reach over two texts; overlapping repeats count. Copies of a
    text repeat all of it. Texts of fewer than WORDS words, empty and NULL texts lose nothing.
    """
    spark = docs.sparkSession
    texts = docs.where(F.octet_length("text") >= 2 * WORDS - 1).select("text", text_key().alias("key"))
    runs = stage(
        spark,
        texts.select("key", "text").mapInArrow(_anchored_runs, "key binary, start int, n int, before int, core bigint, whole bigint"),
        "word-runs",
    )
    # As tables of their own, so that Spark can split the joins where one value is very common.
    common = runs.groupBy("core").agg(F.count("*").alias("uses"), (F.min("whole") != F.max("whole")).alias("mixed"))
    common = stage(spark, common.where("uses > 1").select("core", "mixed"), "common-word-cores")
    suspects = stage(spark, runs.join(common, "core").select(runs.columns + ["mixed"]), "suspect-word-runs")
    variants = suspects.groupBy("whole").agg(
        F.count("*").alias("uses"), F.max("mixed").alias("mixed"), F.min(F.struct("key", "start", "n", "before", "core")).alias("at")
    )
    variants = stage(spark, variants.where("uses > 1 OR mixed"), "word-run-variants")
    repeated = variants.where("uses > 1").select("whole", F.expr("shiftleft(1L, at.n) - 1").alias("starts"))

    mixed = variants.where("mixed").select("at.*", "whole")
    runs_of_text = mixed.groupBy("key").agg(F.collect_list(F.struct("start", "n", "before", "core", "whole")).alias("runs"))
    sides = stage(
        spark,
        texts.join(runs_of_text, "key").select("text", "runs")
        .mapInArrow(_surroundings, "core bigint, whole bigint, before array<bigint>, after array<bigint>")
        .dropDuplicates(["whole"])
        .join(mixed.groupBy("core").agg(F.count("*").alias("variants")), "core"),
        "word-run-surroundings",
    )
    few = sides.where(F.col("variants") <= SORTED_RUNS)
    groups = few.count() // SORTED_RUNS + 1
    dealt = few.withColumn("part", F.pmod(F.xxhash64("core"), F.lit(groups))).repartition(min(groups, SORT_TASKS), "part")
    by_suffix = dealt.groupBy("part").applyInArrow(_repeated_starts, "whole bigint, starts bigint")
    by_count = _counted_starts(sides.where(F.col("variants") > SORTED_RUNS))
    starts = repeated.union(by_suffix).union(by_count).groupBy("whole").agg(F.expr("bit_or(starts)").alias("starts"))
    starts = stage(spark, starts.where("starts <> 0"), "repeated-word-runs")
    found = suspects.join(starts, "whole").groupBy("key").agg(
        F.collect_set(F.struct("start", "starts")).alias("runs")
    )
    return stage(
        spark,
        texts.join(found, "key").select("key", "text", "runs").mapInArrow(_cut, "key binary, kept binary")
        .dropDuplicates(["key"]),
        "texts-without-passages",
    )
