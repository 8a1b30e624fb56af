"""Periodic runs: stretches of a text in which the same words come three times or more in a row.

Periods are sought by octave, from b to 2b - 1. For an octave a document is dealt into overlapping
tiles, one around every b-th word. In any run of such a period there are tiles whose middle begins with b
words that return within the octave; hashes pass over all other tiles. In the rest, two Z-functions from
the middle, one forwards and one backwards, tell for every period how far the words equal those one
period later. These fragments are shuffled by document and period and stitched to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm import textbytes as tb
from airlake.session import stage

LEAST_WORDS = 24
LEAST_ROUNDS = 3
#: Periods below this share the first tiles; a run of 24 words is long enough for eight to return.
FIRST = 8
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

FRAGMENT = pa.list_(pa.struct([("period", pa.int64()), ("first", pa.int64()), ("last", pa.int64())]))
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def z_function(items: list) -> list[int]:
    """For each place, how many items from there on equal those from the beginning; 0 for the first."""
    size = len(items)
    found = [0] * size
    left = right = 0
    for i in range(1, size):
        same = min(right - i, found[i - left]) if i < right else 0
        while i + same < size and items[same] == items[i + same]:
            same += 1
        found[i] = same
        if i + same > right:
            left, right = i, i + same
    return found


def repetitions(z: list[int], size: int) -> list[bool]:
    """For each length below ``size``, whether the beginning of that length is a shorter one repeated."""
    repeated, covered = [False] * size, 0
    for period in range(1, (size - 1) // 2 + 1):
        reached = min(period + z[period], size - 1)
        for length in range(max(covered, period) + 1, reached + 1):
            repeated[length] = length % period == 0
        covered = max(covered, reached)
    return repeated


def tile_fragments(words: list[bytes], middle: int, low: int, high: int, step: int) -> Iterator[tuple[int, int, int]]:
    """(period, first, last) around a tile's middle, for the periods from ``low`` to ``high - 1``.

    Words first to last - 1 equal those one period later, ``step`` of them from the middle on at least.
    The tile reaches one step back and two forwards, so fragments of neighbouring tiles touch.
    A period that repeats a shorter one is left to that one.
    """
    ahead = words[middle : middle + 2 * step + high]
    behind = words[max(0, middle - step) : middle][::-1]
    forwards = z_function(ahead)
    repeated = repetitions(forwards, min(high, len(ahead)))
    fitting = [p for p in range(low, min(high, len(ahead))) if forwards[p] >= step and not repeated[p]]
    if fitting:
        near = ahead[: high - 1][::-1]
        backwards = z_function([*behind, None, *near, *behind])
        for period in fitting:
            back = backwards[len(behind) + 1 + len(near) - period]
            yield period, middle - back, middle + min(forwards[period], 2 * step)


def _tiles(words: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
    """Middle, periods and step of each tile whose next words return within the octave."""
    hashed = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    width = 1
    while len(words) >= max(LEAST_WORDS, LEAST_ROUNDS * width):
        if width >= FIRST:
            middles = np.repeat(hashed[::width], width)
            if width == FIRST:
                same = hashed == middles[: len(hashed)]
                same[::width] = False  # a middle is no return of its own
                for tile in np.unique(np.flatnonzero(same) // width):
                    yield int(tile) * width, 1, width, width
            same = hashed[width:] == middles[: max(0, len(hashed) - width)]
            for tile in np.unique(np.flatnonzero(same) // width):
                yield int(tile) * width, width, 2 * width, width
        hashed = tb.mix(hashed[:-width] * _FACTOR + hashed[width:])
        width *= 2


def fragments(words: list[bytes]) -> list[dict[str, int]]:
    """All fragments of one text, those that touch already joined."""
    done: list[tuple[int, int, int]] = []
    last: dict[int, tuple[int, int]] = {}
    for tile in _tiles(words):
        for period, start, end in tile_fragments(words, *tile):
            known = last.get(period)
            if known and start <= known[1]:
                last[period] = (min(start, known[0]), max(end, known[1]))
            else:
                if known:
                    done.append((period, *known))
                last[period] = (start, end)
    done += [(period, *known) for period, known in last.items()]
    return [{"period": p, "first": a, "last": b} for p, a, b in done]


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments of each text; only a text that has some is kept, of others the digest of their words."""
    for batch in batches:
        found, texts, digests = [], [], []
        for text in batch["text"].cast(pa.binary()):
            words = (text.as_py() or b"").split()
            found.append(fragments(words))
            texts.append(text.as_py() if found[-1] else None)
            digests.append(None if found[-1] else sha256(b" ".join(words)).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(found, FRAGMENT), pa.array(texts, pa.binary()), pa.array(digests, pa.string())],
            names=["doc_id", "fragments", "text", "collapsed_sha256"],
        )


def stitched(found: DataFrame) -> DataFrame:
    """Whole runs from fragments (row, period, first, last): row and its ``runs`` by start, then period."""
    ahead = Window.partitionBy("row", "period").orderBy("first", "last")
    reached = F.max("last").over(ahead.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > reached, F.lit(True)).cast("long")
    whole = (
        found.withColumn("opens", opens)
        .withColumn("run", F.sum("opens").over(ahead.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("row", "period", "run")
        .agg(F.min("first").alias("start"), (F.max("last") - F.min("first") + F.col("period")).alias("length"))
        .where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_ROUNDS * F.col("period")))
    )
    smallest = whole.groupBy("row", "start", "length").agg(F.min("period").alias("period"))
    by_place = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    in_order = F.transform(by_place, lambda r: F.struct(r["start"], r["length"], r["period"]))
    return smallest.groupBy("row").agg(in_order.cast(RUNS).alias("runs"))


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that a run repeats, and the digest of what is left."""
    for batch in batches:
        texts, digests = [], []
        for text, runs, digest in zip(
            batch["text"], batch["runs"].to_pylist(), batch["collapsed_sha256"].to_pylist(), strict=True
        ):
            kept = None
            if text.is_valid:
                words = text.as_py().split()
                dropped = np.zeros(len(words), bool)
                for run in runs:
                    dropped[run["start"] + run["period"] : run["start"] + run["length"]] = True
                kept = b" ".join([words[i] for i in np.flatnonzero(~dropped)])
                digest = sha256(kept).hexdigest()
            texts.append(kept.decode("utf-8", "replace") if runs else None)
            digests.append(digest)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["runs"], pa.array(texts, pa.string()), pa.array(digests, pa.string())],
            names=["doc_id", "runs", "collapsed", "collapsed_sha256"],
        )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every whole text: doc_id, runs, collapsed, collapsed_sha256.

    A run is a stretch of words with smallest period p, at least 3p and 24 words long, that no neighbouring
    word extends. Words are what ASCII white space separates, numbered from 0. ``collapsed`` is the text with
    only the first round of every run, its words joined by one space; it is NULL if there is no run, as the
    words are then all kept. The digest is of the kept words in both cases. A NULL or empty text has no words.
    Repeated rows are all kept; other columns are not read.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    searched = docs.select("doc_id", "text").mapInArrow(
        _searched,
        f"doc_id {kind}, fragments array<struct<period: bigint, first: bigint, last: bigint>>, "
        "text binary, collapsed_sha256 string",
    )
    searched = stage(spark, searched.withColumn("row", F.monotonically_increasing_id()), "run-fragments")
    runs = stitched(searched.select("row", F.inline("fragments")))
    # Rows without fragments have no partner; the text of the others is all that is shuffled.
    alone = searched.where("text IS NULL").withColumn("runs", F.array().cast(RUNS))
    joined = searched.where("text IS NOT NULL").join(runs, "row", "left")
    joined = joined.withColumn("runs", F.coalesce("runs", F.array().cast(RUNS)))
    columns = ["doc_id", "text", "runs", "collapsed_sha256"]
    return alone.select(*columns).unionByName(joined.select(*columns)).mapInArrow(
        _collapsed, f"doc_id {kind}, runs {RUNS}, collapsed string, collapsed_sha256 string"
    )


def document_runs(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the one with most rounds, and digests of all runs and kept words.

    Of runs with equally many rounds the first counts, then the one of the smaller period.
    """
    best = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(
                (r["length"] / r["period"]).alias("rounds"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")
            ),
        )
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        periodic_runs(docs)
        .withColumn("best", best)
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            (-F.col("best.start")).alias("start"),
            F.col("best.length").alias("length"),
            (-F.col("best.period")).alias("period"),
            F.expr("best.length * 1000 div -best.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
            "collapsed_sha256",
        )
    )
