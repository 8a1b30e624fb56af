"""Benchmark items found inside documents, also with some typing errors.

An item that occurs with at most k errors contains at least one of its k + 1 pieces unchanged
(pigeonhole). One automaton finds all exact piece hits in a text; a bit-parallel edit distance
(Myers) then verifies the stretch around each hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.sources.tables import table_path

#: Characters of items searched in one pass; a larger benchmark takes several passes.
BLOCK_CHARS = 4_000_000


def folded(text: str) -> str:
    """Lower case, every white space a blank; each character keeps its place."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    for blank in "\t\n\v\f\r\xa0":
        low = low.replace(blank, " ")
    return low


def nearest(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any stretch of ``text``, and where it first ends."""
    if not pattern:
        return 0, 0
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | (1 << i)
    up, down, distance = full, 0, len(pattern)
    best, end = distance, 0
    for j, c in enumerate(text, 1):
        equal = places.get(c, 0)
        diagonal = ((((equal & up) + up) ^ up) | equal | down) & full
        right = (down | ~(diagonal | up)) & full
        left = diagonal & up
        distance += bool(right & top) - bool(left & top)
        right, left = right << 1, left << 1
        up = (left | ~(diagonal | right)) & full
        down = right & diagonal
        if distance < best:
            best, end = distance, j
    return best, end


class ItemSearch:
    """Search for a block of items, each with an error budget in proportion to its length."""

    def __init__(self, items: tuple[tuple[int, str], ...], error_rate: float):
        self.items = [(number, folded(text)) for number, text in items]
        self.budgets = [int(len(text) * error_rate) for _, text in self.items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for row, ((_, text), budget) in enumerate(zip(self.items, self.budgets, strict=True)):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if b > a:
                    pieces.setdefault(text[a:b], []).append((row, a))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, (len(piece), uses))
        if pieces:
            self.automaton.make_automaton()
        self.any = bool(pieces)

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """For each item in ``text``: item id, least distance, start and end of that match."""
        if not self.any or not text:
            return []
        text, best, tried = folded(text), {}, {}
        for last, (length, uses) in self.automaton.iter(text):
            for row, offset in uses:
                budget, item = self.budgets[row], self.items[row][1]
                start = last + 1 - length - offset
                if best.get(row, (1,))[0] == 0 or tried.get(row) == start:
                    continue
                tried[row] = start
                if text.startswith(item, start) if start >= 0 else False:
                    best[row] = (0, start, start + len(item))
                    continue
                low = max(0, start - budget)
                part = text[low : start + len(item) + budget]
                distance, end = nearest(item, part)
                if distance <= budget and distance < best.get(row, (budget + 1,))[0]:
                    _, length_back = nearest(item[::-1], part[:end][::-1])
                    best[row] = (distance, low + end - length_back, low + end)
        return [(self.items[row][0], *found) for row, found in sorted(best.items())]


@lru_cache(maxsize=1)
def _search(items: tuple[tuple[int, str], ...], error_rate: float) -> ItemSearch:
    """The search for a block, built once in each Python process and not again for every task."""
    return ItemSearch(items, error_rate)


def _item_blocks(items: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The different items that have a text, in blocks of about BLOCK_CHARS characters."""
    known = items.where("item_id IS NOT NULL AND trim(text) <> ''").select("item_id", "text").distinct()
    blocks = int((known.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) + 1
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield tuple((r.item_id, r.text) for r in rows)


def matches(docs: DataFrame, items: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """Items found in documents: doc_id, item_id, distance, match_start, match_end.

    An item may differ from the document by edits up to ``error_rate`` of its length, apart from
    case and kinds of white space. One row per document row and item, with the best match in
    characters. NULL and blank items and NULL texts match nothing; repeated item rows count once.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id bigint, distance int, match_start bigint, match_end bigint"
    found = None
    for block in _item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            search = _search(shared.value, error_rate)
            for batch in batches:
                hits = [(i, *hit) for i, text in enumerate(batch["text"]) for hit in search.find(text.as_py())]
                columns = list(zip(*hits, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(columns[0], pa.int64())),
                        pa.array(columns[1], pa.int64()),
                        pa.array(columns[2], pa.int32()),
                        pa.array(columns[3], pa.int64()),
                        pa.array(columns[4], pa.int64()),
                    ],
                    names=["doc_id", "item_id", "distance", "match_start", "match_end"],
                )

        part = docs.select("doc_id", "text").mapInArrow(scan, schema)
        found = part if found is None else found.unionByName(part)
    return found


def without_items(docs: DataFrame, items: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """The rows of ``docs``, all columns, in whose text ``matches`` finds no item."""
    for block in _item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            search = _search(shared.value, error_rate)
            for batch in batches:
                yield batch.filter(pa.array([not search.find(text.as_py()) for text in batch["text"]], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return matches(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
