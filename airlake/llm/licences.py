"""Licence notices in texts: which licence, where, and how much of its wording.

Templates are cut into winnowed fingerprints of three words each, kept in an inverted index.
Fingerprints of a text that the index knows name candidate templates and places; a banded
alignment then tells how much of the template stands there, and from where to where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airlake.llm import textbytes as tb
from airlake.llm.licence_notices import TEMPLATES
from airlake.sources.tables import table_path

GRAM_WORDS = 3
WINDOW = 3
BAND = 4


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = tb.lowered(data)
    starts, ends, offsets = tb.words(data, bounds)
    return tb.RangeHash(data)(starts, ends), starts, ends, offsets


def _winnowed(words: np.ndarray, short: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and values of the fingerprints: the least of every ``WINDOW`` grams.

    Any shared run of GRAM_WORDS + WINDOW - 1 words shares a fingerprint. Grams in ``short``, those
    of templates with fewer words, are fingerprints wherever they stand.
    """
    n = len(words) - GRAM_WORDS + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = np.zeros(n, np.uint64)
    for i in range(GRAM_WORDS):
        grams = tb.mix(grams + words[i : n + i])
    least = np.lib.stride_tricks.sliding_window_view(grams, min(WINDOW, n))
    at = np.unique(np.arange(len(least)) + least.argmin(axis=1))
    if short is not None:
        at = np.union1d(at, np.flatnonzero(np.isin(grams, short)))
    return at, grams[at]


def aligned(template: list[int], words: list[int], diagonal: int) -> tuple[float, int, int]:
    """Share of ``template`` found in ``words`` near ``diagonal``, and the first and last word of it.

    Longest common subsequence in a band of BAND words to either side. Of equal lengths the
    alignment that begins last counts, so the stretch is as short as the words allow.
    """
    width = 2 * BAND + 1
    before = [(0, -1, -1)] * (width + 1)  # matched words, first and last of them
    for i, word in enumerate(template):
        row = [(0, -1, -1)] * (width + 1)
        for k in range(width):
            j = diagonal + i + k - BAND
            # One word up in the template is one step to the right in the band.
            found = max(before[k + 1], row[k - 1] if k else (0, -1, -1))
            if 0 <= j < len(words) and words[j] == word:
                n, start, _ = before[k]
                found = max(found, (n + 1, start if n else j, j))
            row[k] = found
        before = row
    n, start, last = max(before, key=lambda x: (x[0], x[1], -x[2]))
    return n / len(template), start, last


class TemplateIndex:
    """Fingerprint values in order, each with the templates and places that it comes from."""

    def __init__(self, templates: dict[str, list[str]]):
        self.names, self.words, uses = [], [], {}
        for name, notices in templates.items():
            for notice in notices:
                data = np.frombuffer(notice.encode(), np.uint8)
                words, *_ = _word_hashes(data, np.array([0, len(data)]))
                for at, value in zip(*map(np.ndarray.tolist, _winnowed(words)), strict=True):
                    uses.setdefault(value, []).append((len(self.names), at))
                self.names.append(name)
                self.words.append(words.tolist())
        self.uses = uses
        self.values = np.array(sorted(uses), np.uint64)
        least = GRAM_WORDS + WINDOW - 1
        self.short = np.array([v for v, places in uses.items() if any(len(self.words[t]) < least for t, _ in places)], np.uint64)

    def find(self, words: np.ndarray, least: float) -> list[tuple[str, float, int, int]]:
        """Licence, coverage, first and last word of the notices in one text, without overlaps."""
        at, values = _winnowed(words, self.short)
        hit = np.isin(values, self.values)
        if not hit.any():
            return []
        places = sorted({
            (template, position - offset)
            for position, value in zip(at[hit].tolist(), values[hit].tolist(), strict=True)
            for template, offset in self.uses[value]
        })
        found, done = [], {}
        for template, diagonal in places:
            if template in done and diagonal - done[template] <= BAND // 2:
                continue
            own = self.words[template]
            low = max(0, diagonal - BAND)
            part = words[low : diagonal + len(own) + BAND].tolist()
            coverage, first, last = aligned(own, part, diagonal - low)
            if coverage >= least:
                done[template] = diagonal
                found.append((coverage * len(own), coverage, template, low + first, low + last))
        kept: list[tuple[str, float, int, int]] = []
        for _, coverage, template, first, last in sorted(found, key=lambda x: (-x[1], -x[0], x[3], x[2])):
            if all(last < a or first > b for _, _, a, b in kept):
                kept.append((self.names[template], coverage, first, last))
        return sorted(kept, key=lambda x: x[2])


def scan(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least_coverage: float = 0.8) -> DataFrame:
    """Licence notices: doc_id, licence, coverage, span_start, span_end, one row for each notice.

    Spans count characters. A notice must hold ``least_coverage`` of the template's words in
    order; where notices overlap, the better covered and then the longer one counts. Texts that
    are NULL, empty or without a notice give no row. Repeated rows are reported alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        known = index.values
        for batch in batches:
            data, bounds = tb.text_bytes(batch["text"])
            rows: list[tuple[int, str, float, int, int]] = []
            for first, last, part, limits in tb.chunks(data, bounds):
                words, starts, ends, offsets = _word_hashes(part, limits)
                n = len(words) - GRAM_WORDS + 1
                grams = np.zeros(max(0, n), np.uint64)
                for i in range(GRAM_WORDS if n > 0 else 0):
                    grams = tb.mix(grams + words[i : n + i])
                # Only texts that hold some indexed gram are looked at one by one.
                places = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                for i in np.unique(np.searchsorted(offsets, np.flatnonzero(known[places] == grams), "right") - 1):
                    own = slice(offsets[i], offsets[i + 1])
                    for name, coverage, a, b in index.find(words[own], least_coverage):
                        text = part[limits[i] : limits[i + 1]]
                        span = np.array([starts[own][a], ends[own][b]]) - limits[i]
                        a, b = (int(np.count_nonzero((text[:x] & 0xC0) != 0x80)) for x in span)
                        rows.append((first + int(i), name, coverage, a, b))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(columns[0], pa.int64())),
                    pa.array(columns[1], pa.string()),
                    pa.array(columns[2], pa.float64()),
                    pa.array(columns[3], pa.int64()),
                    pa.array(columns[4], pa.int64()),
                ],
                names=["doc_id", "licence", "coverage", "span_start", "span_end"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, licence string, coverage double, span_start bigint, span_end bigint"
    )


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice in every document."""
    return scan(spark.read.parquet(table_path(sf_dir, "documents")))
