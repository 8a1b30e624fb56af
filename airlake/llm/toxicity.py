"""Toxicity grades by cumulative-link (proportional-odds) regression on sparse text features.

A text's features are hashed words and word beginnings, each weighted by its share among the
text's words. One weight vector is shared by all severity thresholds; the model gives the
probability of every grade, and the score of a text is its expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm import textbytes as tb
from airlake.sources.tables import table_path

FEATURE_BITS = 20
PREFIX_BYTES = 5
#: Expected severity from which a text counts as toxic.
TOXIC_FROM = 0.5


@dataclass(frozen=True)
class SeverityModel:
    """``weights`` by feature, shared by the ascending ``cuts`` between grades 0..len(cuts)."""

    weights: np.ndarray
    cuts: np.ndarray

    def expected(self, totals: np.ndarray) -> np.ndarray:
        """Expected grade: the sum over thresholds of the chance to lie above each."""
        return _sigmoid(totals[:, None] - self.cuts).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per word two feature numbers (the word, its beginning), and the words before each bound."""
    data = tb.lowered(data)
    starts, ends, offsets = tb.words(data, bounds)
    hashed = tb.RangeHash(data)
    mask = np.uint64((1 << FEATURE_BITS) - 1)
    word = hashed(starts, ends) & mask
    begin = tb.mix(hashed(starts, np.minimum(ends, starts + PREFIX_BYTES)) + np.uint64(1)) & mask
    return np.stack([word, begin], axis=1).astype(np.int64), offsets


def _word_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct features of each labelled text with their shares among its words."""
    for batch in batches:
        data, bounds = tb.text_bytes(batch["text"])
        ids, shares = [], []
        for first, last, part, limits in tb.chunks(data, bounds):
            found, offsets = _features(part, limits)
            for i in range(last - first):
                own = found[offsets[i] : offsets[i + 1]]
                feature, count = np.unique(own, return_counts=True)
                ids.append(feature.astype(np.int32).tobytes())
                shares.append((100.0 * count / max(1, len(own))).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["grade"], pa.array(ids, pa.binary()), pa.array(shares, pa.binary())],
            names=["grade", "features", "shares"],
        )


def fit(
    docs: DataFrame, grades: DataFrame, sample_per_grade: int = 1500, doubt: float = 1.5,
    penalty: float = 1e-3, steps: int = 1000,
) -> SeverityModel:
    """Fit on at most ``sample_per_grade`` labelled texts of each grade, drawn by id hash.

    ``grades`` has doc_id and an integer ``grade`` from 0; rows without either are left out.
    A feature's weight begins at the log-odds of meeting it in texts above grade 0, less ``doubt`` standard
    errors. What few texts show so weighs little, and features that say nothing about toxicity get no
    weight and add no noise to long texts. Without labelled rows the model rates every text 0.
    """
    known = grades.where("doc_id IS NOT NULL AND grade >= 0").select("doc_id", F.col("grade").cast("int"))
    top = known.agg(F.max("grade")).first()[0] or 0
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("grade") == g).orderBy(order, "doc_id").limit(sample_per_grade) for g in range(top + 1)]
    sample = picked[0]
    for more in picked[1:]:
        sample = sample.unionByName(more)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("grade", "text")
        .mapInArrow(_word_features, "grade int, features binary, shares binary")
        .toPandas()
    )
    size = 1 << FEATURE_BITS
    if rows.empty or top == 0:
        return SeverityModel(np.zeros(size), np.full(max(1, top), 20.0))
    grade = rows["grade"].to_numpy()
    row = np.repeat(np.arange(len(rows)), rows["features"].map(len) // 4)
    feature = np.frombuffer(b"".join(rows["features"]), np.int32)
    share = np.frombuffer(b"".join(rows["shares"]), np.float64)
    toxic = grade[row] > 0
    high = np.bincount(feature[toxic], minlength=size)
    low = np.bincount(feature[~toxic], minlength=size)
    n_high, n_low = max(1, (grade > 0).sum()), max(1, (grade == 0).sum())
    odds = np.log(np.maximum(high, 1) / n_high) - np.log((low + 1) / n_low)
    odds -= doubt * np.sqrt(1 / np.maximum(high, 1) + 1 / (low + 1))
    kept = np.flatnonzero((high > 0) & (odds > 0))
    place = np.full(size, -1)
    place[kept] = np.arange(len(kept))
    told = place[feature] >= 0
    row, share, feature = row[told], share[told], place[feature[told]]

    # Start from each feature's log-odds; few steps then bring the shared scale and the cuts in line.
    weights = odds[kept]
    cuts = 1.0 + np.arange(top)
    squares_w, squares_c = np.full(len(kept), 1e-8), np.full(top, 1e-8)
    at = np.arange(len(rows))
    for _ in range(steps):
        total = np.bincount(row, share * weights[feature], minlength=len(rows))
        # P(grade = g) is a difference of neighbouring sigmoids; its log has this gradient.
        s = np.hstack([np.ones((len(rows), 1)), _sigmoid(total[:, None] - cuts), np.zeros((len(rows), 1))])
        slope = s * (1 - s)
        chance = np.maximum(s[at, grade] - s[at, grade + 1], 1e-9)
        pull = (slope[at, grade] - slope[at, grade + 1]) / chance
        step_w = np.bincount(feature, pull[row] * share, minlength=len(kept)) / len(rows) - penalty * weights
        step_c = np.zeros(top)
        np.add.at(step_c, grade[grade > 0] - 1, -(slope[at, grade] / chance)[grade > 0])
        np.add.at(step_c, grade[grade < top], (slope[at, grade + 1] / chance)[grade < top])
        squares_w += step_w**2
        squares_c += (step_c / len(rows)) ** 2
        weights += 2.0 * step_w / np.sqrt(squares_w)
        cuts = np.maximum.accumulate(cuts + 0.5 * step_c / len(rows) / np.sqrt(squares_c) + 1e-6 * np.arange(top))
    every = np.zeros(size)
    every[kept] = weights
    # A grade that no sampled text has lies out of reach.
    cuts[np.arange(top) >= grade.max()] = 20.0
    return SeverityModel(every, cuts)


def _severities(model: SeverityModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Expected severity and number of words of each text."""
    data, bounds = tb.text_bytes(texts)
    severity, counts = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for first, last, part, limits in tb.chunks(data, bounds):
        found, offsets = _features(part, limits)
        n = np.diff(offsets)
        sums = tb.per_text(model.weights[found].sum(axis=1), offsets)
        severity[first:last] = np.where(n > 0, model.expected(100.0 * sums / np.maximum(n, 1)), 0.0)
        counts[first:last] = n
    return severity, counts


def rate(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Expected severity of every document: doc_id, severity (0 to the top grade), n_words.

    NULL, empty and wordless texts have severity 0. Repeated rows are rated alike and all kept;
    other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            severity, counts = _severities(shared.value, batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(severity), pa.array(counts)], names=["doc_id", "severity", "n_words"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, severity double, n_words bigint")


def harmless(docs: DataFrame, model: SeverityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs``, all columns, whose text has an expected severity below ``toxic_from``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_severities(shared.value, batch["text"])[0] < toxic_from))

    return docs.mapInArrow(keep, docs.schema)


def severity_grades(labels: DataFrame) -> DataFrame:
    """Grades from the labels table: 0 harmless, 1 toxic, 2 toxic and of low quality."""
    return labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.when(F.col("toxic") == 0, 0).when(F.col("quality") == 0, 2).otherwise(1)).alias("grade")
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    model = fit(docs, severity_grades(spark.read.parquet(table_path(sf_dir, "labels"))))
    return rate(docs, model).withColumn("toxic", F.col("severity") >= TOXIC_FROM)
