"""Language of words and texts by a linear-chain conditional random field.

Each word is scored for every language from hashed features: the word itself (lexicon), its
beginnings and endings (affixes) and its byte trigrams. Learned transitions between neighbouring
words let a text switch language. Forward-backward gives each word's language probabilities; a
text's language is the one with the highest mean probability over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.llm import textbytes as tb
from airlake.sources.tables import table_path

FEATURE_BITS = 17
AFFIX_BYTES = (1, 2, 3, 4)
#: Words that one chain labels. Longer texts take several chains, so that no task loops over a
#: whole book word by word.
CHAIN_WORDS = 256
#: Words that a chain also reads on either side, so that those at its ends have their neighbours.
OVERLAP_WORDS = 32
#: Words in one chain for fitting, where texts are strung together from short pieces anyway.
FITTED_CHAIN_WORDS = 64
UNDETERMINED = "und"
#: Parts in which the rows for fitting are picked before the last choice.
SAMPLE_BUCKETS = 16


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # feature x language
    transitions: np.ndarray  # language x next language


def _word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words in a row, and the bounds between the words' features."""
    hashed = tb.RangeHash(data)
    fixed = [hashed(starts, ends)]
    for i, n in enumerate(AFFIX_BYTES):
        fixed.append(hashed(starts, np.minimum(starts + n, ends)) + np.uint64(2 * i + 1))
        fixed.append(hashed(np.maximum(ends - n, starts), ends) + np.uint64(2 * i + 2))
    inner = np.maximum(ends - starts - 2, 0)
    bounds = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(inner + len(fixed), out=bounds[1:])
    features = np.empty(bounds[-1], np.uint64)
    for i, values in enumerate(fixed):
        features[bounds[:-1] + i] = tb.mix(values)
    at = tb.ragged(starts, inner)
    features[tb.ragged(bounds[:-1] + len(fixed), inner)] = tb.mix(hashed(at, at + 3) + np.uint64(99))
    return (features & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64), bounds


def _chains(offsets: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the chains of each text, the longest first."""
    n = np.diff(offsets)
    pieces = -(-n // longest)
    text = np.repeat(np.arange(len(n)), pieces)
    starts = tb.ragged(np.zeros(len(n), np.int64), pieces) * longest + offsets[text]
    lengths = np.minimum(longest, offsets[text + 1] - starts)
    order = np.argsort(-lengths, kind="stable")
    return starts[order], lengths[order]


def _forward_backward(
    emission: np.ndarray, transitions: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities of every word, and expected transitions over all chains."""
    chance = np.exp(emission - emission.max(axis=1, keepdims=True)) if len(emission) else emission
    step = np.exp(transitions)
    ahead, back = chance / np.maximum(chance.sum(axis=1, keepdims=True), 1e-300), np.ones_like(chance)
    expected = np.zeros_like(step)
    live = [int(np.searchsorted(-lengths, -t, "left")) for t in range(int(lengths.max(initial=0)))]
    for t in range(1, len(live)):
        at = starts[: live[t]] + t
        value = (ahead[at - 1] @ step) * chance[at]
        ahead[at] = value / value.sum(axis=1, keepdims=True)
    for t in range(len(live) - 1, 0, -1):
        at = starts[: live[t]] + t
        weighted = chance[at] * back[at]
        value = weighted @ step.T
        expected += (ahead[at - 1] / (ahead[at - 1] * value).sum(axis=1, keepdims=True)).T @ weighted * step
        back[at - 1] = value / value.sum(axis=1, keepdims=True)
    both = ahead * back
    return both / both.sum(axis=1, keepdims=True), expected


def _word_languages(emission: np.ndarray, transitions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Language probabilities of every word, from overlapping chains that each keep their inner part."""
    n = np.diff(offsets)
    pieces = -(-n // CHAIN_WORDS)
    text = np.repeat(np.arange(len(n)), pieces)
    first = tb.ragged(np.zeros(len(n), np.int64), pieces) * CHAIN_WORDS + offsets[text]
    last = np.minimum(first + CHAIN_WORDS, offsets[text + 1])
    low = np.maximum(first - OVERLAP_WORDS, offsets[text])
    lengths = np.minimum(last + OVERLAP_WORDS, offsets[text + 1]) - low
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    found, _ = _forward_backward(emission[tb.ragged(low, lengths)], transitions, starts[order], lengths[order])
    return found[tb.ragged(starts + first - low, last - first)]


def _windows(words: int):
    """One stretch of at most ``words`` words from each text, placed by the text's own hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = tb.text_bytes(batch["text"])
            stretches = []
            for i in range(batch.num_rows):
                own = data[bounds[i] : bounds[i + 1]]
                starts, ends, _ = tb.words(own, np.array([0, len(own)]), tb.LETTER_BYTES)
                spare = len(starts) - words
                first = int(own.sum() % (spare + 1)) if spare > 0 else 0
                last = min(len(starts), first + words)
                stretches.append(own[starts[first] : ends[last - 1]].tobytes() if last else b"")
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(stretches, pa.binary())], names=["lang", "stretch"])

    return cut


def _first_of_each_language(rows: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows of each language.

    They are picked within hash buckets first, so the task that settles a language reads at most
    ``n`` rows of each bucket, however many tasks read the input.
    """
    bucket = F.pmod(F.hash(*order), F.lit(SAMPLE_BUCKETS))
    for keys in (["lang", "bucket"], ["lang"]):
        rows = rows.withColumn("bucket", bucket).withColumn(
            "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        ).where(F.col("place") <= n).drop("place", "bucket")
    return rows


def fit(
    docs: DataFrame, texts_per_language: int = 300, words_per_text: int = 150, steps: int = 60, penalty: float = 1e-4
) -> LanguageModel:
    """Fit on at most ``texts_per_language`` labelled rows of each language.

    The sample is drawn by id hash, without reading any text; each text gives one stretch of at
    most ``words_per_text`` words. Pieces of 5 to 40 words from all languages are strung together,
    so the transitions are learned from text that switches language. Rows without ``lang`` are not
    used, and drawn rows without text teach nothing.
    """
    ids = docs.where("doc_id IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang").distinct()
    picked = _first_of_each_language(ids, texts_per_language, F.xxhash64("doc_id"), F.col("doc_id"))
    drawn = (
        docs.where("text IS NOT NULL AND lang IS NOT NULL")
        .join(F.broadcast(picked), ["doc_id", "lang"], "left_semi")
        .select("lang", "text").mapInArrow(_windows(words_per_text), "lang string, stretch binary")
    )
    # An id may repeat on any number of rows, so the bound holds for the stretches as well.
    kept = _first_of_each_language(drawn, texts_per_language, F.xxhash64("stretch"), F.col("stretch")).collect()
    languages = sorted({r.lang for r in kept})
    if not languages:
        return LanguageModel([], np.zeros((1 << FEATURE_BITS, 0)), np.zeros((0, 0)))
    rows = sorted((languages.index(r.lang), bytes(r.stretch)) for r in kept)

    rng = np.random.default_rng(0)
    parts, labels = [], []
    for label, stretch in rows:
        own = np.frombuffer(stretch, np.uint8)
        starts, ends, _ = tb.words(own, np.array([0, len(own)]), tb.LETTER_BYTES)
        at = 0
        while at < len(starts):
            last = min(len(starts), at + int(rng.integers(5, 41)))
            parts.append(own[starts[at] : ends[last - 1]].tobytes())
            labels.append(np.full(last - at, label))
            at = last
    mixed = rng.permutation(len(parts))
    data = tb.lowered(np.frombuffer(b" ".join(parts[i] for i in mixed), np.uint8))
    truth = np.concatenate([labels[i] for i in mixed]) if labels else np.empty(0, np.int64)
    starts, ends, offsets = tb.words(data, np.array([0, len(data)]), tb.LETTER_BYTES)
    # Words repeat: features belong to distinct words, and ``place`` leads to them.
    _, once, place = np.unique(tb.RangeHash(data)(starts, ends), return_index=True, return_inverse=True)
    features, bounds = _word_features(data, starts[once], ends[once])
    word = np.repeat(np.arange(len(once)), np.diff(bounds))
    chains, lengths = _chains(offsets, FITTED_CHAIN_WORDS)

    k, size = len(languages), 1 << FEATURE_BITS
    weights, moves = np.zeros((size, k)), np.zeros((k, k))
    squares_w, squares_m = np.full((size, k), 1e-10), np.full((k, k), 1e-10)
    actual = np.zeros((len(truth), k))
    actual[np.arange(len(truth)), truth] = 1
    linked = np.ones(len(truth), bool)
    linked[chains] = False
    linked = np.flatnonzero(linked)
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[linked - 1], truth[linked]), 1)
    for _ in range(steps if k > 1 else 0):
        emission = tb.per_text(weights[features], bounds)[place]
        found, expected = _forward_backward(emission, moves, chains, lengths)
        gap = (actual - found) / len(truth)
        gap = np.stack([np.bincount(place, gap[:, j], minlength=len(once)) for j in range(k)], axis=1)
        pull = np.stack([np.bincount(features, gap[word, j], minlength=size) for j in range(k)], axis=1)
        pull -= penalty * weights / len(truth)
        push = (seen - expected) / len(truth)
        squares_w += pull**2
        squares_m += push**2
        weights += 0.2 * pull / np.sqrt(squares_w)
        moves += 0.2 * push / np.sqrt(squares_m)
    return LanguageModel(languages, weights, moves)


def label(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score, n_words, lang_words.

    ``score`` is the mean probability of the predicted language over the text's words;
    ``lang_words`` counts the words most probably in each language, which shows mixed texts.
    A NULL text or one without a letter is ``und`` with score 0. Equal probabilities go to the
    language that comes first by name. Repeated rows are all kept;
    other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        k = len(model.languages)
        for batch in batches:
            data, bounds = tb.text_bytes(batch["text"])
            best, score = np.full(batch.num_rows, k), np.zeros(batch.num_rows)
            words, counts = np.zeros(batch.num_rows, np.int64), np.zeros((batch.num_rows, k), np.int64)
            for first, last, part, limits in tb.chunks(data, bounds) if k else ():
                part = tb.lowered(part)
                starts, ends, offsets = tb.words(part, limits, tb.LETTER_BYTES)
                if not len(starts):
                    continue
                # Words repeat: score each distinct word of the chunk once.
                _, once, place = np.unique(tb.RangeHash(part)(starts, ends), return_index=True, return_inverse=True)
                features, edges = _word_features(part, starts[once], ends[once])
                emission = tb.per_text(model.weights[features], edges)[place]
                found = _word_languages(emission, model.transitions, offsets)
                n = np.diff(offsets)
                mean = tb.per_text(found, offsets) / np.maximum(n, 1)[:, None]
                best[first:last] = np.where(n > 0, mean.argmax(axis=1), k)
                score[first:last] = np.clip(mean.max(axis=1), 0, 1)
                words[first:last] = n
                chosen = np.zeros_like(found)
                chosen[np.arange(len(found)), found.argmax(axis=1)] = 1
                counts[first:last] = np.rint(tb.per_text(chosen, offsets))
            letters = batch["has_letter"].to_numpy(zero_copy_only=False).astype(bool)
            best, score = np.where(letters, best, k), np.where(letters, score, 0.0)
            each = pa.ListArray.from_arrays(
                pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * k), pa.array(counts.ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[best], pa.string()), pa.array(score), pa.array(words), each],
                names=["doc_id", "lang_pred", "score", "n_words", "lang_words"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select(
        "doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    ).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, n_words bigint, lang_words array<bigint>")
    names = F.array(*[F.lit(name) for name in model.languages]) if model.languages else F.expr("cast(array() as array<string>)")
    return found.withColumn("lang_words", F.map_from_arrays(names, "lang_words"))


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from fitting."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit(docs.where(~held_out))
    return label(docs, model).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score", "n_words", "lang_words"
    )
