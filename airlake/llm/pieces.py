"""Encoding of texts into the pieces of a SentencePiece model, and decoding back.

An Aho-Corasick automaton over all pieces reads each text once; at every byte the chain of output
links names the pieces that end there, and each relaxes the best score so far (Viterbi). The model's
scores are the order in which it merges pieces, so a piece may only follow another if merging both
together would keep the border between them; the best way then has the very pieces of the model. Tasks
run the automaton over all distinct words of a chunk side by side.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from airlake.llm import textbytes as tb
from airlake.sources.tables import table_path

MODEL_FILE = "piece_bpe_32k.model"
SPACE, NEWLINE = 32, 10
#: A byte that no piece covers is worth less than any way through real pieces.
BYTE_SCORE = -1e12
#: Borders remembered in a Python process; a later one takes the place of an earlier one.
BORDER_BITS = 21


@dataclass(frozen=True)
class Vocabulary:
    """Piece bytes with the word mark as a space, their scores, and the ids of the byte pieces."""

    pieces: tuple[bytes, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]


def read_vocabulary(model_file: str) -> Vocabulary:
    """The ordinary and byte pieces of a model file; control pieces match no text."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, scores, byte_ids = [], [], [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            pieces.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            pieces.append(b"")
        else:
            pieces.append(piece.replace("▁", " ").encode())
        scores.append(model.get_score(i))
    return Vocabulary(tuple(pieces), tuple(scores), tuple(byte_ids))


class Borders:
    """Whether the model, merging two pieces together, would keep the border between them."""

    def __init__(self, vocabulary: Vocabulary):
        in_bytes = set(vocabulary.byte_ids)
        named = [p and i not in in_bytes for i, p in enumerate(vocabulary.pieces)]
        self.texts = [p.decode() if own else "" for p, own in zip(vocabulary.pieces, named, strict=True)]
        self.rank = {t: -s for t, s in zip(self.texts, vocabulary.scores, strict=True) if t}
        # Bytes, and the beginning of a word (number 0), never merge with anything.
        self.free = np.array([not t for t in self.texts])
        self.whole = np.array([not t or self._merged(t) for t in self.texts])
        self.pairs = np.full(1 << BORDER_BITS, -1, np.int64)
        self.kept = np.zeros(1 << BORDER_BITS, bool)

    def _merged(self, text: str, border: int = 0) -> bool:
        """Whether merging keeps the border; with none, whether it makes the text one piece."""
        parts, rank = list(text), self.rank.get
        waiting = [rank(a + b, np.inf) for a, b in pairwise(parts)]
        while waiting and (least := min(waiting)) < np.inf:
            i = waiting.index(least)
            if i + 1 == border:
                return False
            parts[i] += parts.pop(i + 1)
            del waiting[i]
            border -= i + 1 < border
            if i < len(waiting):
                waiting[i] = rank(parts[i] + parts[i + 1], np.inf)
            if i:
                waiting[i - 1] = rank(parts[i - 1] + parts[i], np.inf)
        return border > 0 or len(parts) == 1

    def __call__(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        fits = self.whole[after] & (self.free[before] | self.free[after])
        open_ = np.flatnonzero(self.whole[after] & ~fits)
        pair = before[open_].astype(np.int64) << 32 | after[open_]
        slot = (tb.mix(pair.view(np.uint64)) >> np.uint64(64 - BORDER_BITS)).astype(np.int64)
        kept, new = self.kept[slot], np.flatnonzero(self.pairs[slot] != pair)
        if len(new):
            distinct, place = np.unique(pair[new], return_inverse=True)
            texts = [(self.texts[p >> 32], self.texts[p & 0xFFFFFFFF]) for p in distinct.tolist()]
            found = np.array([self._merged(a + b, len(a)) for a, b in texts])[place]
            kept[new] = found
            self.pairs[slot[new]], self.kept[slot[new]] = pair[new], found
        fits[open_] = kept
        return fits


class Automaton:
    """Transitions, output links and piece tables as arrays, for many words at once."""

    def __init__(self, vocabulary: Vocabulary):
        self.borders = Borders(vocabulary)
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}

        def add(piece: bytes, number: int) -> None:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends.setdefault(node, number)

        in_bytes = set(vocabulary.byte_ids)
        for number, piece in enumerate(vocabulary.pieces):
            # Words are encoded one by one, so pieces with a space behind anything else can't occur.
            if piece and number not in in_bytes and b" " not in piece.lstrip(b" "):
                add(piece, number)
        for byte, number in enumerate(vocabulary.byte_ids):
            add(bytes([byte]), number)

        n = len(children)
        self.next = np.zeros((n, 256), np.int32)
        self.output = np.zeros(n, np.int32)  # nearest node at which a piece ends, the node included
        self.other = np.zeros(n, np.int32)  # the one after it
        fail = np.zeros(n, np.int32)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            behind = fail[node]
            self.other[node] = self.output[behind] if node else 0
            self.output[node] = node if node in ends else self.other[node]
            if node:
                self.next[node] = self.next[behind]
            for byte, child in children[node].items():
                fail[child] = self.next[behind, byte] if node else 0
                self.next[node, byte] = child
                queue.append(child)

        self.length = np.array([len(p) for p in vocabulary.pieces], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)
        in_bytes = np.isin(np.arange(len(self.length)), vocabulary.byte_ids)
        scores = np.where(in_bytes, BYTE_SCORE, vocabulary.scores)
        self.piece = np.zeros(n, np.int32)
        self.piece[list(ends)] = list(ends.values())
        self.score = scores[self.piece]

    def best_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all given byte ranges in a row, and the bounds between the ranges."""
        order = np.argsort(starts - ends, kind="stable")
        starts, lengths = starts[order], (ends - starts)[order]
        base = np.cumsum(lengths + 1) - lengths - 1
        best = np.zeros(int((lengths + 1).sum()))
        piece = np.zeros(len(best), np.int32)
        state = np.zeros(len(starts), np.int32)
        for t in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(-lengths, -t, "left"))
            state[:live] = self.next[state[:live], data[starts[:live] + t]]
            at = base[:live] + t + 1
            node, rows = self.output[state[:live]], np.arange(live)
            top, chosen = np.full(live, -np.inf), np.zeros(live, np.int32)
            while len(rows):
                number = self.piece[node]
                start = at[rows] - self.length[number]
                score = best[start] + self.score[node]
                better = score > top[rows]
                better[better] = self.borders(piece[start[better]], number[better])
                top[rows[better]], chosen[rows[better]] = score[better], number[better]
                node = self.other[node]
                rows, node = rows[node > 0], node[node > 0]
            best[at], piece[at] = top, chosen
        used = np.zeros(len(best), bool)
        at, floor = base + lengths, base
        while len(at):
            used[at] = True
            at = at - self.length[piece[at]]
            at, floor = at[at > floor], floor[at > floor]
        per_range = np.add.reduceat(used, base) if len(base) else np.empty(0, np.int64)
        first = np.cumsum(per_range) - per_range
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        counts = per_range[back].astype(np.int64)
        bounds = np.zeros(len(order) + 1, np.int64)
        np.cumsum(counts, out=bounds[1:])
        return piece[used][tb.ragged(first[back], counts)], bounds

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the bounds between the texts."""
        # Each text starts with a space, as the model expects; an empty text has no pieces.
        full = np.flatnonzero(np.diff(bounds))
        data = np.insert(data, bounds[full], SPACE)
        added = np.zeros(len(bounds), np.int64)
        added[full + 1] = 1
        bounds = bounds + np.cumsum(added)
        # Pieces hold spaces only at their start, and no line ends. So a run of spaces and the word
        # behind it are independent of what stands before them.
        cut = (data == SPACE) | (data == NEWLINE)
        cut[1:] &= (data[1:] != SPACE) | (data[:-1] != SPACE)
        cut[bounds[:-1][full]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        distinct, once, place = np.unique(tb.RangeHash(data)(starts, ends), return_index=True, return_inverse=True)
        pieces, edges = self.best_pieces(data, starts[once], ends[once])
        counts = np.diff(edges)[place]
        ids = pieces[tb.ragged(edges[:-1][place], counts)]
        if not np.array_equal(self.joined(ids), data):  # two words of one hash
            ids, edges = self.best_pieces(data, starts, ends)
            counts = np.diff(edges)
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids, total[np.searchsorted(starts, bounds)]

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all pieces in a row."""
        return self.bytes[tb.ragged(self.start[ids], self.length[ids])]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts behind runs of piece ids, without the space in front of each."""
        edges = np.concatenate([[0], np.cumsum(self.length[ids])])[bounds]
        data = self.joined(ids).tobytes()
        return [data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(edges[:-1], edges[1:], strict=True)]


@lru_cache(maxsize=1)
def _automaton(vocabulary: Vocabulary) -> Automaton:
    """The automaton of a vocabulary, built once in each Python process."""
    return Automaton(vocabulary)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pieces of every whole text: doc_id, token_ids, n_tokens, round_trip.

    ``round_trip`` tells that the ids decode to exactly the text. A NULL or empty text has no
    pieces. Repeated rows are all kept; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value)
        for batch in batches:
            data, bounds = tb.text_bytes(batch["text"])
            for first, last, part, limits in tb.chunks(data, bounds):
                ids, edges = automaton.encode(part, limits)
                same = _same_texts(automaton, ids, edges, part, limits)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, last - first),
                        pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids)),
                        pa.array(np.diff(edges)),
                        pa.array(same),
                    ],
                    names=["doc_id", "token_ids", "n_tokens", "round_trip"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, token_ids array<int>, n_tokens bigint, round_trip boolean"
    )


def _same_texts(
    automaton: Automaton, ids: np.ndarray, edges: np.ndarray, data: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """For each text, whether its ids join to its bytes with one space in front."""
    joined = automaton.joined(ids)
    ends = np.concatenate([[0], np.cumsum(automaton.length[ids])])[edges]
    full = np.diff(bounds) > 0
    fits = np.diff(ends) == np.diff(bounds) + full
    if not fits.all():
        return fits & False
    kept = np.ones(len(joined), bool)
    kept[ends[:-1][full]] = False
    differs = np.concatenate([[0], np.cumsum(joined[kept] != data)])
    return differs[bounds[1:]] == differs[bounds[:-1]]


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts of encoded documents: doc_id, text. NULL or no ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value)
        for batch in batches:
            lists = batch["token_ids"].to_pylist()
            bounds = np.concatenate([[0], np.cumsum([len(x or ()) for x in lists], dtype=np.int64)]).astype(np.int64)
            ids = np.array([i for x in lists for i in x or ()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(automaton.decode(ids, bounds), pa.string())], names=["doc_id", "text"]
            )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, text string")


def default_vocabulary() -> Vocabulary:
    """The 32,000-piece model in the folder that the environment names in TOKENIZER_DIR."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return encode(docs, default_vocabulary())
