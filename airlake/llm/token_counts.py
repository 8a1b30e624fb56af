"""Token counts of whole texts under a byte-level BPE vocabulary, mostly without encoding them.

A text is split into pre-tokens (a word with the blank before it, a number, a run of marks). Merging
never crosses their borders. For most entries of the vocabulary it can be proven once, by merging the
entry's own bytes, that it comes out as one token; a pre-token equal to such an entry counts 1 without
any work. Only the remaining pre-tokens are merged, each distinct one once per Python process.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airlake.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.json"
#: How the vocabulary's tokenizer splits a text before it merges bytes.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A pre-token always begins at white space behind any other character, so a text may be cut there.
CUT = regex.compile(r"(?<=\S)\s")
CUT_CHARS = 1 << 20
#: Up to this many bytes, plain lists merge a word faster than a heap.
SHORT = 200
#: Merged pre-tokens remembered in a Python process before it starts anew.
REMEMBERED = 1 << 19


@dataclass(frozen=True)
class Merges:
    """``rank`` of a pair of tokens (the left one in the upper 32 bits), and by rank the ``token`` it makes.

    Bytes are the tokens 0 to 255.
    """

    rank: dict[int, int]
    token: list[int]


@dataclass(frozen=True)
class MergeRules:
    """What counting needs: merges, proven whole tokens, special strings, and the file's text."""

    merges: Merges
    whole: frozenset[str]
    special: tuple[str, ...]
    source: str


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def merged(word: bytes, rules: Merges) -> list[int]:
    """The tokens of one pre-token: the pair of lowest rank joins first, the leftmost of equals."""
    if len(word) > SHORT:
        return _merged_long(word, rules)
    parts, rank, none = list(word), rules.rank.get, len(rules.token)
    waiting = [rank(a << 32 | b, none) for a, b in pairwise(parts)]
    while waiting and (least := min(waiting)) < none:
        i = waiting.index(least)
        parts[i] = joined = rules.token[least]
        del parts[i + 1], waiting[i]
        if i < len(waiting):
            waiting[i] = rank(joined << 32 | parts[i + 1], none)
        if i:
            waiting[i - 1] = rank(parts[i - 1] << 32 | joined, none)
    return parts


def _merged_long(word: bytes, rules: Merges) -> list[int]:
    """The same merges with a heap of pairs and links between parts, for words of any length."""
    parts, size = list(word), len(word)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    waiting = [(rules.rank[a << 32 | b], i) for i, (a, b) in enumerate(pairwise(parts)) if a << 32 | b in rules.rank]
    heapify(waiting)
    while waiting:
        rank, i = heappop(waiting)
        j = after[i]
        # An entry is out of date once either part has joined another.
        if parts[i] < 0 or j == size or rules.rank.get(parts[i] << 32 | parts[j]) != rank:
            continue
        parts[i], parts[j] = rules.token[rank], -1
        after[i] = after[j]
        if after[j] < size:
            before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < size and (pair := parts[a] << 32 | parts[b]) in rules.rank:
                heappush(waiting, (rules.rank[pair], a))
    return [p for p in parts if p >= 0]


def read_rules(vocabulary_file: str) -> MergeRules:
    """Merge rules of a tokenizer file, with the proof which entries encode alone as one token."""
    with open(vocabulary_file, encoding="utf-8") as file:
        source = file.read()
    content = json.loads(source)
    letters = _byte_letters()

    def to_bytes(entry: str) -> bytes:
        return bytes(letters[c] for c in entry)

    numbers = {bytes([b]): b for b in range(256)}
    merges = Merges({}, [])
    for pair in content["model"]["merges"]:
        left, right = map(to_bytes, pair.split(" ") if isinstance(pair, str) else pair)
        merges.rank[numbers[left] << 32 | numbers[right]] = len(merges.token)
        merges.token.append(numbers.setdefault(left + right, len(numbers)))
    special = {t["content"] for t in content["added_tokens"]}
    whole = set()
    for entry in content["model"]["vocab"].keys() - special:
        word = to_bytes(entry)
        try:
            text = word.decode()
        except UnicodeDecodeError:  # part of a character, so never a pre-token
            continue
        if len(merged(word, merges)) == 1:
            whole.add(text)
    return MergeRules(merges, frozenset(whole), tuple(sorted(special, key=len, reverse=True)), source)


class Counter(dict):
    """Tokens by pre-token: 1 for proven entries, merged at first sight for all others."""

    def __init__(self, rules: MergeRules):
        self.rules = rules
        self.special = regex.compile("|".join(map(regex.escape, rules.special))) if rules.special else None
        self.library = Tokenizer.from_str(rules.source).pre_tokenizer
        self.agreed: set[str] = set()
        self.disputed: set[str] = set()
        self.start_anew()

    def start_anew(self) -> None:
        self.clear()
        self.update(dict.fromkeys(self.rules.whole, 1))

    def __missing__(self, word: str) -> int:
        count = self[word] = len(merged(word.encode(), self.rules.merges))
        return count

    def count(self, text: str) -> int:
        """Tokens of a text, each special string in it being one."""
        if self.special is None:
            return self._plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._plain, parts))

    def _plain(self, text: str) -> int:
        split = self._library_split if self._is_disputed(text) else PRE_TOKEN.findall
        total = start = 0
        while start < len(text):
            cut = CUT.search(text, start + CUT_CHARS) if len(text) - start > CUT_CHARS else None
            end = cut.start() if cut else len(text)
            total += sum(map(self.__getitem__, split(text[start:end])))
            start = end
            if len(self) > len(self.rules.whole) + REMEMBERED:
                self.start_anew()
        return total

    def _library_split(self, text: str) -> list[str]:
        return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]

    def _is_disputed(self, text: str) -> bool:
        """Whether a character in it is a letter or number only in another release of Unicode.

        Each character is tried once in all places where its kind matters.
        """
        if text.isascii():
            return False
        new = set(text) - self.agreed
        for c in new - self.disputed:
            probe = f"a{c}{c} 1{c}!{c}b"
            same = self._library_split(probe) == PRE_TOKEN.findall(probe)
            (self.agreed if same else self.disputed).add(c)
        return not new <= self.agreed


@lru_cache(maxsize=1)
def _counter(shared: Broadcast) -> Counter:
    """The counter of broadcast rules, built once in each Python process."""
    return Counter(shared.value)


def token_counts(docs: DataFrame, rules: MergeRules) -> DataFrame:
    """Size of every whole text: doc_id, n_bytes (UTF-8), n_tokens.

    NULL counts as an empty text, which has no tokens. Repeated rows are all kept; other columns are
    not read. Bytes that are no valid UTF-8 count as the replacement character.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared)
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            counts = [counter.count(t.as_py().decode("utf-8", "replace")) if t.is_valid else 0 for t in texts]
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], sizes, pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")


def document_tokens(spark: SparkSession, sf_dir: str, limit: int = 1024) -> DataFrame:
    """Token count of every document, and whether it is over the limit of a context window."""
    rules = read_rules(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return token_counts(docs, rules).withColumn("over_limit", F.col("n_tokens") > limit)
