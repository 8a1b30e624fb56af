"""A Merkle manifest of a dataset: one root for all rows, and for each row the proof that it belongs.

Leaves are dealt to aligned builders of 1,024 neighbours. A builder appends each node's digest to its
log when the node is complete, so children come before their parent and a builder's root comes last.
Where any node lies in such a log follows from the sizes of the subtrees before it, so proofs are read
from the logs by position, without searching or joining single nodes. The builders' roots are the
leaves of the next round, until one root is left; then the proofs are extended from the top down.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.session import stage

LEVELS = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST = 32
#: In a path, one byte before each sibling's digest: on which side it stands, or that there is none.
LEFT, RIGHT, ALONE = b"l", b"r", b"-"


def parent(*children: bytes) -> bytes:
    """Digest of the children's digests, joined as lowercase hexadecimal text."""
    return sha256("".join(c.hex() for c in children).encode()).digest()


def write_log(leaves: list[bytes], levels: int) -> bytes:
    """Digests of all nodes above and including the leaves, in the order in which they are completed."""
    log: list[bytes] = []
    waiting: list[tuple[int, bytes]] = []  # complete nodes without a parent, the lowest last

    def complete(level: int, node: bytes, last: bool) -> None:
        log.append(node)
        while level < levels and ((pair := bool(waiting) and waiting[-1][0] == level) or last):
            node = parent(waiting.pop()[1], node) if pair else parent(node)
            level += 1
            log.append(node)
        waiting.append((level, node))

    for i, leaf in enumerate(leaves, 1):
        complete(0, leaf, i == len(leaves))
    return b"".join(log)


def subtree_size(leaves: int, level: int) -> int:
    """Nodes of a subtree whose top is at ``level``; its right edge may be incomplete."""
    return sum(-(-leaves >> k) for k in range(level + 1))


def log_position(level: int, index: int, leaves: int) -> int:
    """Where the log holds the ``index``-th node of a level, for a builder with so many leaves."""
    start = index << level
    before = 2 * start - start.bit_count()
    return before + subtree_size(min(leaves - start, 1 << level), level) - 1


def path(log: bytes, at: int, leaves: int, levels: int) -> bytes:
    """The siblings that lead from a leaf to its builder's root, each with its side."""
    steps = []
    for level in range(levels):
        index = (at >> level) ^ 1
        if index << level >= leaves:
            steps.append(ALONE + bytes(DIGEST))
            continue
        place = DIGEST * log_position(level, index, leaves)
        steps.append((RIGHT if index & 1 else LEFT) + log[place : place + DIGEST])
    return b"".join(steps)


def siblings(way: bytes) -> list[str]:
    """The siblings' digests along a path, as hexadecimal text."""
    step = DIGEST + 1
    return [way[i + 1 : i + step].hex() for i in range(0, len(way), step) if way[i : i + 1] != ALONE]


def folded(leaf: bytes, way: bytes) -> bytes:
    """The root that follows from a leaf and its path."""
    node = leaf
    for i in range(0, len(way), DIGEST + 1):
        side, other = way[i : i + 1], way[i + 1 : i + 1 + DIGEST]
        node = parent(node) if side == ALONE else parent(other, node) if side == LEFT else parent(node, other)
    return node


def leaf_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of a row's fields in order, each as ``<UTF-8 bytes>:<value>``, or ``-`` if NULL."""
    texts = [c.cast("string") for c in fields.values()]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def _numbered(spark: SparkSession, rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with ``ordinal``, gapless from 0 in each tree, and ``n_nodes``, the tree's number of rows.

    Rows are range-partitioned and sorted, so a large tree is spread over many tasks, and written once,
    so a lost executor can't change the order of equal rows. Only counts by task are summed up.
    """
    placed = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stage(spark, placed.withColumn("place", F.monotonically_increasing_id()), "manifest-rows")
    task = F.shiftright("place", 33).alias("task")
    runs = placed.groupBy("tree", task).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "tree",
        "task",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("n_nodes"),
    )
    return (
        placed.withColumn("task", task)
        .join(stage(spark, runs, "manifest-counts"), ["tree", "task"])
        .withColumn("ordinal", F.col("place") + F.col("shift"))
        .drop("task", "place", "shift")
    )


def _levels(n_nodes: int, most: int) -> int:
    """Levels that a builder adds: all of them unless it holds its whole tree."""
    return min(most, (n_nodes - 1).bit_length())


def _built(nodes: DataFrame, carried: list[str], most: int) -> DataFrame:
    """One row per builder: its log, and the carried columns of its leaves as lists in order."""

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("ordinal")
        log = write_log(table["digest"].to_pylist(), _levels(key[2].as_py(), most))
        columns = [pa.array([k.as_py()], k.type) for k in key]
        lists = [pa.array([table[c].to_pylist()], pa.list_(table[c].type)) for c in carried]
        return pa.Table.from_arrays(
            [*columns, pa.array([len(table)], pa.int32()), pa.array([log], pa.binary()), *lists],
            names=["tree", "block", "n_nodes", "leaves", "log", *carried],
        )

    kinds = "".join(f", {c} array<{nodes.schema[c].dataType.simpleString()}>" for c in carried)
    block = F.shiftright("ordinal", most).alias("block")
    return (
        nodes.select("tree", block, "n_nodes", "ordinal", "digest", *carried)
        .groupBy("tree", "block", "n_nodes")
        .applyInArrow(build, f"tree string, block bigint, n_nodes bigint, leaves int, log binary{kinds}")
    )


def _grown(spark: SparkSession, nodes: DataFrame, carried: list[str], most: int) -> list[DataFrame]:
    """Rounds of builders from the leaves up; in the last one each tree has a single builder."""
    rounds = []
    while True:
        built = stage(spark, _built(nodes, carried, most), "manifest-logs")
        rounds.append(built)
        if (built.agg(F.max("block")).first()[0] or 0) == 0:
            return rounds
        nodes = _roots(built).withColumn("n_nodes", F.shiftright(F.col("n_nodes") + ((1 << most) - 1), most))
        carried = []


def _roots(built: DataFrame) -> DataFrame:
    root = F.substring("log", -DIGEST, DIGEST)
    return built.select("tree", F.col("block").alias("ordinal"), "n_nodes", root.alias("digest"))


def _descended(rounds: list[DataFrame], tops: DataFrame, most: int) -> DataFrame:
    """Builders of the lowest round, each with its path to the very top.

    ``tops`` has each tree's path from its root upwards, and columns that are passed down with it.
    """
    above = tops.withColumn("block", F.lit(0).cast("bigint"))
    passed = [c for c in above.columns if c not in ("tree", "block", "above")]
    for built in reversed(rounds[1:]):
        above = _paths(built.join(above, ["tree", "block"]), passed, most)
    return rounds[0].join(above, ["tree", "block"])


def _paths(built: DataFrame, passed: list[str], most: int) -> DataFrame:
    """The path of each leaf of some builders, as the path above the builder of one round lower."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n, levels = row["leaves"], _levels(row["n_nodes"], most)
                ways = [path(row["log"], i, n, levels) + row["above"] for i in range(n)]
                first = row["block"] << most
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["tree"]] * n, pa.string()),
                        pa.array(range(first, first + n), pa.int64()),
                        pa.array(ways, pa.binary()),
                        *[pa.array([row[c]] * n, pa.binary()) for c in passed],
                    ],
                    names=["tree", "block", "above", *passed],
                )

    kinds = "".join(f", {c} binary" for c in passed)
    columns = ["tree", "block", "n_nodes", "leaves", "log", "above", *passed]
    return built.select(*columns).mapInArrow(run, f"tree string, block bigint, above binary{kinds}")


@dataclass(frozen=True)
class Manifest:
    """Builder logs of one tree per language, and of the tree over the languages' roots."""

    languages: list[DataFrame]
    subroots: DataFrame
    top: list[DataFrame]
    levels: int


def build(docs: DataFrame, received: dict[str, str] | None = None, levels: int = LEVELS) -> Manifest:
    """Write the manifest of ``docs`` (doc_id, source, lang, n_chars, text) to the shared folder.

    ``received`` names columns that hold some fields as another party received them, such as
    ``{"text": "downloaded_text"}``; their leaves are carried along to be checked against the manifest.
    A builder takes ``2 ** levels`` neighbouring leaves; their number does not change any digest.
    In each language rows go by doc_id, equal ones by digest, with NULL first. Other columns are not read.
    """
    spark = docs.sparkSession
    fields = {c: F.col(c) for c in FIELDS}
    own = leaf_digest(fields)
    changed = {c: F.col(other) for c, other in (received or {}).items()}
    same = F.lit(True)
    for field, value in changed.items():
        same = same & fields[field].eqNullSafe(value)
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),  # NULL first, apart from ''
        "doc_id",
        own.alias("digest"),
        F.when(~same, leaf_digest(fields | changed)).alias("other"),
    )
    # Written first, as finding the ranges for sorting reads the rows twice: texts are read and hashed once.
    leaves = stage(spark, leaves, "manifest-leaves")
    languages = _grown(spark, _numbered(spark, leaves, ["doc_id", "digest"]), ["doc_id", "other"], levels)
    named = _roots(languages[-1]).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = stage(spark, _numbered(spark, named, ["name"]), "manifest-languages")
    return Manifest(languages, subroots, _grown(spark, subroots, [], levels), levels)


def proofs(manifest: Manifest) -> DataFrame:
    """Per row: doc_id, leaf, subroot (its language), root, siblings, folded_root and verified.

    ``siblings`` are the digests on the way from the leaf to the root. ``folded_root`` follows from them
    and the row as received; the row is verified if that is the root. Repeated rows each have their
    own leaf. An empty table has no rows.
    """
    most = manifest.levels
    root = _roots(manifest.top[-1]).select("tree", F.col("digest").alias("root"), F.lit(b"").alias("above"))
    ways = _paths(_descended(manifest.top, root, most), ["root"], most)
    tops = manifest.subroots.join(ways.withColumnRenamed("block", "ordinal").drop("tree"), "ordinal").select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "above"
    )
    built = _descended(manifest.languages, tops, most)
    kind = built.schema["doc_id"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                ids = row["doc_id"].flatten()
                yield pa.RecordBatch.from_arrays(
                    [ids, *_proven(row.drop_columns(["doc_id"]).to_pylist()[0], most)],
                    names=["doc_id", "leaf", "subroot", "root", "siblings", "folded_root", "verified"],
                )

    return built.mapInArrow(
        run,
        f"doc_id {kind}, leaf string, subroot string, root string, siblings array<string>, "
        "folded_root string, verified boolean",
    )


def _proven(row: dict, most: int) -> list[pa.Array]:
    log, n, levels = row["log"], row["leaves"], _levels(row["n_nodes"], most)
    leaves, proof, roots = [], [], []
    for i, other in enumerate(row["other"]):
        place = DIGEST * log_position(0, i, n)
        leaf = log[place : place + DIGEST]
        way = path(log, i, n, levels) + row["above"]
        leaves.append(leaf.hex())
        proof.append(siblings(way))
        roots.append(folded(leaf if other is None else other, way).hex())
    root = row["root"].hex()
    return [
        pa.array(leaves, pa.string()),
        pa.array([row["subroot"].hex()] * n, pa.string()),
        pa.array([root] * n, pa.string()),
        pa.array(proof, pa.list_(pa.string())),
        pa.array(roots, pa.string()),
        pa.array([r == root for r in roots], pa.bool_()),
    ]


def document_proofs(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """Proof of every document as one digest over its siblings, checked with the fields as received."""
    proof = F.sha2(F.array_join("siblings", "").cast("binary"), 256).alias("proof_sha256")
    found = proofs(build(docs, received))
    return found.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified")
