"""Periodic runs, token counts and Merkle manifests against plain versions, odd rows included."""

import os
import random
from fractions import Fraction
from hashlib import sha256

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airlake.llm import manifest, periodic_runs, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, row int, runs int, ordinal int"
rng = random.Random(11)


def table(spark, rows):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, "t", 1, 2, 3) for r in rows], SCHEMA)


def text_rows(texts):
    return [(i, t, None, None, None) for i, t in texts]


# Periodic runs.


def plain_runs(words):
    """All maximal runs as (start, length, period), found by trying every period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - period:
            start = i
            while i < len(words) - period and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(24, 3 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repeating_words():
    words = [f"w{rng.randrange(rng.choice([1, 2, 40]))}" for _ in range(rng.randint(0, 300))]
    for _ in range(rng.randint(0, 3)):
        start, period = rng.randrange(len(words) + 1), rng.randint(1, 60)
        for i in range(start + period, rng.randint(start, len(words))):
            words[i] = words[i - period]
    return words


def test_periodic_runs_equal_trying_every_period(spark):
    texts = [(i, "\n ".join(repeating_words())) for i in range(400)]
    odd = [(900, None), (901, ""), (902, " \t\n"), (903, "a b " * 40), (904, "same " * 5000), (904, "same " * 5000), (None, "x y " * 12)]
    found = periodic_runs.periodic_runs(table(spark, text_rows(texts + odd))).collect()
    assert len(found) == len(texts + odd)
    rows = {r.doc_id: r for r in found}
    for i, text in texts + odd:
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = plain_runs(words) if i != 904 else [(0, 5000, 1)]
        assert [tuple(r) for r in rows[i].runs] == runs, i
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert rows[i].collapsed == (kept if runs else None)
        assert rows[i].collapsed_sha256 == sha256(kept.encode()).hexdigest()


def test_the_run_with_most_rounds_is_reported(spark):
    texts = [(i, " ".join(repeating_words())) for i in range(200)] + [(900, None)]
    found = {r.doc_id: tuple(r)[1:7] for r in periodic_runs.document_runs(table(spark, text_rows(texts))).collect()}
    for i, text in texts:
        runs = plain_runs((text or "").split())
        start, length, period = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        thousandths = 1000 * length // period if runs else None
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert found[i] == (len(runs), start, length, period, thousandths, sha256(lines.encode()).hexdigest())
    assert periodic_runs.document_runs(table(spark, [])).count() == 0


# Token counts.


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    signs = [*" \n\t'stredmlvabc123!?éß漢字\x1c\x85　😀", "՘", "࢏", "<|endoftext|>", "The", " the"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 80))) for _ in range(1500)]
    texts += ["", None, "x" * 30_000, " " * 5_000, "they'll  see 'em " * 9_000, "word" * 60]
    rows = [*enumerate(texts), (7, texts[7]), (None, "null id")]
    rules = token_counts.read_rules(path)
    found = token_counts.token_counts(table(spark, text_rows(rows)), rules).collect()
    counts = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, counts))
    assert token_counts.token_counts(table(spark, []), rules).count() == 0


def test_long_texts_are_cut_where_no_token_is(monkeypatch):
    rules = token_counts.read_rules(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE))
    text = "some  words\n\n and   more " * 50
    whole = token_counts.Counter(rules).count(text)
    monkeypatch.setattr(token_counts, "CUT_CHARS", 3)
    monkeypatch.setattr(token_counts, "REMEMBERED", 2)
    assert token_counts.Counter(rules).count(text) == whole


# Manifest.


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    order = (row[0], row[3], row[2], row[4], row[1])
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in order))


def climb(nodes, at):
    """Root of a tree, and the siblings of one leaf from the bottom up."""
    others = []
    while len(nodes) > 1:
        others += [nodes[i] for i in (at ^ 1,) if i < len(nodes)]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at //= 2
    return nodes[0], others


def test_manifest_equals_a_plain_tree(spark):
    sizes = {None: 1, "": 2, "aa": 8, "bb": 9, "cc": 77, "été": 600}
    rows = [(i, rng.choice(["été", "", None, "a:b"]), lang, "s", i % 5) for i, lang in enumerate(k for k, n in sizes.items() for _ in range(n))]
    docs = table(spark, rng.sample(rows, len(rows))).withColumn("got", F.when(F.col("doc_id") % 7 == 0, "changed").otherwise(F.col("text")))
    found = {r.doc_id: r for r in manifest.proofs(manifest.build(docs, {"text": "got"}, levels=3)).collect()}
    trees = [[leaf(r) for r in rows if r[2] == lang] for lang in sizes]
    subroots = [climb(tree, 0)[0] for tree in trees]
    i = 0
    for number, tree in enumerate(trees):
        for at, own in enumerate(tree):
            root, others = climb(subroots, number)
            row = found[i]
            assert (row.leaf, row.subroot, row.root) == (own, subroots[number], root)
            assert row.siblings == climb(tree, at)[1] + others
            assert row.verified == (row.folded_root == root) == (i % 7 != 0)
            i += 1
    assert i == len(found)


def test_manifest_of_odd_tables(spark):
    assert manifest.document_proofs(table(spark, [])).count() == 0
    one = manifest.proofs(manifest.build(table(spark, [(None,) * 5]))).collect()
    assert [(r.leaf, r.root, r.siblings, r.verified) for r in one] == [(digest("-----"), digest("-----"), [], True)]
    twice = manifest.proofs(manifest.build(table(spark, [(1, "a", "x", None, None)] * 3))).collect()
    assert len(twice) == 3 and all(r.verified for r in twice) and len({r.root for r in twice}) == 1


def test_log_positions_follow_completion_order():
    leaves = [bytes([i]) * manifest.DIGEST for i in range(13)]
    log = manifest.write_log(leaves, 4)
    nodes, level = leaves, 0
    while nodes:
        for i, node in enumerate(nodes):
            place = manifest.DIGEST * manifest.log_position(level, i, 13)
            assert log[place : place + manifest.DIGEST] == node
        nodes = [manifest.parent(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)] if level < 4 else []
        level += 1
    assert len(log) == manifest.DIGEST * manifest.subtree_size(13, 4)
