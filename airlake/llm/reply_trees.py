"""Training conversations from reply trees.

A tree of messages holds one conversation for each path from its root to a leaf. Self-joins that
double the reach of every message's link upwards enumerate the paths in as many rounds as the
depth has binary digits; branches are ranked by score and each chosen path is written as one text
whose marks can't be forged by what people wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.session import stage

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
MAX_ROUNDS = 40


def escaped(text: Column) -> Column:
    """``text`` without the sequence that starts a mark: ``<|`` gets a backslash inside."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def conversation_trees(conversations: DataFrame) -> DataFrame:
    """Linear conversations as trees: every row answers the one before it.

    Rows go by turn, those without a turn last, equal turns by role and text. Repeated rows stay
    turns of their own. The table has no votes, so all replies score alike.
    """
    order = Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()
    )
    return conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).alias("node_id"), "role", "text"
    ).select(
        "tree_id", "node_id", F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def branches(messages: DataFrame, per_tree: int | None = None) -> DataFrame:
    """Paths from root to leaf: tree_id, branch (1 is the best), path of node ids.

    Branches are ranked by the mean score of their messages, ties by path; ``per_tree`` keeps the
    best so many. A message whose parent is not there counts as a root. A NULL score counts 0.
    """
    spark = messages.sparkSession
    nodes = messages.select("tree_id", "node_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = nodes.select(F.col("tree_id").alias("up_tree"), F.col("node_id").alias("up")).distinct()
    replied = nodes.where("parent_id IS NOT NULL").select("tree_id", F.col("parent_id").alias("node_id")).distinct()
    same = F.col("tree_id").eqNullSafe(F.col("up_tree"))
    links = (
        nodes.join(parents, same & (F.col("parent_id") == F.col("up")), "left")
        .join(
            replied.select(F.col("tree_id").alias("t"), F.col("node_id").alias("n"), F.lit(True).alias("replied")),
            F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("node_id") == F.col("n")), "left",
        )
        .select(
            "tree_id", "node_id", "up", F.col("replied").isNull().alias("leaf"),
            F.array("node_id").alias("path"), F.col("score").alias("total"),
        )
    )
    for _ in range(MAX_ROUNDS):
        links = stage(spark, links, "reply-links")
        if links.where("up IS NOT NULL").isEmpty():
            break
        above = links.select(
            F.col("tree_id").alias("up_tree"), F.col("node_id").alias("up_node"), F.col("up").alias("next_up"),
            F.col("path").alias("up_path"), F.col("total").alias("up_total"),
        )
        links = links.join(above, same & (F.col("up") == F.col("up_node")), "left").select(
            "tree_id", "node_id", F.col("next_up").alias("up"), "leaf",
            F.when(F.col("up_node").isNull(), F.col("path")).otherwise(F.concat("up_path", "path")).alias("path"),
            (F.col("total") + F.coalesce("up_total", F.lit(0.0))).alias("total"),
        )
    else:
        raise ValueError("messages answer each other in a circle")
    best = Window.partitionBy("tree_id").orderBy((F.col("total") / F.size("path")).desc(), "path")
    ranked = links.where("leaf").select("tree_id", "path", F.row_number().over(best).alias("branch"))
    return ranked if per_tree is None else ranked.where(F.col("branch") <= per_tree)


def format_branches(messages: DataFrame, per_tree: int | None = None) -> DataFrame:
    """One text for each branch: tree_id, branch, formatted, loss_mask.

    Each turn is written as TURN role BODY text END, with role and text escaped and NULL as
    empty. ``loss_mask`` lists start and length, in characters from 0, of the texts to learn from:
    those of LEARNED_ROLE.
    """
    turns = branches(messages, per_tree).select("tree_id", "branch", F.posexplode("path").alias("place", "node"))
    said = messages.select(F.col("tree_id").alias("t"), F.col("node_id").alias("n"), "role", "text")
    head = F.concat(F.lit(TURN), escaped(F.coalesce("role", F.lit(""))), F.lit(BODY))
    order = Window.partitionBy("tree_id", "branch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    written = (
        turns.join(said, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n")))
        .select(
            "tree_id", "branch", "place", head.alias("head"), escaped(F.coalesce("text", F.lit(""))).alias("body"),
            (F.col("role") == LEARNED_ROLE).alias("learned"),
        )
        .withColumn("chars", F.length("body"))
        .withColumn("until", F.sum(F.length("head") + F.col("chars") + len(END)).over(order) - len(END))
    )
    return (
        written.groupBy("tree_id", "branch")
        .agg(
            F.array_sort(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(END)).alias("turn")))).alias("turns"),
            F.array_sort(
                F.collect_list(
                    F.when(
                        F.col("learned"),
                        F.struct((F.col("until") - F.col("chars")).alias("start"), F.col("chars").cast("long").alias("length"), "place"),
                    )
                )
            ).alias("mask"),
        )
        .select(
            "tree_id", "branch", F.array_join("turns.turn", "").alias("formatted"),
            F.transform("mask", lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length"))).alias("loss_mask"),
        )
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """What a formatted text says: its turns as role and text, and all text under the loss mask."""
    turn = F.split("formatted", r"<\|end\|>", -1)
    turns = F.transform(
        F.slice(turn, 1, F.size(turn) - 1),
        lambda x: F.struct(
            unescaped(F.substring(F.split_part(x, F.lit(BODY), F.lit(1)), len(TURN) + 1, 1 << 30)).alias("role"),
            unescaped(F.split_part(x, F.lit(BODY), F.lit(2))).alias("text"),
        ),
    )
    learned = F.transform(
        "loss_mask",
        lambda x: unescaped(F.col("formatted").substr((x["start"] + 1).cast("int"), x["length"].cast("int"))),
    )
    return formatted.withColumn("turns", turns).withColumn("learned", F.array_join(learned, ""))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digest of every formatted conversation, read back from its text.

    conv_id, n_turns, turns_sha256 (role, line end, text, line end for each turn), loss_chars,
    loss_sha256 (all text to learn from) and formatted_chars.
    """
    back = read_back(format_branches(conversation_trees(conversations)))
    told = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return back.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "branch",
    )
