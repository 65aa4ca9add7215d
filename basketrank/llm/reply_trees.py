"""Reply trees to chat-formatted training conversations.

Messages point to the message they answer. Self-joins that double their reach
each time give every message its ancestors, branches are ranked by the mean
score of their messages, and each chosen path from the root to a leaf becomes
one text. Each turn is written as

    <|turn|>ROLE
    TEXT<|end|>

Inside roles and texts a backslash is written as two and ``<|`` as ``<\\|`` (in
roles also a line feed as backslash and line feed), so a control string never
comes from a message and :func:`read_turns` gets every message back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketrank.session import checkpoint_root

TURN, END = "<|turn|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def read_turns(formatted: Column) -> Column:
    """The messages of a formatted conversation: array of (role, text), in order."""
    def turn(piece):
        head = F.regexp_extract(piece, r"(?s)^((?:[^\\\n]|\\.)*+)\n", 1)
        body = F.substring(piece, F.length(head) + 2, F.length(piece) - F.length(head) - 1 - len(END))
        return F.struct(unescape(head).alias("role"), unescape(body).alias("text"))
    pieces = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, without escapes."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def _branches(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Sum of scores and number of messages from each message up to its root, and for
    each power of two the table (tree, id, ancestor at that distance)."""
    step = nodes.select("tree", "id", F.col("parent").alias("up"), "score", F.lit(1).cast("long").alias("n"))
    jumps, reach, total = [], 1, None
    while True:
        step = step.checkpoint()
        jumps.append(step.select("tree", "id", "up").filter("up is not null"))
        total = total if total is not None else step.count()
        if reach > total or not jumps[-1].take(1):  # a chain longer than the table is a loop
            return step, jumps
        far = step.select("tree", F.col("id").alias("up"), F.col("up").alias("up2"),
                          F.col("score").alias("score2"), F.col("n").alias("n2"))
        on = step.join(far, ["tree", "up"]).select(  # only messages that have not reached their root
            "tree", "id", F.col("up2").alias("up"), (F.col("score") + F.col("score2")).alias("score"),
            (F.col("n") + F.col("n2")).alias("n"))
        step = step.filter("up is null").unionByName(on)
        reach *= 2


def format_reply_trees(messages: DataFrame, branches: int | None = None, loss_role: str = "assistant") -> DataFrame:
    """One formatted conversation for each chosen root-to-leaf path.

    ``messages`` has tree, id, parent, role, text and score; other columns are
    ignored. ``branches`` keeps the best paths of each tree by mean score (ties:
    smaller leaf id); None keeps all. Null roles and texts count as empty, null
    scores as 0. A parent that is null or not in the tree makes a root. Rows with
    a null tree or id are left out, of rows that repeat an id one is kept, and
    messages that answer each other in a loop have no root and give no path.

    Returns tree, leaf, rank (from 1), n_turns, formatted and loss_spans: the
    texts of ``loss_role`` as code point ranges (start, end exclusive).
    """
    checkpoint_root(messages.sparkSession)
    one = (messages.filter("tree is not null and id is not null").groupBy("tree", "id")
           .agg(F.min(F.struct(F.col("parent"), F.coalesce("role", F.lit("")).alias("role"),
                               F.coalesce("text", F.lit("")).alias("text"),
                               F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))).alias("m"))
           .select("tree", "id", "m.*"))
    known = one.select("tree", F.col("id").alias("parent"), F.lit(True).alias("found"))
    nodes = one.join(known, ["tree", "parent"], "left").select(
        "tree", "id", F.when(F.col("found"), F.col("parent")).alias("parent"), "score")
    sums, jumps = _branches(nodes)
    leaves = (sums.filter("up is null")
              .join(jumps[0].select("tree", F.col("up").alias("id")).distinct(), ["tree", "id"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("n")), "id"))
    chosen = leaves.select("tree", F.col("id").alias("leaf"), F.col("n").alias("n_turns"), rank.alias("rank"))
    if branches is not None:
        chosen = chosen.filter(F.col("rank") <= branches)
    paths = chosen.select("*", F.col("leaf").alias("id"), F.lit(0).cast("long").alias("above"))
    for k, jump in enumerate(jumps):
        paths = paths.checkpoint()
        paths = paths.unionByName(paths.join(jump, ["tree", "id"]).select(
            "tree", "leaf", "n_turns", "rank", F.col("up").alias("id"), (F.col("above") + 2**k).alias("above")))

    head = F.concat(F.lit(TURN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    turns = (paths.join(one.select("tree", "id", "role", "text"), ["tree", "id"])
             .withColumns({"head": head, "body": escape(F.col("text"))})
             .withColumn("size", F.length("head") + F.length("body") + len(END)))
    start = F.sum("size").over(Window.partitionBy("tree", "leaf").orderBy(F.desc("above"))) - F.col("size")
    turns = turns.withColumn("start", start + F.length("head")).groupBy("tree", "leaf", "rank", "n_turns").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("start").cast("int").alias("start"), (F.col("start") + F.length("body")).cast("int").alias("end"),
            F.concat("head", "body", F.lit(END)).alias("piece"), (F.col("role") == loss_role).alias("loss")))).alias("t"))
    return turns.select(
        "tree", "leaf", "rank", "n_turns",
        F.array_join(F.transform("t", lambda x: x["piece"]), "").alias("formatted"),
        F.transform(F.filter("t", lambda x: x["loss"]), lambda x: F.struct(x["start"], x["end"])).alias("loss_spans"))
