"""Conversations from messages that quote each other.

Replies in mail and forums quote what they answer, with one ``>`` for each level.
Every quoted line, and each quoted message as a whole, is looked up by a hash of its
normalised text among what earlier messages said themselves. A quoted message is also
looked up together with what it quotes in turn, which tells a "Yes." in one conversation
from that in another. The message that most of the nearest quotation comes from is the
one replied to. Following replies to their beginning gives conversations, with the
quotations removed.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemweave.llm.store import Scratch

#: Spans of time in which the latest message with a passage is looked for one by one, so that no task gets all of a common passage.
SPANS = 256
_MARKS = r"^(?:[ \t]*>)+"
#: A line that announces a quotation, such as "On Monday, Ann wrote:", in four languages.
_ANNOUNCES = r"(?i)\b(wrote|schrieb|écrit|escribió)\b[^:]*:\s*$"


def _lines(text: F.Column) -> F.Column:
    """The lines of a text with their quote level and what stands behind the marks, without those that announce a quotation."""

    def parse(line: F.Column) -> F.Column:
        marks = F.regexp_extract(line, _MARKS, 0)
        body = F.regexp_replace(F.substr(line, F.length(marks) + 1), r"^ |\r$", "")
        return F.struct(F.length(F.regexp_replace(marks, r"[ \t]", "")).alias("level"), F.when(F.length(marks) > 0, body).otherwise(line).alias("body"))

    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), parse)
    # Each line beside the next one; looking that up by its place would parse the text again for every line.
    following = F.zip_with(lines, F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))), lambda line, after: F.struct(line.alias("line"), after["level"].alias("next")))
    kept = F.filter(following, lambda row: ~(F.regexp_like(row["line"]["body"], F.lit(_ANNOUNCES)) & (F.coalesce(row["next"], F.lit(0)) > row["line"]["level"])))
    return F.transform(kept, lambda row: row["line"])


def _normalised(text: F.Column) -> F.Column:
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def _passages(lines: DataFrame) -> DataFrame:
    """What can be looked up of each message: sent, span, level, and the passage's hash, weight and depth.

    A line has depth 0, and all lines of a level together depth 1. Depth 2 is a level with
    the next deeper one, and depth 3 with all deeper ones. Blank lines are left out.
    """
    levels = F.array_sort(F.array_distinct(F.transform("lines", lambda line: line["level"])))
    bodies = F.transform("lines", lambda line: F.struct(line["level"].alias("level"), _normalised(line["body"]).alias("body")))
    spoken = lines.select("channel", "sent", "span", F.filter(bodies, lambda line: line["body"] != "").alias("lines"))
    texts = F.transform("levels", lambda level: F.array_join(F.transform(F.filter("lines", lambda line: line["level"] == level), lambda line: line["body"]), "\n"))
    whole = spoken.withColumn("levels", levels).withColumn("texts", texts)

    def passage(level: F.Column, depth: int, *parts: F.Column) -> F.Column:
        size = sum((F.length(part) for part in parts), F.lit(0))
        return F.struct(level.alias("level"), F.xxhash64("channel", *parts).alias("hash"), size.alias("weight"), F.lit(depth).alias("depth"))

    single = F.transform("lines", lambda line: passage(line["level"], 0, line["body"]))
    stacks = F.flatten(F.transform("levels", lambda level, at: F.array(
        passage(level, 1, F.get("texts", at)),
        passage(level, 2, F.get("texts", at), F.coalesce(F.get("texts", at + 1), F.lit(""))),
        passage(level, 3, F.array_join(F.slice("texts", at + 1, F.size("texts")), "\n\n")),
    )))
    return whole.select("sent", "span", F.explode(F.concat(single, stacks)).alias("passage")).select("sent", "span", "passage.*").distinct()


def _latest_earlier(passages: DataFrame) -> DataFrame:
    """Per quoted passage: the latest earlier message (origin) that says it itself, if any."""
    keys = ["hash", "weight", "depth"]
    said = F.col("level") == 0
    # In order of time, quotations before what is said at the same time.
    so_far = Window.partitionBy(*keys, "span").orderBy("sent", said).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = passages.withColumn("near", F.last(F.when(said, F.col("sent")), ignorenulls=True).over(so_far)).where(~said)
    spans = passages.where(said).groupBy(*keys, "span").agg(F.max("sent").alias("origin"))
    by_span = spans.groupBy(*keys).agg(F.collect_list(F.struct("span", "origin")).alias("spans"))
    before = F.array_max(F.transform(F.filter("spans", lambda row: row["span"] < F.col("span")), lambda row: row["origin"]))
    return near.join(by_span, keys).withColumn("origin", F.coalesce("near", before)).where("origin is not null").drop("near", "spans")


def _beginnings(parents: DataFrame, scratch: Scratch) -> DataFrame:
    """First message and number of steps to it, for each (node, parent).

    Every round doubles the steps taken, and only messages that have not arrived take part.
    """
    replies = parents.select(F.col("node").alias("top"), F.lit(True).alias("open"))
    current = scratch.write(
        parents.select("node", F.col("parent").alias("top"), F.lit(1).cast("long").alias("depth"))
        .join(replies, "top", "left")
        .select("node", "top", "depth", F.coalesce("open", F.lit(False)).alias("open")),
        "steps_0",
    )
    step = 0
    while not current.where("open").isEmpty():
        above = current.select(F.col("node").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"), F.col("open").alias("going"))
        moved = current.where("open").join(above, "top").select("node", F.col("higher").alias("top"), F.col("depth") + F.col("more"), "going")
        following = scratch.write(current.where("not open").union(moved), f"steps_{step + 1}")
        scratch.remove(f"steps_{step}")
        current, step = following, step + 1
    return current.drop("open")


def link_quotations(messages: DataFrame, scratch: Scratch) -> DataFrame:
    """Conversations from ``messages`` (message_id, channel, sent_at, role, text).

    Returns, ordered by conversation and time: conversation_id (its first message),
    message_id, parent_id (null for first messages), depth (replies up to the first
    message), role, and the text without quotations and the lines that announce them.

    Only messages of the same channel (null is one too) are linked, and only to earlier
    ones; equal times go by message_id. ``sent_at`` is a number or a timestamp, and null
    comes first. If several earlier messages say the same, those count that quoted the
    same in turn, and among these the latest. Quotations of unknown messages link through
    the next deeper level, if any. Messages that quote nothing, null and empty texts start
    conversations. Rows that repeat a message_id share its place, and each keeps its text.
    Rows without a message_id stay alone, with a null conversation.
    """
    steps = [number / SPANS for number in range(1, SPANS)]
    bounds = messages.agg(F.percentile_approx("sent_at", steps, 10 * SPANS)).first()[0] or []
    span = F.size(F.filter(F.lit(sorted({*bounds}) or [0]), lambda bound: bound < F.col("sent_at"))) if bounds else F.lit(0)
    lines = scratch.write(
        messages.select(
            F.col("message_id"), F.col("channel"), F.struct("sent_at", "message_id").alias("sent"), F.coalesce(span, F.lit(0)).alias("span"),
            F.col("role"), _lines(F.col("text")).alias("lines"),
        ),
        "lines",
    )
    passages = scratch.write(_passages(lines.where("message_id is not null")), "passages")
    votes = _latest_earlier(passages).groupBy("sent", "level", "origin").agg(F.max("depth").alias("depth"), F.sum("weight").alias("weight"))
    best = votes.groupBy(F.col("sent.message_id").alias("node")).agg(F.max(F.struct(-F.col("level"), F.col("depth"), F.col("weight"), F.col("origin"))).alias("best"))
    parents = scratch.write(best.select("node", F.col("best.origin.message_id").alias("parent")).where("node <> parent"), "parents")
    places = parents.join(_beginnings(parents, scratch), "node")

    own = F.filter("lines", lambda line: line["level"] == 0)
    text = F.trim(F.array_join(F.transform(own, lambda line: line["body"]), "\n"))
    return (
        lines.join(places, lines["message_id"] == places["node"], "left")
        .select(
            F.coalesce("top", "message_id").alias("conversation_id"),
            "message_id",
            F.col("parent").alias("parent_id"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            F.col("sent.sent_at").alias("sent_at"),
            "role",
            text.alias("text"),
        )
        .orderBy("conversation_id", "sent_at", "message_id")
    )
