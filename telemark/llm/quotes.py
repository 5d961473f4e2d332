"""Conversations from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.session import Scratch

MARKS = r"^(?:[ \t]*>)+[ ]?"


def passages(text: Column) -> Column:
    """Runs of lines with one quote level, as an array of (level, text).

    A line's level is the number of ``>`` before it; the marks are taken off.
    """
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", "")).alias("level"), F.regexp_replace(line, MARKS, "").alias("text")))
    # Each run starts where the level changes; the last one ends with the text.
    starts = lambda x: F.filter(F.sequence(F.lit(1), F.size(x)), lambda k: (k == 1) | (F.get(x, k - 1)["level"] != F.get(x, k - 2)["level"]))
    runs = lambda x, at: F.transform(at, lambda k, n: F.struct(
        F.get(x, k - 1)["level"].alias("level"),
        F.array_join(F.slice(x, k, F.coalesce(F.get(at, n + 1), F.size(x) + 1) - k)["text"], "\n").alias("text")))
    # As an argument of a function, a value is computed once for all uses.
    once = lambda value, use: F.get(F.transform(F.array(value), use), 0)
    return once(lines, lambda x: once(starts(x), lambda at: runs(x, at)))


def _same(text: Column) -> Column:
    """What stays of a passage when case and white space don't count."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _keyed(parts: DataFrame) -> DataFrame:
    """Parts of passages with hashes in place of their text, without blank ones."""
    said = parts.withColumn("said", _same(F.col("said"))).where("said <> ''")
    return said.withColumn("one", F.xxhash64("said")).withColumn("two", F.hash("said")).drop("said")


def _quote_origins(split: DataFrame) -> DataFrame:
    """(conv, turn, level, origin) for each quoted passage whose message is found.

    A line that is quoted with its whole passage belongs where that passage stands, or else
    where its paragraph stands, or else where the line does. The passage belongs to the message
    that has most of its lines, of equals to the latest.
    """
    each = split.where("conv is not null and turn is not null").select("conv", "turn", F.explode("passages").alias("p")).select("conv", "turn", "p.level", "p.text")
    paragraphs, lines = F.split("text", r"\n\s*\n"), F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    # Two lines together tell a message from others that share one of them, such as a greeting.
    pairs = F.zip_with(lines, F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit("\n"), b))
    own = each.where("level = 0").select("conv", "turn", F.explode(F.array_distinct(F.concat(F.array("text"), paragraphs, pairs, lines))).alias("said"))
    own = _keyed(own).distinct().withColumn("origin", F.col("turn"))
    part = lambda paragraph, said, line: F.struct(F.xxhash64(paragraph).alias("paragraph"), said.alias("said"), F.lit(line).alias("line"))
    parts = F.concat(
        F.transform(paragraphs, lambda p: part(p, p, False)),
        F.flatten(F.transform(paragraphs, lambda p: F.transform(F.split(p, "\n"), lambda line: part(p, line, True)))),
        F.array(F.struct(F.lit(None).cast("long").alias("paragraph"), F.col("text").alias("said"), F.lit(False).alias("line"))))
    quoted = _keyed(each.where("level > 0").select("conv", "turn", "level", F.xxhash64("text").alias("passage"), F.inline(parts)))
    # At one turn quotes come first, so they see only what was said before.
    before = Window.partitionBy("conv", "one", "two").orderBy("turn", F.col("level").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = quoted.unionByName(own, allowMissingColumns=True).withColumn("origin", F.last("origin", ignorenulls=True).over(before)).where("level is not null")
    passage = ["conv", "turn", "level", "passage"]
    whole = F.max(F.when(F.col("paragraph").isNull(), F.col("origin"))).over(Window.partitionBy(*passage))
    paragraph = F.max(F.when(~F.col("line"), F.col("origin"))).over(Window.partitionBy(*passage, "paragraph"))
    placed = found.select(*passage, "line", F.coalesce(whole, paragraph, "origin").alias("origin")).where("line and origin is not null")
    return placed.groupBy(*passage, "origin").agg(F.count(F.lit(1)).alias("lines")).groupBy(*passage).agg(
        F.max(F.struct("lines", "origin"))["origin"].alias("origin")).drop("passage")


def reply_threads(messages: DataFrame, *, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Messages without quotes, each linked to the message that it replies to.

    Gives (conversation, turn, role, text, quotes, reply_to, thread, depth). A quoted passage
    belongs to the message before it, in the same conversation, that says it or most of its lines.
    Whole messages, paragraphs and single lines can be quoted; of several messages that say
    the same, the latest before the quote is meant. ``reply_to`` is the latest such turn at the
    outermost quote level that has any; ``thread`` is the turn where the chain of replies began,
    and ``depth`` its length. Sorted by conversation, thread and turn, every reply follows what it replies to.

    Case and white space don't count in quotes. A quote that nobody wrote is taken off
    all the same. Messages without conversation or turn are linked with nothing.
    Repeated turns are linked as one message.
    """
    scratch = Scratch(messages.sparkSession, "quotes")
    split = scratch.table(messages.select(
        F.col(conversation_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), passages(F.col(text_col)).alias("passages")))
    own = F.filter("passages", lambda p: p["level"] == 0)
    parents = _quote_origins(split).groupBy("conv", "turn").agg(F.min(F.struct("level", (-F.col("origin")).alias("last"))).alias("best"))
    links = scratch.table(parents.select("conv", "turn", (-F.col("best.last")).alias("reply_to"), (-F.col("best.last")).alias("thread"), F.lit(1).alias("depth"), F.lit(True).alias("open")))
    while not links.where("open").isEmpty():
        # Each round doubles how far back a message sees, until it sees where its thread began.
        further = links.select("conv", F.col("turn").alias("thread"), F.col("thread").alias("root"), F.col("depth").alias("more"), F.col("open").alias("goes_on"))
        longer = links.where("open").join(further, ["conv", "thread"], "left").select(
            "conv", "turn", "reply_to", F.coalesce("root", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("goes_on", F.lit(False)).alias("open"))
        links = scratch.table(longer.unionByName(links.where("not open")))
    return split.join(links.drop("open"), ["conv", "turn"], "left").select(
        F.col("conv").alias(conversation_col), F.col("turn").alias(turn_col), F.col("role").alias(role_col),
        F.trim(F.array_join(F.transform(own, lambda p: p["text"]), "\n")).alias("text"),
        F.size(F.filter("passages", lambda p: p["level"] > 0)).alias("quotes"), "reply_to",
        F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"))
