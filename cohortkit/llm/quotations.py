"""Conversations rebuilt from the quotations in their messages.

Mail-like messages repeat what they answer, each line behind one ``>`` per
reply it has been through. A quoted passage - neighbouring lines of one level -
is normalised and hashed as a whole and meets the latest earlier message of the
conversation that holds it. Greetings, signatures and short answers recur, so
single lines are looked up only for passages that no message holds whole, and
a line that several messages have weighs less than one with a single source.
The message with most of the lines quoted at the first level is the one
answered. The result has every message once, without its quotations, in reply
order.

Passages and their holders are sorted together over range chunks, threads are
followed by doubling the distance in each step, and positions are numbered over
range chunks, so a conversation with a third of all messages stays spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.joins import materialize
from cohortkit.operators.ordering import number_within, range_chunks

#: The marks in front of a quoted line: ``>``, ``> >``, ``>>> `` and so on.
MARKS = r"^\s*(?:>[ \t]?)+"


def _normal(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))


def parse_lines(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, lines) of each message; lines are (level, line) without the blank ones.

    ``level`` counts the marks (0: the author's own line), ``line`` is a hash of the text behind them.
    """
    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 0)
        words = _normal(F.regexp_replace(line, MARKS, ""))
        return F.struct((F.length(marks) - F.length(F.replace(marks, F.lit(">")))).alias("level"),
                        F.when(F.length(words) > 0, F.xxhash64(words)).alias("line"))

    lines = F.filter(F.transform(F.split("text", r"\r?\n"), parsed), lambda x: x["line"].isNotNull())
    return messages.select("conv_id", "turn", lines.alias("lines")).where(F.size("lines") > 0)


def _passages(parsed: DataFrame) -> DataFrame:
    """One row per quoted passage: conv_id, turn, passage (its number), level and held (its lines)."""
    starts = F.expr("filter(sequence(1, size(lines)), i -> i = 1"
                    " or lines[i - 1].level <> lines[greatest(i - 2, 0)].level)")
    return (parsed.withColumn("starts", starts)
            .select("conv_id", "turn", "lines", "starts", F.posexplode("starts").alias("place", "start"))
            .select("conv_id", "turn", F.xxhash64("start", "lines").alias("passage"),
                    F.expr("lines[start - 1].level").alias("level"),
                    F.expr("slice(lines.line, start, coalesce(get(starts, place + 1), size(lines) + 1) - start)")
                    .alias("held"))
            .where("level > 0"))


def _holders(parsed: DataFrame, passages: DataFrame) -> DataFrame:
    """(of, turn): each message's own lines, and those runs of them that may be a quoted passage.

    A run is hashed only where a passage of its conversation has its length and first line.
    """
    own = (parsed.select("conv_id", "turn", F.expr("filter(lines, x -> x.level = 0).line").alias("own"))
           .where(F.size("own") > 0).withColumn("message", F.xxhash64("own")))
    wanted = (passages.where(F.size("held") > 1)
              .select("conv_id", F.expr("held[0]").alias("line"), F.size("held").alias("long")).distinct())
    runs = (own.select("conv_id", "turn", "message", F.size("own").alias("all"),
                       F.posexplode("own").alias("place", "line"))
            .join(wanted, ["conv_id", "line"]).where("place + long <= all")
            .groupBy("conv_id", "turn", "message").agg(F.collect_set(F.struct("place", "long")).alias("runs")))
    runs = (own.join(runs, ["conv_id", "turn", "message"]).select("conv_id", "turn", "own", F.inline("runs"))
            .select(F.expr("xxhash64(conv_id, slice(own, place + 1, long))").alias("of"), "turn"))
    lines = own.select("conv_id", "turn", F.explode("own").alias("line")).select(
        F.expr("xxhash64(conv_id, array(line))").alias("of"), "turn")
    return lines.unionByName(runs).distinct()


def _with_sources(asked: DataFrame, holders: DataFrame) -> DataFrame:
    """``asked`` (of, turn, ...) with the ``first`` and ``last`` earlier turn that holds ``of``.

    Both tables are sorted together, so a running minimum and maximum give the
    answer. A hash that spans several chunks takes over what earlier chunks hold.
    """
    chunked = range_chunks(asked.withColumn("holder", F.lit(None).cast(holders.schema["turn"].dataType))
                           .unionByName(holders.withColumn("holder", F.col("turn")), allowMissingColumns=True),
                           ["of", "turn"])
    # A question stands before a holder of the same turn: no message answers itself.
    until = (Window.partitionBy("of", "_chunk").orderBy("turn", F.col("holder").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, 0))
    edges = (chunked.groupBy("_chunk").agg(F.min("of").alias("lo"), F.max("of").alias("hi"))
             .select("_chunk", F.explode(F.array_distinct(F.array("lo", "hi"))).alias("of")))
    before = Window.partitionBy("of").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (chunked.join(F.broadcast(edges), ["of", "_chunk"], "left_semi").groupBy("of", "_chunk")
               .agg(F.min("holder").alias("lo"), F.max("holder").alias("hi"))
               .select("of", "_chunk", F.min("lo").over(before).alias("lo"), F.max("hi").over(before).alias("hi")))
    return (chunked.withColumns({"first": F.min("holder").over(until), "last": F.max("holder").over(until)})
            .where("holder is null").join(F.broadcast(earlier), ["of", "_chunk"], "left")
            .withColumns({"first": F.coalesce("lo", "first"), "last": F.coalesce("last", "hi")})
            .select(*asked.columns, "first", "last"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Every message of ``messages`` (conv_id, turn, role, text) once, in reply order.

    Returns conv_id, position (from 1), thread (turn of the thread's first
    message), depth (0 there), turn, reply_to (the turn answered, or null),
    quoted_lines, linked_lines, role and text without quoted lines.

    A quoted passage links to the latest earlier turn of its conversation that
    has it among its own lines; if there is none, each of its lines does. Lines
    that came alone and that several earlier turns have decide only between
    otherwise equal turns; after that the latest turn is the
    one answered. Quotations of unknown origin are removed all the same. A
    null text stays null; a message without a turn answers nothing. Rows that
    share conversation and turn stay separate rows with the same place in the
    thread. Other columns are ignored.
    """
    messages = messages.select("conv_id", "turn", "role", "text")
    own = F.filter(F.split("text", r"\r?\n"), lambda x: ~F.coalesce(x.rlike(MARKS), F.lit(False)))
    clean = F.trim(F.array_join(own, "\n"))

    parsed = materialize(parse_lines(messages.where("conv_id is not null and turn is not null")))
    passages = _passages(parsed)
    # A passage is looked up whole (long: its lines) and, if it has several, by line (long: 0).
    asked = (passages.select("conv_id", "turn", "passage", "level", F.inline(F.expr(
                "concat(array(struct(size(held) as long, xxhash64(conv_id, held) as of)), transform("
                "if(size(held) > 1, held, slice(held, 1, 0)), x -> struct(0 as long, xxhash64(conv_id, array(x)) as of)))"))))
    source = F.struct(F.col("last").alias("origin"), (F.col("first") == F.col("last")).alias("only"))
    votes = (_with_sources(asked, _holders(parsed, passages))
             .groupBy("conv_id", "turn", "passage", "level")
             .agg(F.max(F.when(F.col("long") > 0, source)).alias("whole"), F.sum("long").alias("count"),
                  F.max("long").alias("long"), F.collect_list(F.when(F.col("long") == 0, source)).alias("single"))
             .select("conv_id", "turn", "level", F.inline(F.expr(
                 "if(whole.origin is not null or long = 1,"
                 " array(struct(whole.origin as origin, long > 1 or whole.only as sure, count)),"
                 " transform(single, x -> struct(x.origin as origin, x.only as sure, 1L as count)))")))
             .withColumn("direct", F.when(F.col("level") == 1, F.col("count")).otherwise(0))
             .groupBy("conv_id", "turn", "origin")
             .agg(F.sum(F.when(F.col("sure"), F.col("direct")).otherwise(0)).alias("sure"),
                  F.sum("direct").alias("direct"), F.sum("count").alias("lines")))
    answered = F.max(F.when(F.col("origin").isNotNull() & (F.col("direct") > 0),
                            F.struct("sure", "direct", "origin")))
    replies = materialize(votes.groupBy("conv_id", "turn").agg(
        answered["origin"].alias("reply_to"), F.sum("lines").alias("quoted_lines"),
        F.sum(F.when(F.col("origin").isNotNull(), F.col("lines")).otherwise(0)).alias("linked_lines")))

    # Each step replaces a message's ancestor by that one's own ancestor, until all are roots.
    # Messages that have reached their root stay out of the next step's join.
    reach = materialize(replies.where("reply_to is not null").select(
        "conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"),
        F.lit(True).alias("open")))
    while not reach.where("open").isEmpty():
        above = reach.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("_thread"),
                             F.col("depth").alias("_depth"), F.col("open").alias("_open"))
        stepped = reach.where("open").drop("open").join(above, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", F.coalesce("_thread", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            F.coalesce("_open", F.lit(False)).alias("open"))
        reach = materialize(stepped.unionByName(reach.where("not open")))
    reach = reach.drop("open")

    out = (messages.withColumn("text", clean).join(replies, ["conv_id", "turn"], "left")
           .join(reach, ["conv_id", "turn"], "left")
           .withColumns({"thread": F.coalesce("thread", "turn"),
                         "depth": F.coalesce("depth", F.lit(0)),
                         "quoted_lines": F.coalesce("quoted_lines", F.lit(0)),
                         "linked_lines": F.coalesce("linked_lines", F.lit(0))}))
    out = number_within(out, "conv_id", ["thread", "turn", "role", "text"], "position")
    return out.select("conv_id", "position", "thread", "depth", "turn", "reply_to", "quoted_lines",
                      "linked_lines", "role", "text")
