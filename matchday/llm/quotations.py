"""Rebuild conversations from messages that quote each other, and leave the quotes out.

Quoted lines begin with one ``>`` for each level.  Neighbouring lines of one level form a
passage.  Its normalised text is hashed and looked up among the passages that authors wrote
themselves; the latest earlier one is its origin.  A message answers the earlier message that
wrote most of what it quotes at the first level, where rare passages weigh more, and the answers
form one conversation for each opening message.

The messages weighed are the latest that wrote a quoted passage, two neighbouring ones, or all of
them in order.  So a greeting that many write does not draw an answer away from its conversation,
and no answer is compared with everyone who wrote the same greeting.

Lookups run over time slices of each passage and conversations are followed by doubling steps,
so neither a much quoted passage nor a long conversation has to fit into one task.

Defined results: a null text has no passages; messages without id or time stand alone; repeated
rows stay and get equal results; rows that share an id are one message, sent at the earliest of
their times; of messages sent at one time only the one of greater ``message_id`` can answer the
other; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.ordering import chunked_running_max
from matchday.sources.storage import shared_dir, write_once

QUOTE = r"^(?:[ \t]*>)+"
INTRODUCTION = r"^\s*On .{1,200} wrote:\s*$"
DAY = 24 * 60 * 60 * 1_000_000


def own_text(body: Column) -> Column:
    """The lines that the author wrote."""
    lines = F.split(body, "\r?\n")
    return F.trim(F.array_join(F.filter(lines, lambda x: ~x.rlike(QUOTE) & ~x.rlike(INTRODUCTION)), "\n"), F.lit(" \n\t"))


def passages(messages: DataFrame) -> DataFrame:
    """``message_id, sent_at, run, level, passage``: runs of lines at one quote level, as hashes of their words."""
    rows = messages.select("message_id", "sent_at", F.posexplode(F.split("body", "\r?\n")).alias("line", "text"))
    rows = rows.where(~F.col("text").rlike(INTRODUCTION)).select(
        "message_id", "sent_at", "line",
        F.length(F.regexp_replace(F.regexp_extract("text", QUOTE, 0), "[^>]", "")).alias("level"),
        F.lower(F.trim(F.regexp_replace(F.regexp_replace("text", QUOTE, ""), r"\s+", " "))).alias("text"),
    )
    order = Window.partitionBy("message_id", "sent_at").orderBy("line")
    starts = (F.col("text") == "") | (F.col("level") != F.lag("level", 1, -1).over(order))
    runs = rows.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(order))
    parts = F.sort_array(F.collect_set(F.struct("line", "text")))
    joined = F.array_join(F.transform(parts, lambda p: p.text), " ")
    return (
        runs.where("text <> ''")
        .groupBy("message_id", "sent_at", "run", "level")
        .agg(F.xxhash64(joined).alias("passage"))
    )


def latest_writers(said: DataFrame) -> DataFrame:
    """``message_id, passage, source`` for each quoted passage.

    ``said`` has ``message_id``, ``sent_at`` and the passages ``own`` and ``quoted``.  The source is
    the latest earlier message, by ``(sent_at, message_id)``, that wrote the passage, or null.
    """
    # A message looks back before it writes, so its own copy of a passage hides no earlier one.
    looks, writes = 0, 1

    def placed(column: str, place: int) -> Column:
        return F.transform(column, lambda p: F.struct(p.alias("passage"), F.lit(place).alias("place")))

    rows = said.select("message_id", "sent_at", F.inline(F.concat(placed("quoted", looks), placed("own", writes))))
    rows = rows.withColumns({
        "written": F.when(F.col("place") == writes, F.struct("sent_at", "message_id")), "step": F.unix_micros("sent_at"),
    })
    found = chunked_running_max(rows, ["passage"], "step", "written", "source", chunk=DAY, ties=("message_id", "place"))
    return found.where(F.col("place") == looks).select("message_id", "passage", "source")


def link_quotations(messages: DataFrame) -> DataFrame:
    """``message_id, level, passage, origin, origin_sent_at`` for each quoted passage; no origin is null."""
    found = passages(messages.where("message_id is not null and sent_at is not null"))
    quoted = F.when(F.col("level") > 0, F.col("passage"))
    said = found.groupBy("message_id").agg(
        F.min("sent_at").alias("sent_at"),
        F.collect_set(F.when(F.col("level") == 0, F.col("passage"))).alias("own"), F.collect_set(quoted).alias("quoted"),
    )
    return found.where("level > 0").join(latest_writers(said), ["message_id", "passage"]).select(
        "message_id", "level", "passage", F.col("source.message_id").alias("origin"), F.col("source.sent_at").alias("origin_sent_at")
    )


def _with_sequences(passages: Column) -> Column:
    """The passages, each two neighbours as one, and all together as one."""
    n = F.size(passages)
    pairs = F.zip_with(passages, F.slice(passages, 2, F.greatest(n, F.lit(1))), lambda a, b: F.xxhash64(a, b))
    pairs = F.slice(pairs, 1, F.greatest(n - 1, F.lit(0)))
    return F.array_distinct(F.concat(passages, pairs, F.filter(F.array(F.xxhash64(passages)), lambda _: n > 2)))


def find_parents(messages: DataFrame) -> DataFrame:
    """``message_id, parent_id`` for each message that quotes an earlier one at the first level."""

    def in_order(level: int) -> Column:
        at_level = F.when(F.col("level") == level, F.struct("run", "passage"))
        return F.transform(F.sort_array(F.collect_set(at_level)), lambda x: x.passage)

    found = passages(messages.where("message_id is not null and sent_at is not null")).where("level <= 1")
    said = found.groupBy("message_id").agg(F.min("sent_at").alias("sent_at"), in_order(0).alias("own"), in_order(1).alias("quoted"))
    said = write_once(said, "quotes")
    keys = said.select("message_id", "sent_at", _with_sequences(F.col("own")).alias("own"), _with_sequences(F.col("quoted")).alias("quoted"))
    sources = latest_writers(keys).where("source is not null").groupBy("message_id").agg(F.collect_set("source").alias("sources"))
    sources = sources.checkpoint()
    settled = sources.where(F.size("sources") == 1).select("message_id", F.col("sources")[0].message_id.alias("parent_id"))

    open_ = sources.where(F.size("sources") > 1)
    quoted = said.join(open_, "message_id").select("message_id", "sources", F.explode(F.array_distinct("quoted")).alias("passage"))
    own = said.select(F.col("message_id").alias("writer"), F.explode(F.array_distinct("own")).alias("passage")).distinct()
    writers = own.join(quoted.select("passage").distinct(), "passage", "left_semi").groupBy("passage").agg(F.count(F.lit(1)).alias("n"))
    # Whole numbers, so that equal sums are equal in any order.
    weight = F.round(1_000_000 / F.log2(F.col("n") + 1)).cast("long")
    weighed = quoted.join(writers.select("passage", weight.alias("weight")), "passage")
    weighed = weighed.select("message_id", "passage", "weight", F.explode("sources").alias("source"))
    weighed = weighed.withColumn("writer", F.col("source.message_id")).join(own, ["writer", "passage"])
    held = weighed.groupBy("message_id", "source").agg(F.sum("weight").alias("weight"))
    best = held.groupBy("message_id").agg(F.max(F.struct("weight", "source")).source.message_id.alias("parent_id"))
    return settled.union(best)


def build_conversations(messages: DataFrame) -> DataFrame:
    """Each message without its quotes, in reply order within its conversation.

    ``messages`` has ``message_id, sent_at, author, body``.  The result has ``conversation_id``
    (its opening message), ``message_id``, ``parent_id``, ``depth``, ``sent_at``, ``author`` and
    ``text``.  Rows are sorted so that each conversation's answers follow what they answer.
    """
    shared_dir(messages.sparkSession)
    parents = find_parents(messages).checkpoint()
    # ``top`` is the farthest ancestor found so far; each step doubles the distance for those not yet at the opening.
    going = parents.select("message_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"))
    arrived = going.limit(0)
    while True:
        steps = arrived.union(going)
        onward = steps.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        joined = write_once(going.join(onward, "top", "left"), "ancestors")
        arrived = arrived.union(joined.where("next is null").select("message_id", "top", "depth"))
        going = joined.where("next is not null").select("message_id", F.col("next").alias("top"), F.col("depth") + F.col("more"))
        going = going.toDF("message_id", "top", "depth")
        if going.isEmpty():
            break
    steps = arrived
    placed = messages.select("message_id", "sent_at", "author", own_text(F.col("body")).alias("text"))
    placed = placed.join(parents, "message_id", "left").join(steps, "message_id", "left").select(
        F.coalesce("top", "message_id").alias("conversation_id"), "message_id", "parent_id",
        F.coalesce("depth", F.lit(0)).alias("depth"), "sent_at", "author", "text",
    )
    order = ["conversation_id", "sent_at", "depth", "message_id"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order)
