"""Conversations rebuilt from messages that quote one another.

A quoted line starts with one ``>`` for each level it was quoted at. Quotes are normalised,
hashed and traced to the latest earlier message that wrote the same: first whole, then,
where no message has all of it, line by line. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.operators.running import carry_totals
from txnwatch.session import new_run_dir, shared_root

QUOTE = r"^(?:[ \t]{0,3}>)+"


def plain_passage(line: Column) -> Column:
    """The line's letters and digits, lower-cased, single spaces between them."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def quote_levels(messages: DataFrame) -> DataFrame:
    """``(message_id, sent_at, level, passages, whole, deeper)`` for each level of quoting at which
    a message has text: the hashes of its lines, of all its text, and of all text one level
    deeper (null without any). Level 0 is the message's own. Line ends count as spaces in
    ``whole``, so a wrapped quote still equals its original."""
    def parse(x: Column) -> Column:
        marks = F.when(F.contains(x, F.lit(">")), F.regexp_extract(x, QUOTE, 0)).otherwise("")
        return F.struct(F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), plain_passage(F.substr(x, F.length(marks) + 1)).alias("plain"))

    def level(n: Column) -> Column:
        here = F.transform(F.filter("lines", lambda x: x["level"] == n), lambda x: x["plain"])
        return F.struct(n.alias("level"), F.transform(here, lambda x: F.xxhash64(x)).alias("passages"), F.xxhash64(F.array_join(here, " ")).alias("whole"))

    lines = F.filter(F.transform(F.split(F.col("text").cast("string"), r"\r?\n"), parse), lambda x: x["plain"] != "")
    numbers = F.array_distinct(F.transform("lines", lambda x: x["level"]))
    deeper = F.filter("levels", lambda x: x["level"] == F.col("at.level") + 1)
    # The outer form keeps the planner from parsing every text twice, to look for empty ones first.
    return (messages.where("message_id is not null and sent_at is not null")
            .select("message_id", "sent_at", lines.alias("lines"))
            .select("message_id", "sent_at", F.transform(numbers, level).alias("levels"))
            .select("message_id", "sent_at", "levels", F.explode_outer("levels").alias("at")).where("at is not null")
            .select("message_id", "sent_at", "at.*", F.get(deeper, F.lit(0))["whole"].alias("deeper")))


def without_quotes(text: Column) -> Column:
    """The text's own lines."""
    return F.trim(F.array_join(F.filter(F.split(text, r"\r?\n"), lambda x: ~x.rlike(QUOTE)), "\n"), F.lit(" \n\t"))


def _latest_senders(units: DataFrame) -> DataFrame:
    """The quoted rows of ``units`` (``level`` above 0) whose ``unit`` was sent before: with the
    latest message that sent it, ``source``, and how many had, ``senders``."""
    own = F.col("level") == 0
    rows = units.withColumns({"own": own.cast("int"), "senders": own.cast("long"),
                              "source": F.when(own, F.struct("sent_at", "message_id"))}).checkpoint()
    # Messages of one moment never answer one another: at equal times, quotes come first.
    both, so_far = carry_totals(rows, ["unit"], ["sent_at", "own"], {"source": F.max, "senders": F.sum})
    return (both.withColumns({"source": F.max("source").over(so_far), "senders": F.sum("senders").over(so_far)})
            .where("not _carried and own = 0 and source is not null").select(*units.columns, "source", "senders"))


def _whole_links(levels: DataFrame) -> DataFrame:
    """Links of quotes that hold all of the original's own text. Of several such originals, one
    that itself quotes what the message quotes one level deeper comes first."""
    key = lambda context, unit: F.struct(F.lit(context).alias("context"), unit.alias("unit"))
    both = F.when(F.col("deeper").isNotNull(), F.xxhash64("whole", "deeper"))
    units = (levels.select("message_id", "sent_at", "level", F.size(F.array_distinct("passages")).cast("long").alias("passages"),
                           F.explode(F.array(key(False, F.col("whole")), key(True, both))).alias("u"))
             .select("message_id", "sent_at", "level", "passages", "u.*").where("unit is not null"))
    return (_latest_senders(units).groupBy("message_id", "level").agg(F.max(F.struct("context", "source", "passages")).alias("best"))
            .select("message_id", "level", "best.source", "best.passages", F.lit(1.0).alias("score")))


def _line_links(levels: DataFrame, found: DataFrame) -> DataFrame:
    """Links of all other quotes, by their lines and pairs of adjacent lines. Each counts for
    the latest message that sent it, and the less the more messages had sent it."""
    def units(rows: DataFrame) -> DataFrame:
        pairs = F.zip_with("passages", F.slice("passages", F.lit(2), F.size("passages")), lambda x, y: F.array(x, y))
        runs = F.concat(F.transform("passages", lambda x: F.array(x)), F.filter(pairs, lambda x: x[1].isNotNull()))
        return (rows.select("message_id", "sent_at", "level", F.explode_outer(F.array_distinct(runs)).alias("passages"))
                .withColumn("unit", F.xxhash64("passages")))

    quotes = units(levels.where("level > 0").join(found.select("message_id", "level"), ["message_id", "level"], "left_anti")).checkpoint()
    own = units(levels.where("level = 0")).join(quotes.select("unit").distinct(), "unit", "left_semi").select(quotes.columns)
    return (_latest_senders(quotes.union(own)).groupBy("message_id", "level", "source")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_set("passages")))).cast("long").alias("passages"),
                 F.sum(1 / F.col("senders")).alias("score")))


def quotation_links(messages: DataFrame) -> DataFrame:
    """``(message_id, level, original_id, original_sent_at, passages, score)``: how many passages
    a message quotes at each level from each original, and how surely they are from it.

    An original was sent before the message that quotes it. A quote of a message's whole own
    text has that message as its only original (if several wrote the same: the latest, ties:
    the largest id). Any other quote is traced line by line, each line to the latest message
    that has it among its own; lines that many have written count for little in ``score``.
    """
    spark = messages.sparkSession
    folder = new_run_dir(spark, "quotations")
    quote_levels(messages).write.parquet(folder)
    levels = spark.read.parquet(folder)
    whole = _whole_links(levels).checkpoint()
    return whole.unionByName(_line_links(levels, whole)).select(
        "message_id", "level", F.col("source.message_id").alias("original_id"), F.col("source.sent_at").alias("original_sent_at"),
        "passages", "score")


def reply_conversations(messages: DataFrame) -> DataFrame:
    """``(conversation_id, depth, message_id, sent_at, parent_id, text)`` for every message
    of ``(message_id, sent_at, text)``, each reply after what it answers, without quotes.

    A message answers the original that it quotes most surely at the lowest level (ties:
    the latest). A conversation is named by its first message; a message that
    quotes nothing known starts its own. Null and empty texts give an empty text. Rows
    with a null ``message_id`` or ``sent_at`` stand alone; repeated rows stay repeated.
    """
    shared_root(messages.sparkSession)
    rows = messages.select("message_id", "sent_at", "text")
    parents = (quotation_links(rows).groupBy("message_id")
               .agg(F.max(F.struct(-F.col("level"), "score", "original_sent_at", "original_id")).alias("best"))
               .select("message_id", F.col("best.original_id").alias("parent_id")).checkpoint())
    # Every answer points to its parent, then to ever farther ancestors; those that have
    # reached a first message are settled and only looked up by the others.
    tree = parents.select("message_id", F.col("parent_id").alias("up"), F.lit(1).alias("depth"), F.lit(False).alias("settled"))
    while True:
        above = tree.select(F.col("message_id").alias("up"), F.col("up").alias("top"), F.col("depth").alias("more"), F.col("settled").alias("done"))
        moved = tree.where("not settled").join(above, "up", "left").select(
            "message_id", F.coalesce("top", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("done", F.lit(True)).alias("settled"))
        tree = tree.where("settled").union(moved).checkpoint()
        if not tree.where("not settled").limit(1).count():
            break
    placed = tree.drop("settled").join(parents, "message_id")
    return (rows.join(placed, "message_id", "left")
            .select(F.coalesce("up", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    "message_id", "sent_at", "parent_id", F.coalesce(without_quotes(F.col("text")), F.lit("")).alias("text"))
            .orderBy("conversation_id", "depth", "sent_at", "message_id"))
