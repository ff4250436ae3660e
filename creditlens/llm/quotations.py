"""Conversations rebuilt from messages that quote one another.

Mail and forum messages repeat what they answer in lines that start with
``>``, one mark per level. The quoted passages are hashed and joined to the
latest earlier messages that wrote them, which shows what each message
answers. The conversation is then the messages in reply order, without their
quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import materialize

_MARKS = r"^[ \t]*((?:>[ \t]*)*)"


def quote_level(line: Column) -> Column:
    """How many quotation marks a line starts with."""
    return F.char_length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"[ \t]", ""))


def _plain(line: Column) -> Column:
    """A line as it is compared: without marks, case and runs of white space."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " ")))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), r"\r?\n")


def own_words(text: Column) -> Column:
    """A message without its quotes and without empty lines around what is left."""
    own = F.concat_ws("\n", F.filter(_lines(text), lambda line: quote_level(line) == 0))
    return F.regexp_replace(own, r"^\n+|\n+$", "")


def _hashed_lines(text: Column) -> Column:
    """The ``level`` and ``hash`` of every line that is not empty."""
    lines = F.filter(F.transform(_lines(text), lambda line: F.struct(quote_level(line).alias("level"), _plain(line).alias("plain"))),
                     lambda line: line["plain"] != "")
    return F.transform(lines, lambda line: F.struct(line["level"].alias("level"), F.md5(line["plain"]).alias("hash")))


def _runs(lines: Column) -> Column:
    """Lines cut wherever the level changes: ``level`` and the hashes of the ``lines`` of each run."""
    places = F.when(F.size(lines) > 0, F.sequence(F.lit(1), F.size(lines))).otherwise(F.array().cast("array<int>"))
    starts = F.filter(places, lambda i: (i == 1) | (F.get(lines, i - 1)["level"] != F.get(lines, i - 2)["level"]))
    ends = F.concat(F.slice(starts, 2, F.size(lines) + 1), F.array(F.size(lines) + 1))
    return F.filter(F.zip_with(starts, ends, lambda a, b: F.when(a.isNotNull(), F.struct(
        F.get(lines, a - 1)["level"].alias("level"), F.slice(lines, a, b - a)["hash"].alias("lines")))), lambda run: run.isNotNull())


def _passage(lines: Column, start: Column, size: Column) -> Column:
    return F.unhex(F.md5(F.array_join(F.slice(lines, start, size), "")))


def latest_writers(written: DataFrame, quoted: DataFrame) -> DataFrame:
    """Add to ``quoted`` the ``source``: the latest ``at`` before its own at which ``written`` has the same thread and hash.

    Both are sorted together and cut into blocks of like size, so a phrase
    that a thread repeats without end is searched by many tasks. A block
    knows the latest writer in the blocks before it.
    """
    both = quoted.withColumn("source", F.lit(None).cast(written.schema["at"].dataType)).unionByName(
        written.withColumn("source", F.col("at")), allowMissingColumns=True)
    key = ["thread", "hash"]
    both = materialize(both.withColumn("wrote", F.col("source").isNotNull()).repartitionByRange(*key, "at", "wrote").withColumn(
        "block", F.spark_partition_id()))
    before = Window.partitionBy(*key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = both.groupBy(*key, "block").agg(F.max("source").alias("last")).select(
        *key, "block", F.max("last").over(before).alias("earlier")).where("earlier is not null")
    within = Window.partitionBy(*key, "block").orderBy("at", "wrote").rowsBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("source", F.max("source").over(within)).where("not wrote").join(blocks, [*key, "block"], "left")
    return found.withColumn("source", F.coalesce("source", "earlier")).where("source is not null").drop("wrote", "block", "earlier")


def link_replies(messages: DataFrame, within: str, order: str) -> DataFrame:
    """What each quoting message answers: ``thread``, ``at`` and ``reply_to``, the ``at`` of the message answered.

    ``messages`` holds ``text``, the mailbox or thread ``within`` which
    quotes are looked up, and the ``order`` in which messages were sent. A
    passage is a run of lines quoted at one level; its source is the latest
    earlier message that wrote these lines in a row. Single lines are looked
    up as well and count where no passage of the same level is found. A
    message answers the source of its least deeply quoted text, and of several
    the latest. Messages without a thread or order answer nothing and cannot
    be quoted; a null text has no lines.
    """
    lines = messages.select(F.col(within).alias("thread"), F.col(order).alias("at"), _hashed_lines(F.col("text")).alias("all")).where(
        "thread is not null and at is not null")
    runs = materialize(lines.select("thread", "at", F.explode(_runs(F.col("all"))).alias("run")).select("thread", "at", "run.*"))
    size = F.size("lines")
    quoted = runs.where("level > 0").select("thread", "at", "level", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), _passage(F.col("lines"), F.lit(1), size).alias("hash"))),
        F.when(size > 1, F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"), F.unhex(F.md5(line)).alias("hash"))))
        .otherwise(F.array().cast("array<struct<whole: boolean, hash: binary>>")))).alias("part")).select(
        "thread", "at", "level", "part.*").distinct()
    # A message is cut into passages only of those lengths that its thread quotes.
    sizes = runs.where("level > 0").select("thread", F.explode(F.array(F.lit(1), size)).alias("size")).distinct()
    written = runs.where("level = 0").join(sizes, "thread").where(F.col("size") <= size).select(
        "thread", "at", "lines", "size", F.explode(F.sequence(F.lit(1), size - F.col("size") + 1)).alias("start")).select(
        "thread", "at", _passage(F.col("lines"), F.col("start"), F.col("size")).alias("hash")).distinct()
    return latest_writers(written, quoted).groupBy("thread", "at").agg(
        F.min_by("source", F.struct("level", ~F.col("whole"), -F.col("source").cast("long"))).alias("reply_to"))


def reply_order(replies: DataFrame) -> DataFrame:
    """Add ``root``, the first message of each chain of replies, and ``depth``, the number of replies since.

    Every pass doubles the distance that a message sees up its chain.
    """
    links = materialize(replies.withColumns({"root": F.col("reply_to"), "depth": F.lit(1).cast("long")}))
    while True:
        above = links.select("thread", F.col("at").alias("root"), F.col("root").alias("further"), F.col("depth").alias("more"))
        links = materialize(links.join(above, ["thread", "root"], "left").select(
            "thread", "at", "reply_to", F.coalesce("further", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("further").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def conversations_without_quotes(messages: DataFrame, within: str = "conv_id", order: str = "turn") -> DataFrame:
    """Every message as ``row`` with its ``own`` words and its place in the conversation.

    Sort by thread, ``root``, ``depth`` and ``order`` to read. A message that
    answers nothing has a null ``reply_to``, is its own ``root`` and has depth 0.
    Texts are read twice, for their lines and for the result, and move once.
    """
    places = reply_order(link_replies(messages, within, order))
    rows = messages.select(F.struct("*").alias("row"), F.col(within).alias("thread"), F.col(order).alias("at"))
    return rows.join(places, ["thread", "at"], "left").select(
        "row", own_words(F.col("row.text")).alias("own"), "reply_to", F.coalesce("root", "at").alias("root"),
        F.coalesce("depth", F.lit(0)).alias("depth"))
