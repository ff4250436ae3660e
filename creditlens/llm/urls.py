"""URL filter: written rules first, then a character model of accepted and rejected URLs.

URLs that a rule decides train two character models of variable order, one of
accepted and one of rejected URLs. Every other URL gets the difference of its
log-likelihoods per character, and is blocked below a threshold calibrated on
URLs the models have not seen. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.session import materialize

#: Verdict, host and start of the path. The longest rule that fits a URL decides.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
#: Characters of the longest context plus the one that follows.
ORDER = 4
#: Weight of the shorter context's estimate, as a number of observations.
WEIGHT = 2.0
#: Share of URLs on either side that calibration leaves aside as outliers.
OUTLIERS = 0.02
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for null and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise(F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits a host or a domain above it and the start of the path, or null."""
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fits)


def _grams(texts: DataFrame, *keep: str) -> DataFrame:
    """One row per character of ``text``, with the characters before it."""
    padded = F.concat(F.lit("\u0002" * (ORDER - 1)), "text", F.lit("\u0003"))
    return texts.where("text <> ''").select(*keep, padded.alias("padded"), F.explode(
        F.sequence(F.lit(1), F.char_length("text") + 1)).alias("at")).select(
        *keep, F.substring("padded", F.col("at"), F.lit(ORDER)).alias("gram"))


def character_model(texts: DataFrame) -> DataFrame:
    """Log-likelihood ratio of each character after its context, from ``text``, ``accepted`` and ``rejected`` counts.

    The estimate for a context is smoothed with that for the context one
    character shorter. Texts that count for neither side only make sure that
    their contexts have a row.
    """
    counts = materialize(_grams(texts, "accepted", "rejected").groupBy("gram").agg(
        F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))
    model = None
    for length in range(1, ORDER + 1):
        level = counts.groupBy(F.substring("gram", ORDER + 1 - length, length).alias("gram")).agg(
            F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        context = Window.partitionBy(F.substring("gram", 1, length - 1))
        level = level.withColumns({f"all_{c}": F.sum(c).over(context) for c in ("accepted", "rejected")})
        if model is None:
            level = level.withColumns({"p_accepted": F.lit(1 / 256), "p_rejected": F.lit(1 / 256)})
        else:
            level = level.withColumn("shorter", F.substring("gram", 2, length - 1)).join(
                model.withColumnRenamed("gram", "shorter"), "shorter", "left")
        model = level.select("gram", *[((F.col(c) + WEIGHT * F.col(f"p_{c}")) / (F.col(f"all_{c}") + WEIGHT)).alias(f"p_{c}")
                                       for c in ("accepted", "rejected")])
    return model.select("gram", (F.ln("p_accepted") - F.ln("p_rejected")).alias("ratio"))


def mean_ratio(texts: DataFrame, model: DataFrame, *keep: str) -> DataFrame:
    """The mean ratio of each text's characters as ``score``, by the columns in ``keep``.

    Every character has its row in the model. A left join says so, and keeps
    Spark from broadcasting the characters of all texts: it judges their size
    by that of the texts, which is many times smaller.
    """
    return _grams(texts, *keep).join(model, "gram", "left").groupBy(*keep).agg(F.avg("ratio").alias("score"))


def held_out(texts: DataFrame) -> tuple[Column, Column]:
    """Which texts of a ``known`` side train the models and which calibrate them.

    A fifth of the hosts is held out. A side whose hosts all fall on the same
    part is divided by text instead, so both parts have some of either side; a
    side with a single text uses it for both.
    """
    apart = F.pmod(F.xxhash64("host"), F.lit(5)) == 0
    code = F.xxhash64("text")
    train, calibrate = ~apart, apart
    for side in texts.where("known is not null and text <> ''").groupBy("known").agg(
            F.count(F.lit(1)).alias("all"), F.count_if(apart).alias("apart"), F.min(code).alias("low"), F.max(code).alias("high")).collect():
        if side["apart"] in (0, side["all"]):
            here, out = F.col("known") == side.known, (code == side.low) | ((F.pmod(code, F.lit(5)) == 0) & (code != side.high))
            train = F.when(here, ~out | F.lit(side.low == side.high)).otherwise(train)
            calibrate = F.when(here, out).otherwise(calibrate)
    return train, calibrate


def judge_urls(pages: DataFrame, url: str = "url", rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Allow or block every URL.

    Returns the rows as ``row`` with ``host``, ``path``, ``rule`` (null where
    none fits), ``score`` and ``verdict``. URLs without a host and path score
    nothing and are blocked unless a rule allows them. Where no URL is
    accepted or none rejected by a rule, nothing can be learned and the rest
    is allowed.
    """
    host, path = split_url(F.col(url))
    parsed = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path")).withColumn(
        "found", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("text", F.concat("host", "path"))
    texts = parsed.groupBy("text").agg(F.first("host").alias("host"), F.first("found.verdict").alias("known"))
    texts = materialize(texts)
    train, calibrate = held_out(texts)
    texts = texts.select("text", "known", train.alias("train"), calibrate.alias("unseen"))
    side = lambda verdict: F.when((F.col("known") == verdict) & F.col("train"), 1).otherwise(0)
    model = character_model(texts.select("text", side("allow").alias("accepted"), side("block").alias("rejected")))
    scores = materialize(mean_ratio(texts, model, "text", "known", "unseen"))
    # Halfway between the worst accepted and the best rejected URLs among those held out.
    sides = {r.known: r.ends for r in scores.where("known is not null and unseen").groupBy("known").agg(
        F.percentile_approx("score", [OUTLIERS, 1 - OUTLIERS], 10000).alias("ends")).collect()}
    threshold = (sides["allow"][0] + sides["block"][1]) / 2 if len(sides) == 2 else float("-inf")
    judged = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    # Sorted, not broadcast: URLs take many times the size of their compressed file.
    return parsed.join(scores.select("text", "score").hint("merge"), "text", "left").select(
        "row", "host", "path", F.col("found.rule").alias("rule"), "score",
        F.coalesce("found.verdict", judged).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")).select(
        "row.page_id", "host", "path", "rule", "verdict", "score")
