"""Mixing sources: token weights are raked to target shares, then documents are drawn by them.

Iterative proportional fitting scales the tokens of every combination of source, language and topic
until each source, language and topic holds its target share. All steps are DataFrame operations:
documents are summed to combinations first, and only those few rows are scaled again and again.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.columns import documents
from reelstats.session import Materializer

#: Words that mark a topic; a document has the topic of which it holds the most, the first if equal.
TOPICS = {
    "software": ["license", "token", "copyright", "version", "http"],
    "contact": ["@", "+1 (", "555-", "phone", "mail"],
    "tables": [" | ", "\t", "###", "***"],
}
#: The columns to rake, the one to be met exactly last.
MARGINS = ("topic", "lang", "source")
#: Target shares are the present token shares to this power, so that small sources gain.
FLATTEN = 0.9
#: Share of all words to draw; small enough that ordinary corpora can still meet their targets.
DRAWN = 0.6


def topic_of(text: Column) -> Column:
    """The topic whose marks the text holds most of, or "general"."""
    lower = F.lower(text)
    scores = [
        F.struct(sum(F.contains(lower, F.lit(x)).cast("int") for x in marks).alias("n"), F.lit(-k).alias("k"), F.lit(name).alias("topic"))
        for k, (name, marks) in enumerate(TOPICS.items())
    ]
    best = F.greatest(*scores)
    return F.when(best["n"] > 0, best["topic"]).otherwise("general")


def flat_targets(cells: DataFrame, margin: str, power: float = FLATTEN) -> DataFrame:
    """Target shares of one margin: its token shares to ``power``, scaled to sum to 1."""
    shares = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))
    return shares.join(F.broadcast(shares.agg(F.sum("target").alias("_all")))).select(margin, (F.col("target") / F.col("_all")).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4, rounds: int = 200) -> DataFrame:
    """``cells`` with ``weight``: its ``tokens`` scaled so that every margin's shares meet their targets.

    ``targets`` holds, by column of ``cells``, a table of that column and its ``target`` share. One
    round scales every margin in turn. It ends when a round changes the share of no value of a margin
    by more than ``tolerance`` of it, or after ``rounds``. Where the targets contradict one another, the
    last margin is met and the others come as near as they can; single cells may then shrink for ever,
    but the shares settle. A value without a target gets weight 0.
    """
    store = Materializer(cells.sparkSession, "raking")
    fixed = {m: store.save(t) for m, t in targets.items()}
    cells = store.save(cells.withColumn("weight", F.col("tokens").cast("double")))
    for _ in range(rounds):
        new = cells.withColumnRenamed("weight", "_before")
        new = new.withColumn("weight", F.col("_before"))
        for margin, target in fixed.items():
            factor = new.groupBy(margin).agg(F.sum("weight").alias("_sum")).join(target, margin)
            factor = factor.select(margin, F.when(F.col("_sum") > 0, F.col("target") / F.col("_sum")).otherwise(0).alias("_factor"))
            new = new.join(factor, margin, "left").withColumn("weight", F.col("weight") * F.coalesce("_factor", F.lit(0.0))).drop("_factor")
        new = store.save(new)
        sums = new.groupingSets([[m] for m in fixed], *fixed).agg(F.sum("weight").alias("now"), F.sum("_before").alias("before"))
        changed = sums.where(F.abs(F.col("now") - F.col("before")) > tolerance * F.col("before")).limit(1).count()
        cells = new.drop("_before")
        if not changed:
            break
    return cells


def unmet(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.01) -> DataFrame:
    """Rows ``margin, value, target, share`` of the targets that raked ``cells`` miss by more than ``tolerance``."""
    total, rows = F.lit(cells.agg(F.sum("weight")).first()[0] or 1.0), []
    for margin, target in targets.items():
        shares = cells.groupBy(margin).agg((F.sum("weight") / total).alias("share"))
        both = target.join(shares, margin, "left").select(F.lit(margin).alias("margin"), F.col(margin).alias("value"), "target", F.coalesce("share", F.lit(0.0)).alias("share"))
        rows.append(both.where(F.abs(F.col("share") - F.col("target")) > tolerance))
    return reduce(DataFrame.union, rows)


def with_probability(cells: DataFrame, share: float) -> DataFrame:
    """``cells`` with the ``probability`` that draws ``share`` of all ``tokens`` in proportion to ``weight``.

    A cell that has fewer tokens than its part is drawn whole, and the others make up for it.
    """
    wanted, scale = F.col("weight"), 0.0
    tokens, weight = cells.agg(F.sum("tokens"), F.sum("weight")).first()
    following = share * tokens / weight if weight else 0.0
    while following > scale * (1 + 1e-9):
        scale = following
        whole = wanted * scale >= F.col("tokens")
        full, rest = cells.agg(F.sum(F.when(whole, F.col("tokens"))), F.sum(F.when(~whole, wanted))).first()
        following = (share * tokens - (full or 0)) / rest if rest else scale
    return cells.withColumn("probability", F.least(F.lit(1.0), wanted * scale / F.col("tokens")))


def mix(
    docs: DataFrame, power: float = FLATTEN, seed: int = 0, share: float = DRAWN, targets: dict[str, dict[str, float]] | None = None
) -> DataFrame:
    """``docs`` with ``topic``, ``n_words``, ``probability`` and ``drawn``.

    Each source, language and topic has a target share of the drawn words. ``targets`` gives them by column
    and value, such as ``{"lang": {"en": 0.7, "de": 0.3}}``; values that it leaves out aren't drawn, and a
    column that it leaves out gets ``flat_targets``. Targets that can't all be met are logged as a warning.
    Documents that already have a ``topic`` keep it; others get one by the words they hold.
    A document is drawn with the probability that gives its combination the raked weight, scaled so that
    ``share`` of all words is drawn; a combination too small for its weight is drawn whole. Draws depend on the id and ``seed`` alone. A missing source or
    language is a value of its own, a missing text has no words and the probability of its combination.
    """
    described = docs.withColumn("n_words", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)))
    if "topic" not in docs.columns:
        described = described.withColumn("topic", topic_of(F.coalesce("text", F.lit(""))))
    keys = {m: F.coalesce(F.col(m).cast("string"), F.lit("")).alias(m) for m in MARGINS}
    cells = described.groupBy(*keys.values()).agg(F.sum(F.col("n_words") + 1).alias("tokens"))
    store = Materializer(docs.sparkSession, "mixing")
    cells = store.save(cells)
    spark, given = docs.sparkSession, targets or {}
    tables = {m: spark.createDataFrame(list(given[m].items()), f"{m} string, target double") if m in given else flat_targets(cells, m, power) for m in MARGINS}
    raked = rake(cells, tables)
    if given and (missed := unmet(raked, tables).limit(20).collect()):
        logging.getLogger(__name__).warning("targets that can't be met: %s", [tuple(r) for r in missed])
    rates = with_probability(raked, share).select(*[F.col(m).alias(f"_{m}") for m in MARGINS], "probability")
    same = [keys[m] == F.col(f"_{m}") for m in MARGINS]
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**53)) / float(2**53)
    joined = described.drop("probability").join(rates, same, "left").drop(*[f"_{m}" for m in MARGINS])
    return joined.withColumn("drawn", chance < F.col("probability"))


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's topic, words, probability in the mix and whether it is drawn."""
    mixed = mix(documents(spark, root).select("doc_id", "text", "lang", "source"))
    return mixed.select("doc_id", "source", "lang", "topic", "n_words", "probability", "drawn")
