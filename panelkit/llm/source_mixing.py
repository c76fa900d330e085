"""Mixing sources to target weights by temperature, with DataFrame functions only."""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import materialised, running_total, with_helper_columns

#: Exponents that one pass over the source table tries; each pass narrows the interval so many times.
TRIES = 16
#: Sources whose plan is sent to every task, and the parts of a source when there are more.
MOST_SENT, SALTS = 100_000, 64


def has_words(text: str) -> Column:
    """Whether a text holds anything but white space; false for null."""
    return F.coalesce(F.col(text).rlike(r"[^\t-\r ]"), F.lit(False))


def words_in(text: str) -> Column:
    """Number of white-space separated words, as the measure of a document's tokens; 0 for null."""
    ends = F.col(text).rlike(r"^[\t-\r ]").cast("int") + F.col(text).rlike(r"[\t-\r ]\z").cast("int")
    return F.when(has_words(text), F.size(F.split(text, r"[\t-\r ]+")) - ends).otherwise(0).cast("long")


@dataclass(frozen=True)
class Mixture:
    """Mixing exponent and what it leads to, with ``parts`` ``(source, tokens, weight, repeats)``."""

    exponent: float
    entropy: float
    most_repeats: float
    parts: DataFrame


def temperature_weights(sizes: DataFrame, most_repeats: float, target_entropy: float | None = None, budget: float | None = None, passes: int = 5) -> Mixture:
    """Weights proportional to token share to a power between 0 (even) and 1 (as is).

    ``sizes`` is ``(source, tokens)``.  Bisection finds the smallest exponent
    at which no source is repeated more than ``most_repeats`` times and, if
    given, the weights' entropy (in nats) is no higher than ``target_entropy``.
    ``budget`` is the number of tokens to draw; without one, it is what lets
    every source be read once at least.  If a budget can't keep the repetition
    limit, the exponent is 1.
    """
    sizes = sizes.filter("tokens > 0")
    total, least, most = sizes.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    if not total:
        return Mixture(1.0, 0.0, 1.0, sizes.select("source", "tokens", F.lit(1.0).alias("weight"), F.lit(1.0).alias("repeats")))
    share = F.col("tokens") / F.lit(float(total))

    def tried(exponents: list[float]) -> list[tuple[float, float, float]]:
        """Sum of the powers, entropy and largest repetition for each exponent."""
        row = sizes.agg(*(x for t in exponents for x in (F.sum(F.pow(share, F.lit(t))), F.sum(F.pow(share, F.lit(t)) * F.log(share))))).first()
        out = []
        for i, t in enumerate(exponents):
            z, s = row[2 * i], row[2 * i + 1]
            drawn = budget / total if budget else z * (most / total) ** (1 - t)
            out.append((z, log(z) - t * s / z, drawn / z * (least / total) ** (t - 1)))
        return out

    low, high = 0.0, 1.0
    for _ in range(passes):
        steps = [low + (high - low) * i / TRIES for i in range(TRIES + 1)]
        good = [r <= most_repeats * (1 + 1e-9) and (target_entropy is None or h <= target_entropy) for _, h, r in tried(steps)]
        at = good.index(True) if True in good else TRIES
        low, high = steps[max(0, at - 1)], steps[at]
        if not at:
            break
    z, entropy, repeats = tried([high])[0]
    drawn = budget or total * z * (most / total) ** (1 - high)
    weight = F.pow(share, F.lit(high)) / F.lit(z)
    return Mixture(high, entropy, repeats, sizes.select("source", "tokens", weight.alias("weight"), (weight * F.lit(float(drawn)) / F.col("tokens")).alias("repeats")))


def _joined(documents: DataFrame, plan: DataFrame, source_column: str, key: Column) -> DataFrame:
    """Add each source's row of ``plan`` to its documents, without dealing texts out by source where possible.

    Up to ``MOST_SENT`` sources, a few megabytes, the plan goes to every task.
    Beyond, both sides are salted, so that a large source spreads over many tasks.
    """
    if plan.limit(MOST_SENT + 1).count() <= MOST_SENT:
        return documents.join(F.broadcast(plan), documents[source_column].eqNullSafe(plan["_source"]), "left")
    plan = plan.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = documents.withColumn("_part", F.pmod(key, F.lit(SALTS)).cast("int"))
    same = salted[source_column].eqNullSafe(plan["_source"]) & (salted["_part"] == plan["_salt"])
    return salted.join(plan, same, "left").drop("_part", "_salt")


@with_helper_columns("_source", "_whole", "_last", "_part", "_salt")
def mixed_sources(documents: DataFrame, most_repeats: float = 1.5, target_entropy: float | None = None, budget: float | None = None, seed: int = 0, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """``documents`` as a training mixture, plus ``epoch`` and ``block``.

    Sources get the weights of :func:`temperature_weights`.  A source to be
    read 2.4 times returns each document twice and a part of them, with 0.4 of
    its tokens, a third time; ``epoch`` counts from 1.  A hash deals every
    source into 4096 blocks; the part epoch takes whole blocks up to its
    budget, and of the last block the documents that still fit.  ``block`` is
    the block's place in that epoch's own permutation: writing the result
    ordered by ``epoch`` and ``block`` interleaves all sources.

    Without a budget every document is returned once at least.  A null source
    is a source of its own.  Documents without words have no tokens and are
    returned once.  Rows equal in id and text get the same number of copies.
    An empty table stays empty.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    light = materialised(documents.select(F.col(source_column).alias("source"), key.alias("_key"), words_in(text_column).alias("tokens")))
    mixture = temperature_weights(light.groupBy("source").agg(F.sum("tokens").alias("tokens")), most_repeats, target_entropy, budget)
    parts = mixture.parts.select(F.col("source").alias("_source"), F.floor(F.col("repeats") + 1e-9).alias("_whole"), ((F.col("repeats") - F.floor(F.col("repeats") + 1e-9)) * F.col("tokens")).alias("_rest"))
    placed = running_total(light.filter("tokens > 0"), ["source"], "_key", F.col("tokens"), "_before")
    # Blocks follow the unsigned order of the key; flipping the sign bit makes signed comparison agree.
    order = F.col("_key").bitwiseXOR(F.lit(-(1 << 63)))
    last = placed.join(parts, placed["source"].eqNullSafe(parts["_source"])).filter("_before + tokens <= _rest").groupBy("_source").agg(F.max(order).alias("_last"))
    plan = parts.join(last.withColumnRenamed("_source", "_of"), F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of", "_rest")
    joined = _joined(documents, materialised(plan), source_column, key)
    extra = key.bitwiseXOR(F.lit(-(1 << 63))) <= F.coalesce("_last", F.lit(-(1 << 63)))
    copies = F.when(has_words(text_column), F.coalesce(F.col("_whole") + extra.cast("int"), F.lit(1))).otherwise(1).cast("int")
    out = joined.withColumn("epoch", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))))
    block = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epoch", F.shiftrightunsigned(key, 52)), 40)
    return out.withColumn("block", block).select(*(documents.columns), *(c for c in ("epoch", "block") if c not in documents.columns))
