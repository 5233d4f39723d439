"""Mixing of sources to target weights, by temperature.

Each source's share of all tokens is raised to one exponent between 0 (all
sources equal) and 1 (as they are). The exponent is found by narrowing an
interval until the mixture meets a limit on repetition or a target entropy.
The weights are then realised by reading each source a whole number of times,
and once more up to its token budget in a random order held in blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import saved

_CUTS = 32
_BLOCK_ROWS = 1024
_FEW_SOURCES = 100_000  # rows of five numbers that may be broadcast


def _exponent(sources: DataFrame, max_passes: float, entropy: float | None) -> float:
    """The exponent closest to 0 within ``max_passes``, at most the one with ``entropy``."""
    low, high = 0.0, 1.0
    for _ in range(4):  # each pass narrows the interval by _CUTS
        tries = [low + (high - low) * i / _CUTS for i in range(_CUTS + 1)]
        share = F.exp(F.col("x") * F.ln("tokens"))
        found = (sources.select("tokens", F.explode(F.array(*map(F.lit, tries))).alias("x"))
                        .groupBy("x")
                        .agg(F.sum(share).alias("all"), F.sum(share * F.ln("tokens")).alias("logs"),
                             F.max("tokens").alias("most"), F.min("tokens").alias("least"))
                        .orderBy("x").collect())
        if not found:
            return 1.0
        fits = []
        for r in found:
            if entropy is None:
                fits.append((r["most"] / r["least"]) ** (1 - r["x"]) <= max_passes)
            else:
                fits.append(math.log(r["all"]) - r["x"] * r["logs"] / r["all"] <= entropy)
        first = fits.index(True) if True in fits else _CUTS
        low, high = tries[max(first - 1, 0)], tries[first]
    return high


def mix_sources(documents: DataFrame, max_passes: float = 2.0,
                entropy: float | None = None) -> DataFrame:
    """Repeat documents so that sources approach their tempered weights.

    ``documents`` has ``text`` and ``source``; all columns are returned, with
    ``mix_pass`` (from 1) added or replaced. Tokens are counted as words, at
    least one a document. The largest source is read once and every other
    source at least once, so no document is lost; the smallest is read
    ``max_passes`` times at most, or as often as the ``entropy`` (in nats) of
    the weights asks for. A null source is a source of its own; repeated rows
    count as often as they occur; an empty table stays empty.
    """
    words = F.greatest(F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")), F.lit(1))
    counted = documents.select(F.struct(*documents.columns).alias("row"), "source",
                               words.cast("long").alias("words"))
    # Blocks hold about _BLOCK_ROWS rows of a source, however large it is.
    sizes = saved(counted.groupBy("source").agg(F.sum("words").alias("tokens"),
                                                F.count("*").alias("rows")), "sources")
    exponent = _exponent(sizes, max_passes, entropy)
    most = sizes.agg(F.max("tokens")).first()[0] or 1
    plan = sizes.select(
        F.col("source").alias("of"), "tokens", F.ceil(F.col("rows") / _BLOCK_ROWS).alias("blocks"),
        F.pow(F.lit(float(most)) / F.col("tokens"), F.lit(1 - exponent)).alias("passes"))
    plan = F.broadcast(plan) if sizes.count() <= _FEW_SOURCES else plan
    order = F.xxhash64("row")
    dealt = (counted.join(plan, F.col("source").eqNullSafe(F.col("of")))
                    .withColumns({"order": order, "block": F.pmod(F.xxhash64(order), F.col("blocks"))}))
    blocks = saved(dealt.groupBy("of", "block").agg(F.sum("words").alias("in_block")), "blocks")
    before = Window.partitionBy("of").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(F.col("of").alias("start_of"), F.col("block").alias("start_block"),
                           F.coalesce(F.sum("in_block").over(before), F.lit(0)).alias("begins"))
    so_far = Window.partitionBy("of", "block").orderBy("order").rowsBetween(
        Window.unboundedPreceding, 0)
    whole = F.floor("passes")
    budget = (F.col("passes") - whole) * F.col("tokens")
    times = whole + (F.col("begins") + F.col("within") <= budget).cast("int")
    return (dealt.withColumn("within", F.sum("words").over(so_far))
                 .join(starts, F.col("of").eqNullSafe(F.col("start_of"))
                       & (F.col("block") == F.col("start_block")))
                 .select("row", F.explode(F.sequence(F.lit(1), times.cast("int"))).alias("pass"))
                 .select(*[F.col("row")[c].alias(c) for c in documents.columns if c != "mix_pass"],
                         F.col("pass").alias("mix_pass")))
