"""Mix sources of documents to target weights.

Sizes are summed by source and by the leading bits of a document's hash.  From
that histogram each source's budget is turned into a threshold on the hash; only
the bucket in which the budget runs out is looked at again, one level finer.
Documents are then taken or left by comparing their hash with the threshold: no
sort, and a document taken for a budget is also taken for every larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readykit.functions.lookup import join_lookup
from readykit.llm.common import WORD_PATTERN
from readykit.session import cut_lineage

MAX_REPEATS = 3
#: Each level splits a bucket into 2**LEVEL_BITS.
LEVEL_BITS, LEVELS = 12, 2


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets of the sources: `sizes` has one row per source (source, source_size).

    Sources by code point, null last, get the weights in turn.  The sum of all
    sizes is shared by weight, but no source gets more than max_repeats times its
    size; what is over goes to the others by weight, until none is above.

    With x = max_repeats * size / weight, the sources that end at their limit are
    those with the smallest x, so running sums in the order of x give the level at
    which the rest are filled.  Works on one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    picks = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.element_at(picks, (F.row_number().over(order) - 1) % len(weights) + 1))
    ranked = ranked.withColumn("limit", F.lit(float(max_repeats)) * F.col("source_size"))
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    total, all_weight = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    # The level if this source and all later ones in the order stay below their limits.
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (all_weight - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    ranked = ranked.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("limit"))
    fill = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), F.col("level")))).over(everything)["level"]
    return ranked.withColumn("target", F.least("limit", F.coalesce(fill * F.col("weight"), F.col("limit")))).select("source", "source_size", "target")


def _leading(level: int) -> Column:
    """The first `level` groups of LEVEL_BITS bits of the hash."""
    return F.shiftrightunsigned("hash", 64 - LEVEL_BITS * level) if level else F.lit(0).cast("long")


def mix_sources(docs: DataFrame, weights: list[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Decide for every document how many of its words the mix takes.

    docs: doc_id, text, source.  A source whose target is r times its size takes
    each document floor(r) times, and those below the source's threshold once
    more.  Rows with equal doc_id share a hash and are taken together.  A null
    source is a source of its own; texts without words have size 0 and take 0.
    Returns doc_id, size, source_size, target, copies (times taken) and taken.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sized = cut_lineage(docs.select(
        "doc_id", key.alias("key"), word_count(F.col("text")).alias("size"), F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.lit("mix")).alias("hash")))
    totals = sized.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = source_targets(totals.withColumn("source", F.when(F.col("key") != "", F.col("key"))), weights, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    # rest: words still to be taken inside the bucket that `path` names; at first all of the source.
    state = cut_lineage(
        sources.withColumn("key", F.coalesce("source", F.lit(""))).drop("source").withColumn("whole", whole)
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")).withColumn("path", F.lit(0).cast("long")))
    for level in range(LEVELS):
        inside = join_lookup(sized.withColumn("path", _leading(level)), state.select("key", "path"), ["key", "path"], "left_semi")
        histogram = inside.groupBy("key", _leading(level + 1).alias("bucket")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("key").orderBy("bucket"))
        # The budget runs out in the first bucket whose running sum exceeds it; on the last level the nearer side of it is taken.
        reach = F.col("upto") - (F.col("size") / 2 if level == LEVELS - 1 else 0)
        edges = (
            histogram.withColumn("upto", upto).join(state.select("key", "rest"), "key")
            .where(reach > F.col("rest")).groupBy("key")
            .agg(F.min(F.struct("bucket", (F.col("upto") - F.col("size")).alias("below"))).alias("edge")))
        # Where no bucket exceeds it, everything inside is taken: the path steps past the last bucket.
        state = cut_lineage(state.join(edges, "key", "left").select(
            "key", "source_size", "target", "whole", (F.col("rest") - F.coalesce("edge.below", F.lit(0))).alias("rest"),
            F.coalesce("edge.bucket", (F.col("path") + 1) * (1 << LEVEL_BITS)).alias("path")))
    chosen = join_lookup(sized, state.drop("rest"), ["key"])
    copies = F.col("whole") + (_leading(LEVELS) < F.col("path")).cast("long")
    return chosen.withColumn("copies", F.least(copies, F.lit(max_repeats)).cast("long")).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
