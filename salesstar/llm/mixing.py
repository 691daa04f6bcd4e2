"""Mix text sources to target weights: capped shares of the sources, Pareto order sampling of their documents.

Every source gets a number of words by weight, at most ``max_repeats`` times
what it holds; what a capped source can't take goes to the others by weight.
Within a source every document is owed ``target / size`` copies.  The whole
copies are certain.  For the fraction left over, documents have chances of their
own, higher for longer texts, that add up to the words still to come.  Documents
are ranked by the odds of a random number divided by the odds of their chance
(Pareto order sampling) and taken in this order until the source's words are
complete, the last one in part.  The mix therefore meets its size, not just on
average.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstar.session import checkpointed

# Words are runs of anything but space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
# Slices of the sampling order in which a source's words are first added up.
SLICES = 4096
# Words at which a text has half of the full preference, and the steps in which preference is counted (so sums are exact).
HALF_PREFERRED, PREFERENCE_STEPS = 100, 1000


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def preference(size: Column) -> Column:
    """Whole steps from 0 for texts without words up to ``PREFERENCE_STEPS`` for very long ones."""
    return F.floor(size * PREFERENCE_STEPS / (size + HALF_PREFERRED))


def chance(fraction: Column, lead: Column) -> Column:
    """The chance of a document whose preference lies ``lead`` (-1 to 1) above its source's mean by words.

    As leads cancel out over the words of a source, the chances take the ``fraction`` of its words on average.
    """
    return fraction * (1 + (1 - fraction) * lead)


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``weight`` for each source: the given weights in turn, sources by code point, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))


def source_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """``target`` words per row of ``sources(source, source_size, weight)``.

    The targets add up to ``share`` times all sizes unless every source is at
    its cap.  Sources below their cap share one level of words per weight: the
    largest level that follows from capping the first k sources in the order in
    which they reach their caps.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy((cap / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(cap, F.col("level") * F.col("weight"))).drop("level"))


def sampling_order(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``certain`` copies, its ``place`` in the sampling order (0 to 1) and an even ``slice`` of that order.

    The place is the ratio of the odds of a random number to those of the document's chance, divided by one more than
    itself.  The odds of the source's fraction, a factor that all its documents share, are left out: this keeps the
    order, and places stay spread out when the fraction is close to 0 or 1.
    """
    owed = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # A share a hair below a whole number of copies is that number.
    certain = F.floor(owed + F.lit(1e-9))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    fraction = F.greatest(F.lit(0.0), owed - certain)
    lead = F.when(F.col("source_size") > 0, (preference(F.col("size")) - F.col("preferred") / F.col("source_size")) / PREFERENCE_STEPS).otherwise(0.0)
    odds = (1 + (1 - fraction) * lead) / (1 - fraction * lead)
    right = targets.select(F.col("source").alias("of"), "source_size", "preferred", "target")
    return (sized.join(right, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("certain", certain).withColumn("place", uniform / (uniform + (1 - uniform) * odds)).drop("preferred")
            .withColumn("slice", F.floor(F.col("place") * SLICES)))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
                max_repeats: int = 2, seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words.

    ``taken`` counts repeats and never exceeds ``max_repeats`` times ``size``.
    NULL sources form one source; texts without words (NULL too) take nothing.
    The same rows give the same mix: the random numbers come from ``doc_id`` and
    ``seed``.  Extra columns are ignored; an empty table gives an empty result.
    """
    sized = checkpointed(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(preference(F.col("size")) * F.col("size")).alias("preferred"))
    targets = checkpointed(source_targets(repeating_weights(sources, weights), share, max_repeats))
    ranked = sampling_order(sized, targets, seed)
    # A source can hold most rows, so its running total is built from slices of the order.
    slices = ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    whole = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(F.col("source").alias("of"), F.col("slice").alias("part"),
                           F.coalesce(F.sum("words").over(whole), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.round(F.col("target") - F.col("certain") * F.col("source_size")).cast("long")
    before = F.col("start") + F.col("earlier")
    return (ranked.withColumn("earlier", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("certain") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before)))
                    .cast("long").alias("taken"), "source"))


def mixed_documents(documents: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The documents as often as the mix takes them, unchanged.

    A document taken twice gives two rows.  One that the mix takes in part is
    given whole or not at all, at random with its part as the chance, so a
    source's words are met to within one document.  Documents that the mix
    leaves out are gone.
    """
    # Not the number that ranked the document: those taken in part all have places close to their source's last.
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), F.lit("part")), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    taken = (mix_sources(documents, seed=seed, **options).where("taken > 0")
             .groupBy("doc_id", "size").agg(F.max("taken").alias("taken"))
             .select(F.col("doc_id").alias("of"), "size", F.floor(F.col("taken") / F.col("size") + uniform).cast("int").alias("copies"))
             .where("copies > 0"))
    return (documents.select(F.struct("*").alias("document"))
            .join(taken, F.col("document.doc_id").eqNullSafe(F.col("of")) & (word_count(F.col("document.text")) == F.col("size")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*[F.col("document")[c].alias(c) for c in documents.columns]))
