"""Mix the sources of a corpus to target weights by Pareto order sampling.

A source that should give more words than it has repeats whole copies. What is
left of its target is a sample of a fixed number of words: documents are ranked
by random odds over the odds of their inclusion, which grow with their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbansense.llm.storage import saved

MOST_COPIES = 3
# Documents of a source whose order is settled together, about.
RANKED_TOGETHER = 10_000
# Odds of an inclusion that is all but certain; one over it, of one that is all but impossible.
CERTAIN_ODDS = 1e12


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Add ``target`` to a row (``source``, ``source_size``) for each source.

    In the order of their names, null last, sources weigh ``weights``, repeating,
    and share all words by weight. None gets more than ``MOST_COPIES`` times its
    size; the rest is shared again among the others.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int")).cast("double")
    weighed = sizes.withColumn("weight", weight).withColumn("full_at", MOST_COPIES * F.col("source_size") / F.col("weight"))
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(MOST_COPIES * F.col("source_size")).over(before), F.lit(0))
    level = weighed.withColumn("level", left / F.sum("weight").over(after))
    level = level.withColumn("level", F.min_by(F.when(F.col("full_at") >= F.col("level"), F.col("level")), F.when(F.col("full_at") >= F.col("level"), F.col("full_at"))).over(everyone))
    most = (MOST_COPIES * F.col("source_size")).cast("double")
    return level.select("source", "source_size", F.least(most, F.coalesce(F.col("level") * F.col("weight"), most)).alias("target"))


def odds(chance: Column) -> Column:
    """``chance`` over its complement, within the limits of ``CERTAIN_ODDS``."""
    return F.greatest(F.lit(1 / CERTAIN_ODDS), F.least(F.lit(CERTAIN_ODDS), F.when(chance < 1, chance / (1 - chance)).otherwise(CERTAIN_ODDS)))


def expected_place(random: Column, inclusion: Column, classes: Column) -> Column:
    """Share of a source that is expected to come before a document in Pareto order, from 0 to 1.

    That order is by odds of ``random`` over those of ``inclusion``. ``classes``
    lists ``members`` and ``inclusion`` of all groups of equal inclusion in the
    source. The share grows with the ratio, so it gives the same order, but it is
    spread evenly whatever the inclusions are.
    """
    ratio = random / (1 - random) / odds(inclusion)
    before = lambda c: c["members"] * (1 - 1 / (1 + ratio * odds(c["inclusion"])))
    total = lambda of: F.aggregate(classes, F.lit(0.0), lambda sum_, c: sum_ + of(c))
    return total(before) / total(lambda c: c["members"])


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", *, weights: tuple[int, ...] = (1, 2, 3), seed: int = 11) -> DataFrame:
    """How many copies of each document bring its source to its target.

    Returns ``id_column``, ``source``, ``size`` in words, ``source_size`` and
    ``target`` of its source, and ``copies``, from 0 to 3. A source's copies hold
    its target in words, give or take half a document. The same documents and
    seed give the same copies.

    Null sources are one source. A null text has no words. Rows that repeat an
    id are sampled one by one. Sources without words have target 0, and an
    empty table gives no rows.
    """
    random = (F.pmod(F.xxhash64(id_column, text_column, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = saved(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(text_column).alias("size"), random.alias("random")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("members"))
    targets = source_targets(sources.select("source", "source_size"), weights)
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))

    # Inclusion odds per source and length class: in proportion to the class, 1 at most.
    classes = sized.withColumn("length", F.floor(F.log2(F.col("size") + 1))).groupBy("source", "length").agg(F.sum("size").alias("words"), F.count("*").alias("members"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    classes = classes.alias("c").join(targets.alias("t"), same("c", "t")).select("c.*", "source_size", "target", F.floor(rate).alias("certain"))
    classes = classes.withColumn("wanted", F.greatest(F.lit(0.0), F.col("target") - F.col("certain") * F.col("source_size")))
    longest = Window.partitionBy("source").orderBy(F.desc("length"))
    before = longest.rowsBetween(Window.unboundedPreceding, -1)
    after = longest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.greatest(F.lit(0.0), F.col("wanted") - F.coalesce(F.sum("words").over(before), F.lit(0)))
    shared = F.sum(F.col("words") * F.col("length")).over(after)
    classes = classes.withColumn("slope", F.when(shared > 0, left / shared).otherwise(F.lit(0.0)))
    fits = F.col("slope") * F.col("length") <= 1
    classes = classes.withColumn("slope", F.max_by(F.when(fits, F.col("slope")), F.when(fits, F.col("length"))).over(Window.partitionBy("source")))
    classes = classes.withColumn("inclusion", F.least(F.lit(1.0), F.col("slope") * F.col("length")))
    everyone = Window.partitionBy("source")
    classes = classes.withColumn("classes", F.sort_array(F.collect_list(F.struct("inclusion", "members")).over(everyone)))
    classes = saved(classes.withColumn("buckets", F.ceil(F.sum("members").over(everyone) / RANKED_TOGETHER)))

    length = F.floor(F.log2(F.col("d.size") + 1))
    ranked = sized.alias("d").join(classes.alias("c"), same("d", "c") & (length == F.col("c.length")))
    place = expected_place(F.col("random"), F.col("inclusion"), F.col("classes"))
    ranked = ranked.select("d.*", "source_size", "target", "certain", "wanted", place.alias("place"), "buckets")
    ranked = saved(ranked.withColumn("bucket", F.least(F.floor(F.col("place") * F.col("buckets")), F.col("buckets") - 1)).drop("random", "buckets"))

    # Running sums over buckets show the one in which a source's sample ends; only its documents need an order.
    running = Window.partitionBy("source").orderBy("bucket")
    buckets = ranked.groupBy("source", "bucket", "wanted").agg(F.sum("size").alias("words")).withColumn("total", F.sum("words").over(running))
    reached = buckets.where("total >= wanted").groupBy("source").agg(F.min_by(F.struct("bucket", (F.col("total") - F.col("words")).alias("earlier")), "bucket").alias("last"))
    placed = ranked.alias("r").join(reached.alias("b"), same("r", "b"), "left").select("r.*", "last")
    ends_here = F.col("bucket").eqNullSafe(F.col("last.bucket"))
    within = Window.partitionBy("source").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.col("last.earlier") + F.coalesce(F.sum("size").over(within), F.lit(0))
    last = placed.where(ends_here).withColumn("before", earlier)
    last = last.withColumn("sampled", (F.col("before") < F.col("wanted")) & (F.col("before") + F.col("size") / 2 <= F.col("wanted"))).drop("before")
    rest = placed.where(~ends_here).withColumn("sampled", F.coalesce(F.col("bucket") < F.col("last.bucket"), F.lit(True)))
    copies = (F.col("certain") + F.col("sampled").cast("long")).alias("copies")
    return rest.unionByName(last).select(F.col("id").alias(id_column), "source", "size", "source_size", "target", copies)
