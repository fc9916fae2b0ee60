"""Mixing sources to target weights that change over the course of training.

A source's schedule gives its weight at every moment of training. The area
under the schedule is the source's weight in the whole mix, which sets how many
words it contributes. Its documents, in a random but fixed order, make up a
stream of words; the moment at which the source's cumulative demand reaches a
document's place in the stream is the document's training position. Sorted by
position, all documents form the curriculum.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window, functions as F

from attemptflow.llm.staging import staged

# Weights at evenly spaced moments from start to end of training, dealt to the sources in turn.
# Their areas are 5, 2 and 1: the main sources fade out, the smallest ones are kept for the end.
SCHEDULES = ((8.0, 2.0), (2.0, 2.0), (0.0, 2.0))
BUCKET_ROWS = 100_000  # rows whose running sum is taken in one task

WORDS = r"[^\x20\x09-\x0D]+"


def area(schedule: tuple[float, ...]) -> float:
    """A source's weight in the whole mix: the integral of its schedule, linear between the moments."""
    return sum((a + b) / 2 for a, b in itertools.pairwise(schedule)) / (len(schedule) - 1)


def moment(share: Column, schedule: tuple[float, ...]) -> Column:
    """When, from 0 to 1, a source has met the ``share`` of its demand."""
    demand, start, found = share * area(schedule), 0.0, F.lit(1.0)
    length = 1 / (len(schedule) - 1)
    steps = []
    for i, (a, b) in enumerate(itertools.pairwise(schedule)):
        met, slope = demand - start, (b - a) / length
        # The smaller root of slope / 2 * t**2 + a * t = met, in the form that also holds without slope.
        root = F.sqrt(F.greatest(F.lit(0.0), F.lit(a * a) + met * (2 * slope)))
        steps.append((start, F.lit(i * length) + F.coalesce(met * 2 / F.nullif(root + a, F.lit(0.0)), F.lit(0.0))))
        start += (a + b) / 2 * length
    for (begin, at), (end, _) in reversed(list(itertools.zip_longest(steps, steps[1:], fillvalue=(None, None)))):
        found = at if end is None else F.when(demand <= end, at).otherwise(found)
    return F.least(F.lit(1.0), found)


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their number from 0 in ``order``, without one task that sees them all."""
    dealt = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place")), "numbered")
    firsts = dealt.groupBy("_part").agg(F.count("*").alias("_rows"), F.min("_place").alias("_low"))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = firsts.select("_part", (F.coalesce(before, F.lit(0)) - F.col("_low")).alias("_offset"))
    return dealt.join(offsets, "_part").withColumn(name, F.col("_place") + F.col("_offset")).drop(
        "_part", "_place", "_offset")


def source_targets(sources: DataFrame, schedules: tuple[tuple[float, ...], ...], share: float, most: float
                   ) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``turn``, the number of their schedule, and ``target``.

    The sources share ``share`` times all words by weight. No target exceeds
    ``most`` times its source; the excess goes to the others by weight.
    """
    weights = [area(s) for s in schedules]
    turns = numbered(sources, [F.col("source").asc_nulls_last()], "number").withColumn(
        "turn", (F.col("number") % len(schedules)).cast("int")).drop("number")
    weighed = staged(turns.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("turn") + 1)),
                     "sources")
    limit = F.col("source_size") * F.lit(float(most))
    whole = float(weighed.agg(F.sum("source_size")).first()[0] or 0) * min(share, most)
    level = 0.0  # words for each unit of weight
    while True:
        full = limit <= F.col("weight") * level
        taken, weight = weighed.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        above = (whole - (taken or 0.0)) / weight if weight else level
        if above <= level:
            break
        level = above
    return weighed.withColumn("target", F.least(limit, F.col("weight") * level)).drop("weight")


def mix_sources(docs: DataFrame, schedules: tuple[tuple[float, ...], ...] = SCHEDULES, share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """How many words of each document the mix takes, and when.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored. Sizes
    count words between blanks; a null text has none. Sources in the order of
    their names, null last, get the ``schedules`` in turn. All sources together
    give ``share`` times all words, and each at most ``most`` times its own.
    A source's documents are taken whole, over and over, until its target is
    met to the word; the last one is taken in part. Repeated rows are documents
    of their own. The same documents always give the same mix.

    Returns a row for each document: ``doc_id``, ``size``, ``source_size``, the
    source's ``target``, ``taken`` words with repeats, and ``takes``: for every
    time it is read, its ``position`` in training from 0 to 1 and the ``words``
    read. ``training_order`` turns these into a reading list.
    """
    size = F.coalesce(F.size(F.regexp_extract_all("text", F.lit(WORDS), F.lit(0))), F.lit(0)).cast("long")
    # Documents equal in all three columns are interchangeable, so a group of copies is one row until the end.
    items = staged(docs.select("doc_id", "source", F.when(F.col("text").isNull(), F.lit(0)).otherwise(size)
                               .cast("long").alias("size")).groupBy("doc_id", "source", "size").agg(
        F.count("*").alias("copies")), "sizes")
    sources = items.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"),
                                          F.count("*").alias("rows"))
    targets = source_targets(sources, schedules, share, most)
    # Hashes put each source's documents in random order and cut it into buckets.
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 11) / F.lit(2.0**53)
    dealt = items.withColumnRenamed("source", "_source").join(
        targets, F.col("_source").eqNullSafe(F.col("source"))).select(
        "doc_id", "source", "size", "copies", "source_size", "turn", "target", place.alias("place"),
        F.floor(place * F.ceil(F.col("rows") / BUCKET_ROWS)).alias("bucket"))
    words = F.col("size") * F.col("copies")
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("source", "bucket").agg(F.sum(words).alias("words")).select(
        F.col("source").alias("_source"), F.col("bucket").alias("_bucket"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = dealt.withColumn("start", F.coalesce(F.sum(words).over(inside), F.lit(0))).join(
        offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket"))).withColumn(
        "copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    start = F.col("offset") + F.col("start") + F.col("copy") * F.col("size")

    def take(reading: int) -> Column:
        begin = start + F.lit(reading) * F.col("source_size")
        read = F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - begin))
        middle = (begin + read / 2) / F.col("target")
        position = F.element_at(F.array(*(moment(middle, s) for s in schedules)), F.col("turn") + 1)
        return F.when(read > 0, F.struct(position.alias("position"), read.cast("long").alias("words")))

    takes = F.array_compact(F.array(*map(take, range(-int(-most // 1)))))
    return placed.select(
        "doc_id", "size", "source_size", "target", takes.alias("takes")).select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("takes", F.lit(0).cast("long"), lambda n, t: n + t["words"]).alias("taken"), "takes")


def training_order(mix: DataFrame) -> DataFrame:
    """The reading list of a mix: ``position``, ``doc_id`` and ``words``, in the order of training."""
    return mix.select("doc_id", F.explode("takes").alias("take")).select("take.position", "doc_id", "take.words").orderBy(
        "position", "doc_id")
