"""Mixes sources to target weights with a low-discrepancy schedule.

Each source has a word budget.  Slot ``i`` of the schedule goes to the source in
whose share of the unit interval the golden-ratio point ``i * phi mod 1`` lies,
so any run of the schedule holds the sources in nearly their target shares.
A source's documents, in shuffled order, form one stream of words that is cut
into blocks of equal length; its ``r``-th slot takes its ``r``-th block, and the
stream starts again when it is used up.

Running positions are summed in blocks (:func:`with_running_total`), so a source
that holds most of the corpus is still spread over many tasks.
"""

from __future__ import annotations

from fractions import Fraction
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cidspark.session import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
BLOCK_WORDS = 2048
GROUP_ROWS = 4096
GOLDEN = Fraction(isqrt(5 << 200) - (1 << 100), 2 << 100)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Words to take from each source: ``place``, ``source``, ``source_size``, ``target``.

    ``weights`` repeat over the sources in code point order, NULL last.  All
    sources together give ``share`` times their size.  None gives more than
    ``most`` times its own size; what it can't give is shared out again by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(order))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("place") - 1, len(weights)) + 1))
        .withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    )
    # Sources reach their limit in the order of limit / weight. Past the last that does, all get the same words per weight.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        sources.withColumn("before", F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("limit"))
        .withColumn("left", F.sum("weight").over(rest))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * F.lit(share))
        .withColumn("level", (F.col("total") - F.col("before")) / F.col("left"))
        .where(F.col("level") <= F.col("limit") / F.col("weight"))
        .agg(F.min("level"))
        .first()[0]
    )
    return sources.select("place", "source", "source_size", F.least("limit", F.col("weight") * F.lit(float(level or 0))).alias("target"))


def with_running_total(rows: DataFrame, key: str, group: str, order: list[str], amount: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over all earlier rows of the same ``key``.

    Rows are ordered by ``group``, then ``order``.  Only the totals of the groups
    are summed along a whole key, so no task sees all rows of a key.
    """
    earlier = Window.partitionBy(key).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, group).agg(F.sum(amount).alias("_sum"))
    totals = totals.select(key, group, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(key, group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(totals, [key, group]).withColumn(name, F.col("_before") + F.coalesce(F.sum(amount).over(inside), F.lit(0))).drop("_before")


def golden_point(slot: Column) -> Column:
    """``slot * phi mod 1``, exact to 30 bits for slots up to 2**40."""
    high = F.shiftright(slot, 20) * F.lit(float(GOLDEN * (1 << 20) % 1))
    return F.pmod(high + slot.bitwiseAND(F.lit((1 << 20) - 1)) * F.lit(float(GOLDEN)), F.lit(1.0))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Slots in the order of use: ``slot``, ``place`` (of the source), ``rank`` (of the slot in its source), from 0.

    A source too small for any point to fall in its share gets one slot at the end.
    """
    spark = targets.sparkSession
    n, total = targets.agg(F.count(F.lit(1)), F.coalesce(F.sum("target"), F.lit(0.0))).first()
    slots, bins = max(int(total / block_words) + 1, 16 * n), max(4 * n, 1024)
    upto = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = (
        targets.where(F.col("target") > 0)
        .withColumn("high", F.sum("target").over(upto) / F.lit(total or 1.0))
        .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("place")), F.lit(0.0)))
        .select("place", "low", "high")
    )
    # Points meet shares in narrow bins of the unit interval, an equi-join.
    binned = shares.withColumn("bin", F.explode(F.sequence(F.floor(F.col("low") * bins), F.floor(F.col("high") * bins))))
    points = spark.range(slots).select(F.col("id").alias("slot"), golden_point(F.col("id")).alias("point"))
    hit = points.withColumn("bin", F.floor(F.col("point") * bins)).join(binned, "bin")
    hit = hit.where((F.col("low") <= F.col("point")) & (F.col("point") < F.col("high"))).select("slot", "place")
    missed = shares.join(hit, "place", "left_anti").select((F.col("place") + slots).alias("slot"), "place")
    hit = hit.unionByName(missed).withColumn("_group", F.floor(F.col("slot") / GROUP_ROWS)).withColumn("_one", F.lit(1))
    return with_running_total(hit, "place", "_group", ["slot"], "_one", "rank").select("slot", "place", "rank")


def mixed_pieces(sizes: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix: which words of which document each slot takes.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` in words, one row per
    document; it is read several times.  Each row gives one row per slot that
    takes from it (``slot``, ``from_word`` in the document, ``words``), or one with
    NULL there and 0 words if none does.  ``row`` tells repeated rows apart.
    """
    targets = stored(source_targets(sizes), "mix-targets")
    slots = stored(schedule(targets, block_words), "mix-schedule")
    blocks = slots.groupBy("place").agg(F.count(F.lit(1)).alias("n_slots"))
    plan = targets.join(blocks, "place", "left").withColumn("take", F.floor(F.col("target")))
    plan = plan.withColumn("block", F.greatest(F.lit(1), F.ceil(F.col("take") / F.coalesce("n_slots", F.lit(1)))))

    groups = sizes.count() // GROUP_ROWS + 1
    rows = sizes.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    shuffled = [F.xxhash64("doc_id", F.lit(1)), "doc_id", "size"]
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    rows = with_running_total(rows, "place", "_group", shuffled, "size", "start")
    rows = rows.withColumn("row", F.struct("place", "_group", F.row_number().over(Window.partitionBy("place", "_group").orderBy(*shuffled)).alias("n")))

    rows = rows.withColumn("turn", F.explode(F.array(F.lit(0), F.lit(1))))
    rows = rows.withColumn("low", F.col("turn") * F.col("source_size") + F.col("start"))
    rows = rows.withColumn("high", F.least(F.col("low") + F.col("size"), "take"))
    first, last = F.floor(F.col("low") / F.col("block")), F.floor((F.col("high") - 1) / F.col("block"))
    pieces = rows.withColumn("rank", F.explode_outer(F.when(F.col("high") > F.col("low"), F.sequence(first, last))))
    begin = F.greatest("low", F.col("rank") * F.col("block"))
    end = F.least("high", (F.col("rank") + 1) * F.col("block"))
    return (
        pieces.withColumn("from_word", begin - F.col("low"))
        .withColumn("words", end - begin)
        .join(slots, ["place", "rank"], "left")
        .select("row", "doc_id", "source", "size", "source_size", "target", "slot", F.when(F.col("slot").isNotNull(), F.col("from_word")).alias("from_word"), F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(0).alias("words"))
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of ``text`` (NULL: 0)."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document.

    One row per row of ``docs`` (``doc_id``, ``source``, ``text``; others are
    ignored): ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` of its
    source, ``taken``, its words in the mix with repeats, and ``pieces``: the slot of
    the schedule that takes each piece of it, the word where that piece starts and
    its length.  Pieces in the order of their slots are the mixed corpus.  NULL is a
    source of its own.  Empty texts take 0; an empty table gives no rows.  Reruns agree.
    """
    pieces = mixed_pieces(stored(document_sizes(docs), "mix-sizes"))
    keys = ["row", "doc_id", "source", "size", "source_size", "target"]
    piece = F.when(F.col("words") > 0, F.struct("slot", "from_word", "words"))
    return pieces.groupBy(*keys).agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(piece)).alias("pieces")).drop("row")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over all documents, one row per document."""
    return mix_documents(spark.read.parquet(f"{folder}/documents.parquet"))
