"""Near-duplicate texts by weighted min-hashing with darts.

A text is the set (or, with ``counted``, the multiset) of its runs of five words.
Darts are thrown at the plane of elements and weights, in the same places for
every text.  A text keeps those that land below its own weights, and for each of
``BANDS * ROWS`` coordinates the earliest one.  Two texts keep the same dart with a
probability equal to their weighted Jaccard similarity.  Only about
``t log t`` darts matter for ``t`` coordinates, however long the text is.

Texts that agree on all coordinates of a band are candidates.  Exact copies are
joined first.  In each band the others are compared with the band's most typical
member, its hub, not with each other.  Members that are still in different groups
after that meet only if they deviate from the hub in the same uncommon places, as all
similar ones do.  So a group of copies costs its size, not its square.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cidspark.llm import words
from cidspark.operators.components import connected_components
from cidspark.session import stored

SHINGLE, SIMILARITY = 5, 0.8
BANDS, ROWS = 24, 6
SIGNATURE = "struct<node:bigint,bands:array<bigint>>"


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)


def earliest_darts(elements: np.ndarray, weights: np.ndarray, t: int) -> np.ndarray:
    """For each of ``t`` coordinates the earliest dart below the weights of its element.

    Darts on an element form a Poisson process over weight and time.  Weights are
    cut at the powers of two, each strip has its own darts, and darts of a strip
    that reach above an element's weight are dropped.
    """
    strips = np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64) + 1
    element = np.repeat(elements, strips)
    strip = np.arange(len(element)) - np.repeat(strips.cumsum() - strips, strips)
    low = np.where(strip > 0, 2.0 ** (strip - 1), 0.0)
    high, weight = 2.0**strip, np.repeat(weights, strips)
    seed = words.mix(element + strip.astype(np.uint64) * np.uint64(words.BASE))
    until = (np.log(t) + 2) / weights.sum()
    while True:
        kept: list[tuple[np.ndarray, ...]] = []
        rate, on, time, k = t * (high - low), np.arange(len(seed)), np.zeros(len(seed)), 0
        width = 1
        while len(on):
            # A few darts of each strip at once: most strips of a long text have none in time, those of a short one have many.
            drawn = words.mix(seed[on, None] + np.arange(k + 1, k + width + 1, dtype=np.uint64) * np.uint64(words.GRAM_BASE))
            times = time[on, None] + (-np.log(uniform(drawn)) / rate[on, None]).cumsum(axis=1)
            place = words.mix(drawn)
            height = low[on, None] + (high - low)[on, None] * uniform(words.mix(place))
            ok = (times <= until) & (height <= weight[on, None])
            kept.append(((place % np.uint64(t))[ok], times[ok], drawn[ok]))
            time[on] = times[:, -1]
            on = on[times[:, -1] <= until]
            k += width
            width = int(np.clip(rate[on].max(initial=0) * until, 4, 4096))
        coordinate, times, dart = (np.concatenate(x) for x in zip(*kept, strict=True))
        order = np.lexsort((times, coordinate))
        found, first = np.unique(coordinate[order], return_index=True)
        if len(found) == t:
            return dart[order][first]
        until *= 2


def shingles(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of five words and how often each occurs; a shorter text is one run."""
    return np.unique(words.gram_hashes(hashes, min(SHINGLE, len(hashes))), return_counts=True) if len(hashes) else (hashes, hashes)


def each_text(texts: pa.Array):
    """The word hashes of one text after the other."""
    for part in words.slices(iter([pa.record_batch([texts], ["text"])]), "text"):
        hashes, bounds = words.word_hashes(part.column("text"))
        for a, b in zip(bounds, bounds[1:], strict=False):
            yield hashes[a:b]


def signature(text: Column, counted: bool) -> Column:
    """Identity and band keys of each text; NULL for texts without words."""
    kind = pa.struct([("node", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def sign(texts: pa.Array) -> pa.Array:
        out = []
        for hashes in each_text(texts):
            if not len(hashes):
                out.append(None)
                continue
            runs, counts = shingles(hashes)
            weights = counts.astype(np.float64) if counted else np.ones(len(runs))
            node = words.mix((runs * (weights.astype(np.uint64) * np.uint64(2) + np.uint64(1))).sum(keepdims=True))
            darts = earliest_darts(runs, weights, BANDS * ROWS).reshape(BANDS, ROWS)
            bands = np.arange(BANDS, dtype=np.uint64)
            for row in darts.T:
                bands = words.mix(bands * np.uint64(words.BASE) + row)
            out.append({"node": node.view(np.int64)[0], "bands": bands.view(np.int64)})
        return pa.array(out, kind)

    sign.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(sign, SIGNATURE)(text)


def shingle_set(text: Column, counted: bool) -> Column:
    """The shingles of each text as 32-bit numbers; with ``counted``, repeats get numbers of their own."""

    def hashed(texts: pa.Array) -> pa.Array:
        out = []
        for hashes in each_text(texts):
            runs, counts = shingles(hashes)
            if counted and len(runs):
                nth = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)
                runs = words.mix(np.repeat(runs, counts) + nth.astype(np.uint64))
            out.append(np.unique((runs >> np.uint64(32)).astype(np.uint32)).view(np.int32))
        return pa.array(out, pa.list_(pa.int32()))

    hashed.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(hashed, "array<int>")(text)


def similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets have a Jaccard similarity of at least ``least``."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("sa")), "a").join(sets.select(F.col("node").alias("b"), F.col("set").alias("sb")), "b")
    common = F.size(F.array_intersect("sa", "sb"))
    return both.where(common >= F.lit(least) * (F.size("sa") + F.size("sb") - common)).select("a", "b")


def alike_deviations(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs (``a``, ``b``) with one hub in different components, among them all that are similar.

    ``members`` has ``hub``, ``node`` and ``component``; texts similar to their hub are in its component.
    A text deviates from its hub by the shingles that only one of the two has.  Of two similar texts
    in different components one is far from the hub, so about half of the other's deviation
    at least lies in both.  Two sets with ``k`` common shingles, ordered from rare to common,
    have one in common that is not among the last ``k - 1`` of either.  Only such shingles are joined.
    """
    hub_sets = sets.select(F.col("node").alias("hub"), F.col("set").alias("hub_set"))
    both = members.where(F.col("node") != F.col("hub")).join(sets, "node").join(hub_sets, "hub")
    only = F.array_union(F.array_except("set", "hub_set"), F.array_except("hub_set", "set"))
    odd = both.select("hub", "node", "component", only.alias("only"), F.size("set").alias("own"), F.size("hub_set").alias("size"))

    n, own, size = F.size("only"), F.col("own"), F.col("size")
    common = (own + size - n) / 2
    far = common < F.lit(least) * (own + size - common)
    # The least that a similar text shares of this deviation: any such text, and one that is far from the hub.
    k = F.greatest(F.lit(1), F.ceil(n - own * ((1 - least) / least) - 1e-9))
    k_far = F.greatest(k, F.floor((n + (size - own) * ((1 - least) / (1 + least))) / 2 + 1e-9) + 1)
    odd = stored(odd.select("hub", "node", "component", "only", far.alias("far"), k.alias("k"), k_far.alias("k_far")), "deviations")

    text = ["hub", "node", "component", "far", "k", "k_far"]
    each = odd.select(*text, F.explode("only").alias("shingle"))
    # Shingles of one text alone are the rarest; they join nothing and need no place in the order.
    held = each.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > 1)
    order = each.join(held, ["hub", "shingle"]).groupBy(*text).agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("order"))
    placed = order.select(*text, F.size("order").alias("n"), F.posexplode("order").alias("place", "one"))
    left = F.col("n") - F.col("place")
    rare = placed.select("hub", "node", "component", "one.shingle", (F.col("far") & (left >= F.col("k"))).alias("far"), (left >= F.col("k_far")).alias("any"))
    rare = stored(rare.where(F.col("far") | F.col("any")), "rare-deviations")

    other = rare.where("any").select("hub", "shingle", F.col("node").alias("node_"), F.col("component").alias("component_"))
    pairs = rare.where("far").join(other, ["hub", "shingle"]).where(F.col("component") != F.col("component_"))
    return pairs.select(F.greatest("node", "node_").alias("a"), F.least("node", "node_").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, least: float = SIMILARITY, counted: bool = False) -> DataFrame:
    """The group of near-duplicates of each document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per row: ``doc_id``, ``text_hash``, ``class_id`` (smallest ``doc_id`` of its group) and
    ``kept``: true for the one text that stands for its group.  Case and the kind
    of white space do not count.  Texts that are NULL or have no words are like
    no other and are kept, with their own ``doc_id`` as class.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), signature(F.col("text"), counted).alias("s"))
    rows = stored(rows.select("doc_id", "text_hash", "s.*"), "text-signatures")
    nodes = rows.where(F.col("node").isNotNull()).groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("chosen"))
    nodes = stored(nodes, "distinct-texts")

    chosen = nodes.select("node", "chosen.*")
    keys = rows.join(chosen.select("node", F.struct("doc_id", "text_hash").alias("chosen")), "node").where(F.struct("doc_id", "text_hash").eqNullSafe(F.col("chosen")))
    keys = keys.select("node", F.explode("bands").alias("band")).distinct()
    shared = keys.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    keys = stored(keys.join(shared, "band"), "text-bands")
    # The text that shares its bands with the most others is the likeliest origin of a group of edited copies.
    typical = keys.groupBy("node").agg(F.sum("members").alias("ties"))
    hubs = keys.join(typical, "node").groupBy("band").agg(F.max(F.struct("ties", "node")).alias("hub"))
    tried = keys.join(hubs, "band").select(F.greatest("node", "hub.node").alias("a"), F.least("node", "hub.node").alias("b")).where(F.col("a") != F.col("b")).distinct()
    tried = stored(tried, "text-pairs")

    wanted = chosen.join(keys.select("node").distinct(), "node", "left_semi").select("node", F.col("doc_id").alias("_id"), "text_hash")
    texts = docs.select("doc_id", "text").withColumn("text_hash", F.xxhash64("text")).join(wanted, "text_hash").where(F.col("doc_id").eqNullSafe(F.col("_id")))
    sets = stored(texts.select("node", shingle_set(F.col("text"), counted).alias("set")).dropDuplicates(["node"]), "shingle-sets")
    links = stored(similar(tried, sets, least), "text-links")

    grouped = keys.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(F.col("low") != F.col("high"))
    apart = grouped.join(split.select("band"), "band").join(hubs, "band").select(F.col("hub.node").alias("hub"), "node", "component").distinct()
    rest = alike_deviations(apart, sets, least).join(tried, ["a", "b"], "left_anti")
    components = connected_components(links.unionByName(similar(rest, sets, least)))

    members = chosen.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = members.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("head"))
    known = members.join(heads, "component").select("node", "head")
    found = rows.select("doc_id", "text_hash", "node").join(known, "node", "left")
    own = F.struct("doc_id", "text_hash")
    return found.select("doc_id", "text_hash", F.coalesce("head.doc_id", "doc_id").alias("class_id"), (F.col("head").isNull() | own.eqNullSafe(F.col("head"))).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with its own columns.

    Rows that repeat the id and text of the document that stays are dropped too.
    """
    groups = near_duplicate_groups(docs)
    state = groups.groupBy("doc_id", "text_hash").agg(F.first("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows"))
    odd = stored(state.where(~F.col("_kept") | (F.col("_rows") > 1)), "dropped-texts").alias("odd")
    own = docs.alias("own")
    same = F.col("own.doc_id").eqNullSafe(F.col("odd.doc_id")) & (F.xxhash64("own.text") == F.col("odd.text_hash"))
    single = own.join(odd, same, "left_anti")
    repeated = own.join(odd.where("_kept"), same, "left_semi")
    empty = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return single.unionByName(repeated.where(empty)).unionByName(repeated.where(~empty).dropDuplicates(["doc_id", "text"]))


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet")).drop("text_hash")
