"""Near-duplicate embeddings through spherical-cap filters.

The sphere is covered by caps around the directions of a random product code:
each direction joins one codeword per block of dimensions.  A vector's caps are
the directions it is closest to.  They are found by list decoding: a sum of
block scores can be among the ``m`` largest only if the ranks of its codewords
in their blocks multiply to at most ``m``, so a few hundred sums are enough out
of millions of directions.  Vectors that share a cap are compared exactly.

Identical vectors are joined into one first, so a group of copies of any size
costs no more than one vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cidspark.operators.components import connected_components
from cidspark.session import stored

COSINE = 0.98
CAPS = 32
BLOCKS = 3


def as_matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def codebooks(dims: int, words: int, seed: int = 7) -> list[np.ndarray]:
    """Random directions for each block of dimensions."""
    rng = np.random.default_rng(seed)
    sizes = [len(x) for x in np.array_split(np.arange(dims), BLOCKS)]
    books = [rng.standard_normal((size, words)) for size in sizes]
    return [b / np.maximum(np.linalg.norm(b, axis=0), 1e-12) for b in books]


def strongest_caps(vectors: np.ndarray, books: list[np.ndarray], caps: int) -> np.ndarray:
    """Numbers of the ``caps`` directions closest to each vector."""
    words = books[0].shape[1]
    ranks = np.array([(i, j, k) for i in range(min(caps, words)) for j in range(min(caps, words)) for k in range(min(caps, words)) if (i + 1) * (j + 1) * (k + 1) <= caps])
    total, number, at = 0.0, 0, 0
    for block, book in enumerate(books):
        scores = vectors[:, at : at + len(book)] @ book
        order = np.argsort(-scores, axis=1)[:, :caps]
        total = total + np.take_along_axis(scores, order, 1)[:, ranks[:, block]]
        number = number * words + order[:, ranks[:, block]]
        at += len(book)
    best = np.argsort(-total, axis=1, kind="stable")[:, :caps]
    return np.take_along_axis(number, best, 1)


def caps_of(vector: Column, dims: int, words: int, caps: int) -> Column:
    """The caps that hold each vector."""

    def decode(column: pa.Array) -> pa.Array:
        rows, books = as_matrix(column), codebooks(dims, words)
        found = [strongest_caps(rows[k : k + 1000], books, caps) for k in range(0, len(rows), 1000)]
        return pa.array([x for part in found for x in part.tolist()], pa.list_(pa.int64()))

    decode.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(decode, "array<bigint>")(vector)


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors in double precision."""

    def of(x: pa.Array, y: pa.Array) -> pa.Array:
        x, y = as_matrix(x), as_matrix(y)
        return pa.array((x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)))

    of.__annotations__ = {"x": pa.Array, "y": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, "double")(a, b)


def linked_vectors(vectors: DataFrame, least: float = COSINE, caps: int = CAPS) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``least``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Returns one row per row: ``vec_id``, ``label``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest ``vec_id`` reachable by links) and
    ``kept`` (it is its own component's).  Rows with a NULL label or a vector that
    is NULL, empty, zero or holds NULL or non-finite numbers have no links.
    Vectors of different length are never compared.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    usable = F.col("label").isNotNull() & F.coalesce((length > 0) & (length < float("inf")), F.lit(False))
    rows = stored(vectors.select("vec_id", "label", "embedding").withColumn("usable", usable), "vectors")
    same = ["label", "embedding"]
    nodes = rows.where("usable").groupBy(*same).agg(F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(nodes.withColumn("node", F.xxhash64(*same)).withColumn("dims", F.size("embedding")), "distinct-vectors")

    links = None
    for dims, n in nodes.groupBy("dims").count().collect():
        # About 16 directions for each vector keep chance meetings few at any size.
        words = int(np.clip(2 ** np.ceil(np.log2(16 * n) / BLOCKS), 16, 4096))
        own = nodes.where(F.col("dims") == dims)
        capped = stored(own.select("node", "label", F.explode(caps_of(F.col("embedding"), dims, words, caps)).alias("cap")), "caps")
        other = capped.select(F.col("node").alias("other"), "label", "cap")
        pairs = capped.join(other, ["label", "cap"]).where(F.col("node") < F.col("other")).select("node", "other").distinct()
        left = pairs.join(own.select("node", "embedding"), "node")
        both = left.join(own.select(F.col("node").alias("other"), F.col("embedding").alias("_e")), "other")
        close = both.withColumn("cosine", cosine(F.col("embedding"), F.col("_e"))).where(F.col("cosine") >= least).select("node", "other")
        links = close if links is None else links.unionByName(close)
    if links is None:
        links = nodes.select("node", F.col("node").alias("other")).limit(0)
    links = stored(links, "vector-links")

    ends = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    linked = ends.join(nodes.select(F.col("node").alias("other"), "copies"), "other").groupBy("node").agg(F.sum("copies").alias("more"))
    members = nodes.select("node", *same, "least_id", "copies").join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least_ids = members.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = members.join(least_ids, "component").join(linked, "node", "left")
    known = known.select("node", (F.coalesce("more", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    found = rows.withColumn("node", F.when(F.col("usable"), F.xxhash64(*same))).join(known, "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id", "label", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings, one row per vector."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
