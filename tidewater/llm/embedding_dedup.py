"""Near-duplicate vectors by iterative quantisation and multi-index hashing.

A rotation of the principal axes is learnt so that the signs of the rotated
coordinates quantise the vectors with little error; the signs are a vector's
binary code. Codes are cut into parts, with a hash table for each. Two codes that
differ in few bits agree in some part but for one bit at most, so each vector
looks up its own value and its one-bit neighbours in every table. One code misses
a sixth of the pairs at a cosine of 0.9; with the tables of a second rotation,
learnt from another start, some 2 % are missed there and fewer above. The pairs
found are reranked by the cosine of the original vectors in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.storage import Workspace, table
from tidewater.session import ship_package

LINKED = 0.9
# The rotation is fitted on at most so many vectors, the first by a hash of their ids.
MAX_FITTED = 20_000
BITS = 64
PARTS = 4
ROTATIONS = 2
# Codes of vectors that link differ in fewer bits: an angle of 26 degrees flips 9 of 64 signs on average.
MAX_BITS = 22 * ROTATIONS


def fit_rotation(x: np.ndarray, bits: int = BITS, rounds: int = 50, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The mean of the vectors and a projection to ``bits`` coordinates whose signs are balanced codes.

    Vectors with fewer coordinates than bits get several rotations, one after
    another, each learnt from another start.
    """
    mean, d = x.mean(axis=0), x.shape[1]
    centred, rng, found = x - mean, np.random.default_rng(seed), []
    _, axes = np.linalg.eigh(centred.T @ centred)
    while sum(p.shape[1] for p in found) < bits:
        width = min(d, bits - sum(p.shape[1] for p in found))
        axis = axes[:, ::-1][:, :width]
        v = centred @ axis
        r = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(rounds):
            u, _, w = np.linalg.svd(np.where(v @ r >= 0, 1.0, -1.0).T @ v)
            r = (u @ w).T
        found.append(axis @ r)
    return mean, np.concatenate(found, axis=1)


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def usable(vector: Column) -> Column:
    """Whether a vector can link: not null, with finite components, at least one of them not zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The vectors that can link: id, x.

    Rows with a null id are left out; rows that repeat an id count as one vector,
    the first by value.
    """
    return (vectors.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("x")).where("id is not null")
            .where(usable(F.col("x"))).groupBy("id").agg(F.min("x").alias("x")))


def linked_vectors(rows: DataFrame, work: Workspace, least: float = LINKED) -> DataFrame:
    """Pairs (a, b), a < b, of vectors (id, x) found with a cosine of at least ``least``.

    ``rows`` is a stored table of usable vectors with unique ids. Vectors are
    compared with those of the same length only.
    """
    ship_package(rows.sparkSession)
    sizes = [r.n for r in rows.groupBy(F.size("x").alias("n")).count().orderBy("n").collect()]
    models = {}
    for n in sizes:
        sample = rows.where(F.size("x") == n).orderBy(F.xxhash64("id")).limit(MAX_FITTED).toPandas()["x"]
        x = np.stack(sample.to_numpy())
        models[n] = [fit_rotation(x / np.linalg.norm(x, axis=1, keepdims=True), seed=3 + i) for i in range(ROTATIONS)]

    def encode(xs: pa.Array) -> pa.Array:
        out = np.zeros((len(xs), ROTATIONS), np.int64)
        lengths = np.diff(xs.offsets.to_numpy())
        for n in np.unique(lengths):
            chosen = np.flatnonzero(lengths == n)
            x = _matrix(xs.take(pa.array(chosen)))
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            for i, (mean, projection) in enumerate(models[int(n)]):
                out[chosen, i] = np.packbits((x - mean) @ projection >= 0, axis=1).view(">i8").ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(len(xs) + 1) * ROTATIONS, pa.int32()), pa.array(out.ravel()))

    names = [f"code_{i}" for i in range(ROTATIONS)]
    codes = work.stage(rows.select("id", F.size("x").alias("n"), F.arrow_udf(encode, "array<long>")("x").alias("codes")), "codes")
    codes = codes.select("id", "n", *[F.get("codes", F.lit(i)).alias(c) for i, c in enumerate(names)])
    width, tables = BITS // PARTS, PARTS * ROTATIONS
    part = lambda code, t: F.shiftrightunsigned(code, t % PARTS * width).bitwiseAND((1 << width) - 1)
    # Where a vector stands: its length, the table, and in the lowest bits the value of that part.
    places = [F.shiftleft(F.col("n") * F.lit(tables).cast("long") + t, width).bitwiseOR(part(names[t // PARTS], t)) for t in range(tables)]
    entries = codes.select("id", *names, F.explode(F.array(*places)).alias("place"))
    probes = entries.select(F.col("id").alias("a"), *[F.col(c).alias(f"{c}_a") for c in names],
                            F.explode(F.array(F.col("place"), *[F.col("place").bitwiseXOR(F.lit(1 << b).cast("long")) for b in range(width)])).alias("place"))
    differ = [F.col(c).bitwiseXOR(F.col(f"{c}_a")) for c in names]
    # A pair that several tables find is taken from the first of them.
    first = F.coalesce(*[F.when(F.bit_count(part(differ[t // PARTS], t)) <= 1, t) for t in range(tables)])
    pairs = (probes.join(entries, "place")
             .where((F.col("a") < F.col("id")) & (sum(F.bit_count(d) for d in differ) <= MAX_BITS) & (first == F.shiftright("place", width) % tables))
             .select("a", F.col("id").alias("b")))

    def cosine(xs: pa.Array, ys: pa.Array) -> pa.Array:
        if not len(xs):
            return pa.array([], pa.float64())
        ends = xs.offsets.to_numpy()[:-1] - xs.offsets[0].as_py()
        x, y = (v.flatten().to_numpy() for v in (xs, ys))
        total = lambda v: np.add.reduceat(v, ends)
        return pa.array(total(x * y) / np.sqrt(total(x * x) * total(y * y)))

    return (pairs.join(rows.toDF("a", "xa"), "a").join(rows.toDF("b", "xb"), "b")
            .where(F.arrow_udf(cosine, "double")("xa", "xb") >= least).select("a", "b"))


def similar_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", least: float = LINKED) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id, kept (the smallest id of its component).

    Equal vectors are one class, which is compared with others once and counts as
    many links as it has members. Vectors that are null, zero or not finite link
    with nothing.
    """
    work = Workspace(vectors.sparkSession, "similar_vectors")
    rows = work.stage(usable_vectors(vectors, vec_id, embedding), "vectors")
    classes = work.stage(rows.groupBy("x").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "classes")
    links = work.stage(linked_vectors(classes.select("id", "x"), work, least), "links")
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = ends.join(classes.select(F.col("id").alias("b"), "copies"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("n"))
    found = connected_components(links, work).join(linked, "node")
    repeated = classes.where("copies > 1").withColumnRenamed("id", "first")
    members = (rows.join(repeated, "x", "left").select("id", F.coalesce("first", "id").alias("node"), (F.coalesce("copies", F.lit(1)) - 1).alias("equal"))
               .join(found, "node", "left")
               .select("id", F.coalesce("component", "node").alias("component"), (F.col("equal") + F.coalesce("n", F.lit(0))).alias("n")))
    ids = vectors.select(F.col(vec_id).alias("vec_id"))
    return (ids.join(members, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return similar_vectors(table(spark, tables_dir, "embeddings"))
