"""Whitening vectors: uncorrelated components of equal variance.

The means and the covariance of all vectors are summed by the tasks that hold
them; only the finished matrix, whose size depends on the vectors' length
alone, reaches the driver.  Its leading eigenvectors go back to the tasks,
which project every vector.  The covariance of the projected vectors is then
measured, so the result says how white it is.

Vectors are counted in whole steps.  Their sums are therefore exact, whatever
the order in which tasks finish.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmart.llm.eigen import leading_eigenvectors
from partsmart.llm.store import stored, table

#: A vector entry ``c`` becomes ``floor(STEPS * c) + ORIGIN``.
STEPS = 64
ORIGIN = 1_000_000

#: Vectors with an entry beyond this are left out, as their steps would not fit a long.
LARGEST = 2.0**32

COMPONENTS = 32

#: Components whose variance is under this share of the largest are rounding noise.
LEAST_VARIANCE = 1e-11


def stepped(rows: DataFrame, column: str) -> DataFrame:
    """``(vec_id, x)`` of the vectors without null, non-finite or huge entries; ``x`` counts each entry in steps."""
    usable = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= F.lit(LARGEST)))
    vectors = rows.select("vec_id", F.col(column).cast("array<double>").alias("v")).where(usable & (F.size("v") > 0))
    return vectors.select("vec_id", F.transform("v", lambda c: F.floor(c * STEPS) + F.lit(ORIGIN).cast("long")).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number and sum of the vectors ``x``; of vectors of several lengths, those of the most frequent length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["x"])
            for size in pc.unique(sizes):
                x = _matrix(batch["x"].filter(pc.equal(sizes, size)))
                yield pa.record_batch({"size": pa.array([size.as_py()], pa.int32()), "n": pa.array([len(x)]), "sums": pa.array([x.sum(axis=0)], pa.list_(pa.int64()))})

    parts = vectors.select("x").mapInArrow(run, "size int, n long, sums array<long>").select("size", "n", F.posexplode("sums").alias("dim", "part"))
    sums = stored(parts.groupBy("size", "dim").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")), "vector-sums")
    most = sums.where("dim = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return 0, []
    return most["n"], [int(r["total"]) for r in sums.where(F.col("size") == most["size"]).orderBy("dim").collect()]


def covariance(rows: DataFrame, column: str, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of ``n`` vectors with divisor ``n``; ``centred`` takes their mean off a block of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = centred(_matrix(batch[column]))
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.record_batch({"dim": pa.array(np.arange(len(total), dtype=np.int32)), "part": pa.array(list(total), pa.list_(pa.float64()))})

    parts = rows.select(column).mapInArrow(run, "dim int, part array<double>")
    sums = parts.groupBy("dim").agg(vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("total"))
    return np.array([r["total"] for r in sums.orderBy("dim").collect()]) / n


def squared_distance(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """The sum of ``(n * x - sums) ** 2`` of every row, exactly; none where it exceeds a long."""
    off = x - np.array([s // n for s in sums])
    rest = [s % n for s in sums]
    if x.shape[1] * (n * (int(np.abs(off).max()) + 1)) ** 2 < 2**63:
        return ((n * off - np.array(rest)) ** 2).sum(axis=1).tolist()
    total = ((n * off.astype(object) - np.array(rest, dtype=object)) ** 2).sum(axis=1)
    return [t if t < 2**63 else None for t in total]


def whiten(rows: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every usable vector, the one of largest variance first.

    Returns ``vec_id``, ``whitened`` and ``explained`` (arrays over the
    components), ``deviation`` (squared distance from the mean, times the
    squared number of vectors, in steps; null beyond a long), ``n`` and
    ``identity_error``, the largest difference between the covariance of the
    result and the identity.

    Left out are null and empty vectors, those with null, non-finite or huge
    entries, and those whose length is not the most frequent one.  Repeated
    rows and rows without an id count like any other.  Vectors that vary in
    fewer directions than ``components`` have fewer, equal vectors none.  The
    driver holds one square matrix of the vectors' length.
    """
    vectors = stepped(rows, column)
    n, sums = exact_sums(vectors)
    vectors = vectors.where(F.size("x") == len(sums))
    whole = np.array([s // n for s in sums], dtype=np.int64)
    part = np.array([s % n / n for s in sums])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - part

    spread = covariance(vectors, "x", n, centred) if n else np.zeros((0, 0))
    values, basis = leading_eigenvectors(spread, min(components, len(sums)))
    clear = values > LEAST_VARIANCE * values.max(initial=0.0)
    values, basis = values[clear], basis[:, clear]
    scaled = basis / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["x"])
                white = pa.array(list(centred(x) @ scaled), pa.list_(pa.float64()))
                yield pa.record_batch({"vec_id": batch["vec_id"], "deviation": pa.array(squared_distance(x, n, sums), pa.int64()), "whitened": white})

    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    out = stored(vectors.select(vec_id, "x").mapInArrow(project, "vec_id long, deviation long, whitened array<double>"), "whitened-vectors")
    error = np.abs(covariance(out, "whitened", n, lambda z: z) - np.eye(len(values))).max() if len(values) else 0.0
    explained = (values / max(np.trace(spread), np.finfo(float).tiny)).tolist()
    return out.select(
        "vec_id", "whitened", F.lit(explained).cast("array<double>").alias("explained"), "deviation", F.lit(n).cast("long").alias("n"), F.lit(float(error)).alias("identity_error")
    )


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 leading whitened components of all embeddings, one row per vector and component."""
    white = whiten(table(spark, folder, "embeddings"))
    each = white.select("*", F.posexplode("whitened").alias("place", "value"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"),
        "identity_error",
    )
