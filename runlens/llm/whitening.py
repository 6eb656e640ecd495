"""Whitening of vectors by their principal components.

Sums and the covariance are added up where the vectors lie; only one value per
dimension, or per pair of dimensions, reaches the driver. Vectors come as
integers (fixed point), which makes the sums exact: the result does not depend
on how rows are spread over tasks. Values are centred before they are
multiplied, so a mean far from zero costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.common import written
from runlens.llm.eigen import leading_pairs
from runlens.llm.vector_blocks import usable

NO_VARIANCE = 1e-10  # components with less than this share of the largest variance are left out
HALF = 21  # bits of the lower half of a number that is squared in two halves


@dataclass
class Whitening:
    """``count`` vectors were fitted; ``sums`` by dimension, ``values`` and ``vectors`` (columns) by component."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def added_up(rows: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(x)`` over all batches x of an array column, flat; ``kind`` is long or double."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(part(np.stack(batch[column])).ravel() for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"part": [total]})

    parts = rows.select(column).mapInPandas(partial, f"part array<{kind}>")
    sums = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("value")).toPandas()
    return sums.sort_values("pos")["value"].to_numpy()


def covariance(rows: DataFrame, column: str, count: int, sums: np.ndarray) -> np.ndarray:
    """Covariance with divisor ``count``. Integers are centred on whole numbers, so their products stay exact."""
    mean = sums / count
    centre = np.round(sums / count).astype(np.int64) if sums.dtype.kind == "i" else mean
    products = added_up(rows, column, lambda x: (x - centre).astype(float).T @ (x - centre).astype(float), "double")
    rest = (sums - count * centre) / count
    return products.reshape(len(mean), -1) / count - np.outer(rest, rest)


def fit(vectors: DataFrame, components: int = 8, column: str = "vector") -> Whitening | None:
    """Principal components of an array<long> column without nulls; None for no rows."""
    sizes = vectors.groupBy(F.size(column)).count().take(2)
    if len(sizes) > 1:
        raise ValueError("vectors of different lengths have no common components")
    if not sizes:
        return None
    count, sums = sizes[0][1], added_up(vectors, column, lambda x: x.sum(axis=0), "long")
    spread = covariance(vectors, column, count, sums)
    values, axes = leading_pairs(spread, min(components, len(spread)))
    real = values > NO_VARIANCE * values[0]
    return Whitening(count, sums, values[real], axes[:, real], float(np.trace(spread)))


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each vector and component.

    ``vector_col`` is an array of longs. Null and empty vectors, and those that
    hold a null, are dropped; all others must have one length. Components are
    numbered from 1 by falling variance; those without variance are left out, so
    equal vectors, or a single one, give no rows. ``n`` is the number of vectors,
    ``deviation`` the exact sum of (n * x - sum)^2 over the dimensions (decimal),
    ``whitened`` the vector's coordinate with variance 1, ``explained`` the
    component's share of all variance, and ``identity_error`` how far the
    covariance of the result is from the identity at most. Repeated rows count as
    often as they occur; other columns are ignored.
    """
    rows = written(vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).filter(
        usable(F.col("vector").cast("array<double>")) & (F.size("vector") > 0)), "fit-vectors")
    model = fit(rows, components)
    id_type = rows.schema["vec_id"].dataType.simpleString()
    if model is None or not len(model.values):
        return rows.sparkSession.createDataFrame([], f"vec_id {id_type}, component int, n long, "
                                                     "deviation decimal(38,0), whitened double, explained double, "
                                                     "identity_error double")
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for batch in batches:
            if len(batch):
                away = m.count * np.stack(batch["vector"]) - m.sums
                high, low = away >> HALF, away & ((1 << HALF) - 1)
                yield pd.DataFrame({
                    "vec_id": batch["vec_id"], "whitened": list(away / m.count @ m.vectors / np.sqrt(m.values)),
                    "high": (high * high).sum(axis=1), "mixed": (high * low).sum(axis=1), "low": (low * low).sum(axis=1)})

    placed = written(rows.mapInPandas(
        project, f"vec_id {id_type}, whitened array<double>, high long, mixed long, low long"), "whitened")
    sums = added_up(placed, "whitened", lambda x: x.sum(axis=0), "double")
    error = np.abs(covariance(placed, "whitened", model.count, sums) - np.eye(len(model.values))).max()
    whole = lambda name, bits: F.col(name).cast("decimal(19,0)") * F.lit(1 << bits).cast("decimal(18,0)")
    explained = F.array(*(F.lit(float(v / model.trace)) for v in model.values))
    return placed.select(
        "vec_id", (whole("high", 2 * HALF) + whole("mixed", HALF + 1) + F.col("low")).cast("decimal(38,0)").alias("deviation"),
        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))
