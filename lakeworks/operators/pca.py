"""Principal components of numeric columns, globally or per group.

The data is scanned once by a partially aggregated ``covar_samp`` aggregate;
only the small k x k matrices (one per group) reach Python, where NumPy's
symmetric eigen-solver runs inside ``mapInPandas`` on the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.session import ship_package


def center(df: DataFrame, cols: list[str], by: list[str] | None = None, suffix: str = "_c") -> DataFrame:
    """Subtract each column's mean (per group ``by``) from it, as a double."""
    by = list(by or [])
    means = [F.avg(c).alias(f"_mean_{c}") for c in cols]
    if by:
        stats = df.groupBy(*by).agg(*means)
        joined = df.join(stats, on=by, how="inner")
    else:
        row = df.agg(*means)
        joined = df.select("*", *[row.select(f"_mean_{c}").scalar().alias(f"_mean_{c}") for c in cols])
    out = joined.withColumns({f"{c}{suffix}": F.col(c).cast("double") - F.col(f"_mean_{c}") for c in cols})
    return out.drop(*[f"_mean_{c}" for c in cols])


def covariance(df: DataFrame, cols: list[str], by: list[str] | None = None, names: list[str] | None = None) -> DataFrame:
    """Sample covariance (divisor n - 1) of every column pair i <= j, long format.

    One aggregate computes all pairs (``covar_samp``), then the single wide row
    per group is unpivoted to ``(by..., band_i, band_j, cov)``.
    """
    by = list(by or [])
    labels = names or cols
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    wide = df.groupBy(*by).agg(
        *[F.covar_samp(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"_c{i}_{j}") for i, j in pairs]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(labels[i]).alias("band_i"), F.lit(labels[j]).alias("band_j"), F.col(f"_c{i}_{j}").alias("cov"))
                for i, j in pairs
            ]
        )
    )
    return wide.select(*by, stacked.alias("_s")).select(*by, "_s.band_i", "_s.band_j", "_s.cov")


def _covariance_matrix_rows(df: DataFrame, cols: list[str], by: list[str]) -> DataFrame:
    """One row per group with its covariance matrix flattened row-major."""
    k = len(cols)
    cells = []
    for i in range(k):
        for j in range(k):
            a, b = (i, j) if i <= j else (j, i)
            cells.append(F.col(f"_c{a}_{b}"))
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    wide = df.groupBy(*by).agg(
        *[F.covar_samp(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"_c{i}_{j}") for i, j in pairs]
    )
    return wide.select(*by, F.array(*cells).alias("cov_matrix"))


def _eigen_rows(matrix: list | np.ndarray | None, k: int) -> list[tuple]:
    """Sorted eigenpairs of one symmetric matrix, sign-normalised.

    Eigenvalues descend; each unit eigenvector has its largest-magnitude entry
    positive (the first such entry on ties).  A matrix with NULL entries yields
    NULL eigenpairs.
    """
    if matrix is None:
        return [(c + 1, None, None, None, None) for c in range(k)]
    m = np.asarray([np.nan if v is None else v for v in matrix], dtype=float).reshape(k, k)
    if np.isnan(m).any():
        return [(c + 1, None, None, None, None) for c in range(k)]
    values, vectors = np.linalg.eigh(m)
    order = np.argsort(-values, kind="stable")
    return _component_rows(values[order], vectors[:, order])


def _component_rows(values: np.ndarray, vectors: np.ndarray) -> list[tuple]:
    """Output rows for descending eigenvalues and the matching columns of ``vectors``."""
    k = len(values)
    total = float(values.sum())
    out = []
    running = 0.0
    for c in range(k):
        v = vectors[:, c]
        pivot = int(np.argmax(np.abs(v)))
        if v[pivot] < 0:
            v = -v
        share = None if total == 0 else float(values[c] / total)
        if share is not None:
            running += share
        out.append((c + 1, float(values[c]), [float(x) for x in v], share, None if share is None else running))
    return out


def pca_fit(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Eigenvalues, unit loadings and explained shares of the sample covariance.

    Returns ``(by..., component, eigenvalue, loadings array<double>, explained,
    cumulative)``, components in descending eigenvalue order.
    """
    by = list(by or [])
    k = len(cols)
    ship_package(df.sparkSession)
    matrices = _covariance_matrix_rows(df, cols, by)
    key_fields = [f for f in matrices.schema.fields if f.name in by]
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields]
        + ["component int", "eigenvalue double", "loadings array<double>", "explained double", "cumulative double"]
    )

    def solve(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                keys = tuple(rec[name] for name in by)
                matrix = rec["cov_matrix"]
                for comp in _eigen_rows(None if matrix is None else list(matrix), k):
                    rows.append(keys + comp)
            yield pd.DataFrame(rows, columns=[*by, "component", "eigenvalue", "loadings", "explained", "cumulative"])

    return matrices.mapInPandas(solve, schema)


def pca_fit_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """``pca_fit`` over the whole table for columns of very different scales.

    A covariance matrix squares the scales, so columns of small variance drown in
    rounding.  Here the centred rows themselves are decomposed: every task reduces its
    rows to a triangular factor of ``len(cols)`` rows, and one task stacks these small
    factors and takes their singular values.  Rows with a null are left out; fewer than
    two rows give NULL components.
    """
    k = len(cols)
    ship_package(df.sparkSession)
    centred = center(df.select(*cols).na.drop(), cols).select(*[F.col(f"{c}_c").alias(f"x{i}") for i, c in enumerate(cols)])

    def reduce_rows(batches):
        factor, n = np.zeros((0, k)), 0
        for pdf in batches:
            factor = np.linalg.qr(np.vstack([factor, pdf.to_numpy(dtype=float)]), mode="r")
            n += len(pdf)
        if n:
            yield pd.DataFrame({"n": [n], "factor": [factor.ravel().tolist()]})

    def solve(batches):
        factor, n = np.zeros((0, k)), 0
        for pdf in batches:
            parts = [np.asarray(x, dtype=float).reshape(-1, k) for x in pdf["factor"]]
            factor = np.linalg.qr(np.vstack([factor, *parts]), mode="r")
            n += int(pdf["n"].sum())
        if n < 2:
            rows = _eigen_rows(None, k)
        else:
            _, singular, loadings = np.linalg.svd(np.vstack([factor, np.zeros((k, k))]), full_matrices=False)
            rows = _component_rows(singular**2 / (n - 1), loadings.T)
        yield pd.DataFrame(rows, columns=["component", "eigenvalue", "loadings", "explained", "cumulative"])

    factors = centred.mapInPandas(reduce_rows, "n long, factor array<double>")
    return factors.repartition(1).mapInPandas(solve, "component int, eigenvalue double, loadings array<double>, explained double, cumulative double")


def pca_project(df: DataFrame, fit: DataFrame, cols: list[str], by: list[str] | None = None, prefix: str = "s") -> DataFrame:
    """Component scores of the centred rows: ``s1..sk`` = centred values dotted with each loading."""
    by = list(by or [])
    k = len(cols)
    centred = center(df, cols, by)
    loadings = fit.groupBy(*by).agg(
        *[F.max(F.when(F.col("component") == c + 1, F.col("loadings"))).alias(f"_l{c}") for c in range(k)]
    )
    if by:
        joined = centred.join(loadings, on=by, how="inner")
    else:
        joined = centred.select("*", *[loadings.select(f"_l{c}").scalar().alias(f"_l{c}") for c in range(k)])
    scores = {}
    for c in range(k):
        expr = None
        for i, col in enumerate(cols):
            term = F.col(f"{col}_c") * F.col(f"_l{c}")[i]
            expr = term if expr is None else expr + term
        scores[f"{prefix}{c + 1}"] = expr
    return joined.withColumns(scores).drop(*[f"_l{c}" for c in range(k)])
