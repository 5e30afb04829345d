"""Statistics over many columns."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correlation_matrix(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` (diagonal included).

    One aggregation finds each column's extent and the row count; MLlib then
    accumulates the mean-centred co-moment matrix in a tree aggregate (one
    pass, partial sums per task).  Only the k-by-k matrix reaches the driver.
    A pair is NULL when either column is constant (minimum equals maximum)
    or fewer than two rows exist.  Rows with a NULL or NaN in any of the
    columns are left out.
    """
    values = [F.col(c).cast("double").alias(c) for c in columns]
    numeric = df.select(*values)
    for c in columns:
        numeric = numeric.where(F.col(c).isNotNull() & ~F.isnan(F.col(c)))
    # Both passes below read the narrow numeric rows from the checkpoint folder.
    numeric = numeric.checkpoint(eager=True)
    extent = numeric.agg(
        F.count(F.lit(1)).alias("n"), *[(F.min(c) == F.max(c)).alias(f"k{i}") for i, c in enumerate(columns)]
    ).first()
    n = extent["n"]
    constant = [extent[f"k{i}"] is not False for i in range(len(columns))]
    matrix = None
    if n >= 2:
        vectors = VectorAssembler(inputCols=list(columns), outputCol="_v").transform(numeric).select("_v")
        matrix = Correlation.corr(vectors, "_v", "pearson").first()[0].toArray()
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            value = None
            if matrix is not None and not constant[i] and not constant[j]:
                v = float(matrix[i][j])
                value = None if math.isnan(v) else v
            rows.append((a, b, value))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")
