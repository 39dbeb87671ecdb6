"""Column profiles: numeric anchors and null/distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.operators.quantiles import exact_quantiles

# Relative rank error 1/APPROX_ACCURACY of percentile_approx.
APPROX_ACCURACY = 10_000


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of ``df``, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _stack(one_row: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Reshape a one-row aggregate with columns ``{name}__{field}`` into one row per name."""
    structs = [
        F.struct(F.lit(n).alias("column_name"), *[F.col(f"{n}__{f}").alias(f) for f in fields])
        for n in names
    ]
    return one_row.select(F.inline(F.array(*structs)))


def numeric_profile(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    approx: bool = False,
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Minimum, median and maximum of each numeric column, as doubles.

    Columns are picked by type unless given.  The exact median interpolates
    linearly between the two middle values; all columns together take two passes over
    the data (:func:`~agora.operators.quantiles.exact_quantiles`), and no task or the
    driver ever holds a column's values.  The numeric columns are persisted between the passes.  With ``approx=True`` the median comes from
    ``percentile_approx`` (a fixed-size mergeable sketch with relative rank
    error ``1/accuracy``) in a single lazy aggregate.  A column with no
    values gives nulls.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    if approx:
        aggs = []
        for c in cols:
            x = F.col(c).cast("double")
            aggs += [
                F.min(x).alias(f"{c}__min"),
                F.percentile_approx(x, 0.5, accuracy).cast("double").alias(f"{c}__median"),
                F.max(x).alias(f"{c}__max"),
            ]
        return _stack(df.agg(*aggs), cols, ["min", "median", "max"])

    data = df.select(*[F.col(f"`{c}`") for c in cols]).persist()
    try:
        rows = [(c, x.low, x.quantile, x.high) for c, x in exact_quantiles(data, cols).items()]
    finally:
        data.unpersist()
    return df.sparkSession.createDataFrame(rows, "column_name string, min double, median double, max double")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column of one table.

    One aggregate pass: ``count(DISTINCT c)`` for all columns is planned as a
    single Expand + partial aggregation, so distinct values are de-duplicated
    map-side before the shuffle.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in names:
        aggs += [
            F.count(F.col(c)).alias(f"{c}__nonnull"),
            F.countDistinct(F.col(c)).alias(f"{c}__distinct"),
        ]
    one = df.agg(*aggs)
    for c in names:
        one = one.withColumn(f"{c}__n_rows", F.col("__rows")).withColumn(
            f"{c}__n_null", F.col("__rows") - F.col(f"{c}__nonnull")
        ).withColumn(f"{c}__n_distinct", F.col(f"{c}__distinct"))
    return _stack(one, names, ["n_rows", "n_null", "n_distinct"]).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("n_rows").cast("bigint"),
        F.col("n_null").cast("bigint"),
        F.col("n_distinct").cast("bigint"),
    )
