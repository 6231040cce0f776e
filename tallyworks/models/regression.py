"""Ordinary least squares on two features, for any number of groups at once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyworks.functions.names import column, quoted

MIN_ROWS = 30

# Features whose squared correlation is this close to 1 are collinear at double precision.
COLLINEARITY_TOLERANCE = 1e-12


def fit_grouped_ols(
    df: DataFrame,
    group_col: str,
    target_col: str,
    first_feature: str,
    second_feature: str,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Fit OLS per group, returning the complete-row count, intercept, both ``<feature>_coef`` and ``r_squared``.

    The fit needs only means and covariances, which Spark merges across partitions, so a group can be any size. It is
    null for a group with too few rows, a constant feature or collinear features.
    """
    variables = {"x": first_feature, "y": second_feature, "z": target_col}
    inputs = df.select(
        column(group_col).alias("label"),
        *(column(name).alias(key) for key, name in variables.items()),
    )
    moments = (
        inputs.dropna()
        .groupBy("label")
        .agg(
            expr("count(*) AS row_count"),
            *(expr(f"avg({key}) AS mean_{key}") for key in variables),
            *(expr(f"min({key}) < max({key}) AS {key}_varies") for key in variables),
            *(
                expr(f"covar_pop({a}, {b}) AS {a}{b}")
                for a, b in ("xx", "yy", "zz", "xy", "xz", "yz")
            ),
        )
    )
    is_full_rank = f"x_varies AND y_varies AND xx * yy - xy * xy > {COLLINEARITY_TOLERANCE} * xx * yy"
    return (
        moments.withColumn(
            "is_fitted", expr(f"row_count >= {min_rows:d} AND {is_full_rank}")
        )
        .selectExpr("*", "IF(is_fitted, xx * yy - xy * xy, NULL) AS determinant")
        .selectExpr(
            "*",
            "(xz * yy - yz * xy) / determinant AS x_coef",
            "(yz * xx - xz * xy) / determinant AS y_coef",
        )
        .selectExpr(
            f"label AS {quoted(group_col)}",
            "row_count",
            "mean_z - x_coef * mean_x - y_coef * mean_y AS intercept",
            f"x_coef AS {quoted(f'{first_feature}_coef')}",
            f"y_coef AS {quoted(f'{second_feature}_coef')}",
            "IF(z_varies, try_divide(x_coef * xz + y_coef * yz, zz), NULL) AS r_squared",
        )
    )
