"""Car sales dashboard queries. All columns in the input listings are raw strings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit

from tallyworks.explore.charts import leaderboard
from tallyworks.functions.numbers import percent
from tallyworks.functions.text import map_values_to_labels
from tallyworks.operators.cleaning import cast_to_numeric
from tallyworks.operators.selection import Choice, filter_by_choices

SALES_COLUMN = "sales_in_thousands"
SPECIFICATION_COLUMNS = (
    SALES_COLUMN,
    "price_in_thousands",
    "horsepower",
    "fuel_efficiency",
)


def filter_listings(
    cars: DataFrame, manufacturers: Choice = None, models: Choice = None
) -> DataFrame:
    """Filter listings to the selected manufacturers and models."""
    return filter_by_choices(cars, {"manufacturer": manufacturers, "model": models})


def with_model_label(cars: DataFrame, short_names: Mapping[str, str]) -> DataFrame:
    """Add a compact ``model_label`` for charts: the manufacturer (its short name, if any) followed by the model."""
    manufacturer = coalesce(
        map_values_to_labels(col("manufacturer"), short_names), "manufacturer"
    )
    return cars.withColumn("model_label", concat(manufacturer, lit(" "), "model"))


def top_makers(cars: DataFrame, count: int = 5) -> DataFrame:
    """Return the top manufacturers by total sales."""
    top_df = leaderboard(
        cast_to_numeric(cars, SALES_COLUMN), "manufacturer", count, SALES_COLUMN
    )
    return top_df.toDF("sales_rank", "manufacturer", SALES_COLUMN)


def top_models(
    cars: DataFrame, short_names: Mapping[str, str], count: int = 10
) -> DataFrame:
    """Return the top models by sales, each with its percentage share of those models' combined sales."""
    labelled_df = with_model_label(cast_to_numeric(cars, SALES_COLUMN), short_names)
    top_df = leaderboard(labelled_df, "model_label", count, SALES_COLUMN).toDF(
        "sales_rank", "model_label", SALES_COLUMN
    )
    with_total_df = top_df.withColumn(
        "total", F.sum(SALES_COLUMN).over(Window.partitionBy())
    )
    return with_total_df.withColumn("share_pct", percent(SALES_COLUMN, "total")).drop(
        "total"
    )


def specification_points(cars: DataFrame, short_names: Mapping[str, str]) -> DataFrame:
    """Return each listing with its model label and its specification columns cast to numeric for plotting."""
    labelled_df = with_model_label(
        cast_to_numeric(cars, *SPECIFICATION_COLUMNS), short_names
    )
    return labelled_df.select(
        "manufacturer", "model", "model_label", *SPECIFICATION_COLUMNS
    )
