"""Dashboard queries. Each reads from a directory of source tables and takes its slicer values as arguments."""

from collections.abc import Mapping, Sequence
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyworks.explore import athletes, cars, charts, options, patients, profiling
from tallyworks.functions.names import quoted
from tallyworks.functions.numbers import decimals_to_doubles
from tallyworks.operators import cleaning
from tallyworks.operators.joins import union_by_name
from tallyworks.operators.ordering import preview
from tallyworks.operators.selection import ALL, Choice, apply_slicers
from tallyworks.session import run_concurrently
from tallyworks.sources.schemas import INVENTORY_FACT_DATES
from tallyworks.sources.tables import open_tables

ENTRIES = "athlete_entries"
CARS = "car_models"
PATIENTS = "patient_records"

# Abbreviations for manufacturer names too long for chart labels, and the manufacturers in the specification chart.
SHORT_NAMES = MappingProxyType(
    {"Velmora Motors": "VM", "Ostrevan Works": "OW", "Brindlecar": "Brin"}
)
COMPARED_MAKERS = ("Velmora Motors", "Ostrevan Works", "Quarnex", "Kövesta")

ENTRY_CHARTS = (
    charts.ScatterChart("sport", "weight", "season"),
    charts.ScatterChart("games_year", "height", "noc"),
    charts.ScatterChart("age", "weight", "medal"),
)


def _with_table_name(table: str, df: DataFrame) -> DataFrame:
    return df.select(lit(table).alias("table_name"), "*")


def table_preview(
    spark: SparkSession, data_dir: str, table: str = "sales_orders", count: int = 10
) -> DataFrame:
    """Return the first ``count`` rows of a table, ordered by its first column."""
    return decimals_to_doubles(preview(open_tables(spark, data_dir)[table], count))


def column_profile(
    spark: SparkSession, data_dir: str, table: str = ENTRIES
) -> DataFrame:
    """Return each column's role, missing and distinct counts, and whether it is usable as a chart series."""
    return profiling.profile(open_tables(spark, data_dir)[table])


def approx_column_cardinality(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = tuple(INVENTORY_FACT_DATES),
) -> DataFrame:
    """Estimate the distinct count of every column in the given tables. Intended for large tables."""
    sources = open_tables(spark, data_dir)
    return union_by_name(
        _with_table_name(name, profiling.estimate_cardinality(sources[name]))
        for name in tables
    )


def numeric_column_inference(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (ENTRIES, CARS, PATIENTS),
) -> DataFrame:
    """Report which string columns are numeric and register ``<table>_typed`` views with those columns cast."""
    sources = open_tables(spark, data_dir)

    def infer_and_register(name: str) -> DataFrame:
        typed_df, inference_report = cleaning.convert_numeric_columns(sources[name])
        typed_df.createOrReplaceTempView(quoted(f"{name}_typed"))
        return _with_table_name(name, inference_report)

    return union_by_name(
        run_concurrently(spark, [partial(infer_and_register, name) for name in tables])
    )


def tidy_table(spark: SparkSession, data_dir: str, table: str = CARS) -> DataFrame:
    """Clean a raw table for charting by dropping empty rows and columns and casting numeric string columns."""
    non_empty_df = cleaning.drop_empty_rows(
        cleaning.drop_empty_columns(open_tables(spark, data_dir)[table])
    )
    return cleaning.convert_numeric_columns(non_empty_df)[0]


def slicer_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slicer options for the participation and car dashboards, including models per manufacturer."""
    tables = open_tables(spark, data_dir)
    return options.combine_options(
        options.value_options(tables[ENTRIES], "sex"),
        options.value_options(tables[ENTRIES], "season"),
        options.range_options(tables[ENTRIES], "games_year", "year"),
        options.value_options(tables[CARS], "manufacturer"),
        options.value_options(tables[CARS], "model", under="manufacturer"),
    )


def athlete_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    years: athletes.Years = ALL,
    medal: str = ALL,
    season: str = ALL,
    top: int = 20,
) -> DataFrame:
    """Compute the participation dashboard's cards, overview and medal charts. Slicers filter only the medal charts."""
    return athletes.dashboard(
        open_tables(spark, data_dir)[ENTRIES], years, medal, season, top
    )


def medal_leaderboard(
    spark: SparkSession,
    data_dir: str,
    years: athletes.Years = (1980, 2020),
    medal: str = ALL,
    season: str = "Summer",
    top: int = 20,
) -> DataFrame:
    """Return the top countries by medal count for the given year range, medal type and season."""
    return athletes.medal_leaderboard(
        open_tables(spark, data_dir)[ENTRIES], years, medal, season, top
    )


def age_histogram(
    spark: SparkSession,
    data_dir: str,
    sex: str = ALL,
    season: str = ALL,
    bins: int = 30,
) -> DataFrame:
    """Count athlete entries by age bin and sex."""
    entries = cleaning.cast_to_numeric(open_tables(spark, data_dir)[ENTRIES], "age")
    return charts.histogram(entries, "age", "sex", bins, {"sex": sex, "season": season})


def height_weight_sample(
    spark: SparkSession,
    data_dir: str,
    sex: str = ALL,
    season: str = ALL,
    cap: int = 8000,
    seed: int = 42,
) -> DataFrame:
    """Return a deterministic, size-limited sample of heights and weights for a scatter chart."""
    entries = apply_slicers(
        open_tables(spark, data_dir)[ENTRIES], {"sex": sex, "season": season}
    )
    return charts.scatter_points(entries, "height", "weight", "sex", cap, seed)


def explorer_histograms(
    spark: SparkSession,
    data_dir: str,
    table: str = ENTRIES,
    columns: Sequence[str] = (),
    series: str | None = "season",
    bins: int = 30,
    skip: Sequence[str] = ("athlete_id",),
) -> DataFrame:
    """Compute histograms of ``columns`` grouped by ``series``, defaulting to all columns not in ``skip``."""
    df = open_tables(spark, data_dir)[table]
    return charts.column_histograms(
        df, columns or [name for name in df.columns if name not in skip], series, bins
    )


def explorer_scatter_points(
    spark: SparkSession,
    data_dir: str,
    table: str = ENTRIES,
    plots: Sequence[charts.ScatterChart] = ENTRY_CHARTS,
    cap: int = charts.MAX_POINTS,
    seed: int = 42,
) -> DataFrame:
    """Return a deterministic sample of points from a table for each scatter chart in ``plots``."""
    return charts.sample_scatter_points(
        open_tables(spark, data_dir)[table], plots, cap, seed
    )


def top_values(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("athlete_name", "team", "event_name", "medal"),
) -> DataFrame:
    """Return the most frequent values in the given columns of the athlete entries."""
    return charts.top_values(open_tables(spark, data_dir)[ENTRIES], columns)


def top_category_measures(
    spark: SparkSession,
    data_dir: str,
    category: str = "sport",
    measure: str = "weight",
    series: str | None = "sex",
) -> DataFrame:
    """Compute the mean and sum of a measure for the most frequent categories in the athlete entries."""
    return charts.category_measures(
        open_tables(spark, data_dir)[ENTRIES], category, measure, series
    )


def box_statistics(
    spark: SparkSession,
    data_dir: str,
    category: str = "sport",
    measure: str = "height",
    series: str | None = "sex",
) -> DataFrame:
    """Compute the range and exact quartiles of a measure for the most frequent categories in the athlete entries."""
    return charts.box_statistics(
        open_tables(spark, data_dir)[ENTRIES], category, measure, series
    )


def car_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    short_names: Mapping[str, str] = SHORT_NAMES,
    manufacturers: Choice = None,
    models: Choice = None,
) -> DataFrame:
    """Return the ten best-selling models in the filtered listings, with abbreviated labels and sales shares."""
    return cars.top_models(
        cars.filter_listings(open_tables(spark, data_dir)[CARS], manufacturers, models),
        short_names,
    )


def car_top_makers(
    spark: SparkSession,
    data_dir: str,
    manufacturers: Choice = None,
    models: Choice = None,
) -> DataFrame:
    """Return the five best-selling manufacturers in the filtered listings."""
    return cars.top_makers(
        cars.filter_listings(open_tables(spark, data_dir)[CARS], manufacturers, models)
    )


def car_spec_points(
    spark: SparkSession,
    data_dir: str,
    short_names: Mapping[str, str] = SHORT_NAMES,
    manufacturers: Choice = COMPARED_MAKERS,
    models: Choice = "All",
) -> DataFrame:
    """Return the filtered listings as labelled points for a chart of power versus fuel efficiency."""
    listings = cars.filter_listings(
        open_tables(spark, data_dir)[CARS], manufacturers, models
    )
    return cars.specification_points(listings, short_names)


def patient_slicer_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slicer options for the clinical dashboard: sex codes and the chest pain codes for each sex."""
    codes = patients.distinct_code_combinations(
        open_tables(spark, data_dir)[PATIENTS], "sex", "cp"
    )
    sexes = options.value_options(codes, "sex")
    chest_pains = options.value_options(codes, "cp", under="sex")
    return options.combine_options(sexes, chest_pains)


def patient_dashboard_refresh(
    spark: SparkSession, data_dir: str, sexes: Choice = None, chest_pains: Choice = None
) -> DataFrame:
    """Compute the distribution and disease rate of each coded category in the filtered records."""
    return patients.category_breakdown(
        patients.filter_records(
            open_tables(spark, data_dir)[PATIENTS], sexes, chest_pains
        )
    )


def patient_decoded_records(
    spark: SparkSession, data_dir: str, sexes: Choice = None, chest_pains: Choice = None
) -> DataFrame:
    """Return the filtered records with measures parsed and codes mapped to labels."""
    return patients.decoded(
        patients.filter_records(
            open_tables(spark, data_dir)[PATIENTS], sexes, chest_pains
        )
    )


def patient_group_means(
    spark: SparkSession,
    data_dir: str,
    sexes: Choice = (0, 1),
    chest_pains: Choice = None,
) -> DataFrame:
    """Compute mean cholesterol, blood pressure and maximum heart rate by chest pain type."""
    return patients.group_means(
        patients.filter_records(
            open_tables(spark, data_dir)[PATIENTS], sexes, chest_pains
        )
    )
