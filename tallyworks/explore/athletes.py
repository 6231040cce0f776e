"""Participation dashboard queries. The input has one row per athlete and event."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyworks.explore.charts import leaderboard
from tallyworks.operators.joins import union_by_name
from tallyworks.operators.selection import ALL, apply_slicers

LEADERBOARD_SIZES = (10, 20, 30)
TOP_SPORTS = 15

Years = tuple[int, int] | str


def overview_cards(entries: DataFrame) -> DataFrame:
    """Return one row of KPI counts. If a column is missing, athletes defaults to the row count and the others to 0."""

    def build_card_expr(
        alias: str, required_col: str, count_expr: str, default: str = "0L"
    ) -> str:
        return (
            f"{count_expr if required_col in entries.columns else default} AS {alias}"
        )

    return entries.selectExpr(
        "count(*) AS rows",
        build_card_expr(
            "athletes",
            "athlete_name",
            "count(DISTINCT athlete_name)",
            default="count(*)",
        ),
        build_card_expr("teams", "team", "count(DISTINCT team)"),
        build_card_expr("medals", "medal", "count(medal)"),
    )


def filter_medal_entries(
    entries: DataFrame, years: Years = ALL, medal: str = ALL, season: str = ALL
) -> DataFrame:
    """Return medal-winning entries that match the slicers. Each team member counts as a separate entry."""
    return apply_slicers(
        entries.filter("medal IS NOT NULL"),
        {"games_year": years, "medal": medal, "season": season},
    )


def medal_leaderboard(
    entries: DataFrame,
    years: Years = ALL,
    medal: str = ALL,
    season: str = ALL,
    top: int = 20,
) -> DataFrame:
    """Return the top countries by medal count after applying the slicers."""
    if top not in LEADERBOARD_SIZES:
        raise ValueError(
            f"A leaderboard has one of the sizes {LEADERBOARD_SIZES}, not {top}"
        )
    return leaderboard(
        filter_medal_entries(entries, years, medal, season), "noc", top
    ).toDF("medal_rank", "noc", "medals")


def dashboard(
    entries: DataFrame,
    years: Years = ALL,
    medal: str = ALL,
    season: str = ALL,
    top: int = 20,
) -> DataFrame:
    """Return the overview and medal panels as rows of ``panel``, ``label``, ``series`` and ``value``.

    Slicers apply only to the medal panels. Panels whose required columns are missing are skipped.
    """

    def has_columns(*col_names: str) -> bool:
        return set(col_names) <= set(entries.columns)

    def to_panel(
        name: str, counts_df: DataFrame, label: str, value: str, series: str = "''"
    ) -> DataFrame:
        return counts_df.selectExpr(
            f"'{name}' AS panel",
            f"CAST({label} AS STRING) AS label",
            f"{series} AS series",
            f"{value} AS value",
        )

    panels = [
        to_panel(
            "cards",
            overview_cards(entries).unpivot([], None, "card", "number"),
            "card",
            "number",
        )
    ]
    if has_columns("sport"):
        panels.append(
            to_panel(
                "top_sports",
                leaderboard(entries, "sport", TOP_SPORTS),
                "sport",
                "total",
            )
        )
    if not has_columns("games_year"):
        return union_by_name(panels)

    dated_df = entries.filter(col("games_year").isNotNull())
    panels.append(
        to_panel(
            "entries_by_year",
            dated_df.groupBy("games_year").count(),
            "games_year",
            "count",
        )
    )
    if has_columns("medal"):
        by_year_df = (
            filter_medal_entries(dated_df, years, medal, season)
            .groupBy("games_year", "medal")
            .count()
        )
        panels.append(
            to_panel(
                "medals_by_year", by_year_df, "games_year", "count", series="medal"
            )
        )
    if has_columns("medal", "noc"):
        panels.append(
            to_panel(
                "medals_by_country",
                medal_leaderboard(dated_df, years, medal, season, top),
                "noc",
                "medals",
            )
        )
    return union_by_name(panels)
