"""Daily warehouse workload forecasts and staffing requirements per team (zone and shift).

A team's forecast is the recent overall level, times the team's share, times its weekly seasonality. Teams with little
history are shrunk toward the warehouse-wide seasonality. The plan adds a buffer for two sources of variance: Poisson
noise in the line counts, and overdispersion that scales with the workload, estimated from the most recent weeks.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_add,
    datediff,
    exp,
    expr,
    greatest,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from tallyworks.functions.text import label
from tallyworks.sources.scratch import materialize

LEVEL_DAYS = 28
VOLATILITY_DAYS = 56
DAILY_DISCOUNT = 0.99

# Lines a team needs on a weekday for its own seasonality to get the same weight as the warehouse-wide prior.
SEASONALITY_PRIOR_LINES = 500

_TEAM_KEYS = ["zone", "shift"]
_WEEKDAYS = range(7)


@dataclass(frozen=True)
class StaffingPolicy:
    """Staffing inputs. ``service_level`` is the fraction of days to cover; ``overtime_limit`` a fraction of a shift."""

    service_level: float = 0.95
    lines_per_hour: float = 20.0
    shift_hours: float = 8.0
    overtime_limit: float = 0.1
    attendance: float = 0.92

    def __post_init__(self) -> None:
        if (
            not 0 < self.service_level < 1
            or self.lines_per_hour <= 0
            or self.hours_per_associate <= 0
        ):
            raise ValueError(
                "The service level must lie between 0 and 1, and rates and hours must be positive"
            )

    @property
    def hours_per_associate(self) -> float:
        return self.shift_hours * (1 + self.overtime_limit) * self.attendance


def _forecast_by_weekday(history: DataFrame, num_days: int) -> DataFrame:
    """Forecast ``lines`` per team and ``weekday`` from ``num_days`` of history, where ``age`` 0 is the last day."""
    sum_exprs = {
        "total": "lines",
        "weight": f"lines * pow({DAILY_DISCOUNT}, age)",
        "level": f"IF(age < {LEVEL_DAYS}, lines, 0)",
        "recent": f"IF(age < {VOLATILITY_DAYS}, lines, 0)",
        "recent_squares": f"IF(age < {VOLATILITY_DAYS}, lines * lines, 0)",
    }

    def sum_if(condition: str) -> str:
        return f"struct({', '.join(f'sum(IF({condition}, {value}, 0D)) AS {name}' for name, value in sum_exprs.items())})"

    agg_exprs = [
        f"{sum_if('true')} AS whole",
        f"array({', '.join(sum_if(f'age % 7 = {day}') for day in _WEEKDAYS)}) AS week",
    ]
    warehouse_totals = history.selectExpr(f"struct({', '.join(agg_exprs)})").scalar()
    occurrences = f"(({num_days + 6} - weekday) DIV 7)"
    prior = f"nvl(try_divide(warehouse.week[weekday].total * {num_days}, warehouse.whole.total * {occurrences}), 1)"
    seasonality = f"(own.total + {SEASONALITY_PRIOR_LINES} * {prior}) / (whole.total * {occurrences} / {num_days} + {SEASONALITY_PRIOR_LINES})"
    team_share = "nvl(try_divide(whole.weight, warehouse.whole.weight), 0)"
    return (
        history.groupBy(*_TEAM_KEYS)
        .agg(*map(expr, agg_exprs))
        .withColumn("warehouse", warehouse_totals)
        .selectExpr("*", "posexplode(week) AS (weekday, own)")
        .selectExpr(
            *_TEAM_KEYS,
            "weekday",
            f"warehouse.whole.level / {min(num_days, LEVEL_DAYS)} * {team_share} * {seasonality} AS forecast_lines",
            f"({min(num_days, VOLATILITY_DAYS) + 6} - weekday) DIV 7 AS recent_days",
            "own.recent",
            "own.recent_squares",
        )
    )


def _estimate_lines_quantile(forecasts: DataFrame, service_level: float) -> Column:
    """Estimate the ``service_level`` quantile in whole lines, using a skewness-corrected normal approximation."""
    squared_error = "recent_squares - 2 * recent * forecast_lines + recent_days * pow(forecast_lines, 2)"
    excess_variance = f"sum({squared_error} - recent_days * forecast_lines)"
    dispersion = forecasts.selectExpr(
        f"greatest(try_divide({excess_variance}, sum(recent_days * pow(forecast_lines, 2))), 0)"
    )
    mean = col("forecast_lines")
    z = NormalDist().inv_cdf(service_level)
    quantile = F.round(
        mean + z * sqrt(mean + dispersion.scalar() * mean**2) + (z * z - 1) / 6
    )
    return when(exp(-mean) >= service_level, 0.0).otherwise(
        greatest(quantile, lit(0.0))
    )


def plan_capacity(
    movements: DataFrame,
    policy: StaffingPolicy = StaffingPolicy(),
    horizon: int = 28,
    ahead: bool = False,
) -> DataFrame:
    """Backtest a capacity plan on the last ``horizon`` recorded days or, if ``ahead``, plan the next ``horizon`` days.

    Each dated movement counts as one line. Only teams with history are planned. Future days have null ``actual_lines``.
    """
    dated = movements.filter("transaction_date IS NOT NULL")
    by_day = dated.groupBy(
        col("transaction_date").alias("plan_date"),
        *(label(col(n)).alias(n) for n in _TEAM_KEYS),
    )
    daily = materialize(by_day.agg(count("*").alias("actual_lines")))
    first_day, last_day = (
        day or date.today()
        for day in daily.agg(F.min("plan_date"), F.max("plan_date")).first()
    )
    cutoff_date = last_day - timedelta(0 if ahead else horizon)

    train_df = daily.withColumn("age", datediff(lit(cutoff_date), "plan_date")).filter(
        "age >= 0"
    )
    history = train_df.selectExpr(
        *_TEAM_KEYS, "age", "CAST(actual_lines AS DOUBLE) AS lines"
    )
    forecasts = materialize(
        _forecast_by_weekday(history, max((cutoff_date - first_day).days + 1, 1))
    )
    return (
        forecasts.withColumn(
            "planned_lines", _estimate_lines_quantile(forecasts, policy.service_level)
        )
        .withColumn(
            "step",
            expr(
                f"explode(filter(sequence(1, {horizon:d}), step -> (step + weekday) % 7 = 0))"
            ),
        )
        .withColumn("plan_date", date_add(lit(cutoff_date), "step"))
        .join(daily, ["plan_date", *_TEAM_KEYS], "left")
        .withColumn(
            "actual_lines", col("actual_lines") if ahead else zeroifnull("actual_lines")
        )
        .select(
            "plan_date", *_TEAM_KEYS, "actual_lines", "forecast_lines", "planned_lines"
        )
        .withColumn("labor_hours", col("planned_lines") / policy.lines_per_hour)
        .withColumn("associates", ceil(col("labor_hours") / policy.hours_per_associate))
    )
