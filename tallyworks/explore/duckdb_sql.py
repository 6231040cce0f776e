"""The dashboards' data stated plainly in DuckDB SQL. The tests compare the jobs with it."""

from tallyworks.explore.patients import CODE_LABELS, MEASURES
from tallyworks.functions.duckdb_sql import number, text


def _parse_code_sql(raw: str) -> str:
    return f"CASE WHEN {number(raw)} % 1 = 0 THEN {number(raw)}::HUGEINT END"


def _label(name: str) -> str:
    named = " ".join(
        f"WHEN {code} THEN {text(label)}"
        for code, label in enumerate(CODE_LABELS[name])
    )
    plain = f"coalesce({_parse_code_sql(name)}::VARCHAR, '<NA>')"
    return f"CASE {_parse_code_sql(name)} {named} ELSE {plain} END" if named else plain


def _series_label_sql(max_levels: int) -> str:
    return f"IF((SELECT count(DISTINCT sex) FROM athlete_entries) > {max_levels}, 'ALL', coalesce(sex, '<NA>'))"


def _unpivot_sql(table: str) -> str:
    """Every cell of a table as text, with its column's name, place and type."""
    return f"""
    SELECT column_name, ordinal_position, data_type, cell, present
    FROM information_schema.columns
    LEFT JOIN (SELECT *, true AS present FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
               UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))) USING (column_name)
    WHERE table_name = '{table}'"""


def _top_sports_ctes(measure: str, count: int) -> str:
    return f"""
    measured AS (SELECT * FROM athlete_entries WHERE sport IS NOT NULL AND isfinite({measure})),
    kept AS (
        SELECT * FROM measured
        WHERE sport IN (SELECT sport FROM measured GROUP BY sport ORDER BY count(*) DESC, sport LIMIT {count}))"""


TABLE_PREVIEW = """
SELECT (row_number() OVER (ORDER BY order_id, order_date, region, channel, product, units, unit_price, unit_cost,
                                    payment_terms_days))::INTEGER AS row_no,
       * REPLACE (unit_price::DOUBLE AS unit_price, unit_cost::DOUBLE AS unit_cost)
FROM sales_orders ORDER BY row_no LIMIT 10
"""

COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT * REPLACE (IF(data_type = 'DOUBLE', (nullif(TRY_CAST(cell AS DOUBLE), 'nan') + 0)::VARCHAR, cell) AS cell)
    FROM ({_unpivot_sql("athlete_entries")}))
SELECT column_name, ordinal_position::INTEGER AS column_position,
       IF(data_type = 'VARCHAR', 'categorical', 'numeric') AS role, count(present) - count(cell) AS missing_count,
       count(DISTINCT cell) AS distinct_count, distinct_count <= 40 AS usable_as_series,
       distinct_count <= 12 AS usable_in_bars
FROM cells GROUP BY 1, 2, 3
"""

NUMERIC_COLUMN_INFERENCE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, count(present) AS row_count, count({number("cell")}) AS parsed_count,
           parsed_count >= 9 * row_count // 10 AS is_numeric,
           IF(is_numeric, min({number("cell")}), NULL) AS min_value,
           IF(is_numeric, max({number("cell")}), NULL) AS max_value
    FROM ({_unpivot_sql(table)}) WHERE data_type = 'VARCHAR' GROUP BY column_name"""
    for table in ("athlete_entries", "car_models", "patient_records")
)

_NUMBERED_OPTIONS_SQL = """
SELECT *, row_number() OVER (PARTITION BY slicer, parent ORDER BY option_value) AS option_position,
       count(*) OVER (PARTITION BY slicer, parent) AS option_count
FROM options WHERE parent IS NOT NULL AND option_value IS NOT NULL
"""

SLICER_OPTIONS = f"""
WITH options(slicer, parent, option_value) AS (
    SELECT 'sex', '', sex FROM athlete_entries
    UNION SELECT 'season', '', season FROM athlete_entries
    UNION SELECT 'year_min', '', min(games_year)::VARCHAR FROM athlete_entries
    UNION SELECT 'year_max', '', max(games_year)::VARCHAR FROM athlete_entries
    UNION SELECT 'manufacturer', '', manufacturer FROM car_models
    UNION SELECT 'model', manufacturer, model FROM car_models)
{_NUMBERED_OPTIONS_SQL}
"""

ATHLETE_DASHBOARD = """
WITH medals AS (SELECT * FROM athlete_entries WHERE medal IS NOT NULL AND games_year IS NOT NULL)
SELECT 'cards' AS panel, unnest(['rows', 'athletes', 'teams', 'medals']) AS label, '' AS series,
       unnest([count(*), count(DISTINCT athlete_name), count(DISTINCT team), count(medal)]) AS value
FROM athlete_entries
UNION ALL
SELECT 'entries_by_year', games_year::VARCHAR, '', count(*) FROM athlete_entries WHERE games_year IS NOT NULL GROUP BY 2
UNION ALL
(SELECT 'top_sports', sport, '', count(*) FROM athlete_entries WHERE sport IS NOT NULL
 GROUP BY 2 ORDER BY 4 DESC, 2 LIMIT 15)
UNION ALL
(SELECT 'medals_by_country', noc, '', count(*) FROM medals WHERE noc IS NOT NULL GROUP BY 2 ORDER BY 4 DESC, 2 LIMIT 20)
UNION ALL
SELECT 'medals_by_year', games_year::VARCHAR, medal, count(*) FROM medals GROUP BY 2, 3
"""

MEDAL_LEADERBOARD = """
SELECT row_number() OVER (ORDER BY count(*) DESC, noc) AS medal_rank, noc, count(*) AS medals FROM athlete_entries
WHERE medal IS NOT NULL AND noc IS NOT NULL AND games_year BETWEEN 1980 AND 2020 AND season = 'Summer'
GROUP BY noc ORDER BY medal_rank LIMIT 20
"""

AGE_HISTOGRAM = f"""
WITH ages AS (
    SELECT ({number("age")}::DECIMAL(24,9) * 1000000000)::HUGEINT AS nanos, {_series_label_sql(40)} AS series
    FROM athlete_entries),
ranged AS (SELECT *, min(nanos) OVER () AS lo, max(nanos) OVER () - lo AS width FROM ages WHERE nanos IS NOT NULL),
binned AS (SELECT *, IF(width = 0, 1, least(1 + 30 * (nanos - lo) // nullif(width, 0), 30))::INTEGER AS bin FROM ranged)
SELECT bin, series, (lo + (bin - 1) * width / 30) / 1e9 AS bin_lo, (lo + bin * width / 30) / 1e9 AS bin_hi,
       count(*) AS entries
FROM binned GROUP BY ALL
"""

TOP_VALUES = """
SELECT column_name, coalesce(cell, '<NA>') AS category, count(*) AS entries,
       row_number() OVER (PARTITION BY column_name ORDER BY entries DESC, category) AS value_rank
FROM (SELECT unnest(['athlete_name', 'team', 'event_name', 'medal']) AS column_name,
             unnest([athlete_name, team, event_name, medal]) AS cell
      FROM athlete_entries)
GROUP BY column_name, category QUALIFY value_rank <= 30
"""

TOP_CATEGORY_MEASURES = f"""
WITH {_top_sports_ctes("weight", 30)}
SELECT sport AS bucket, {_series_label_sql(12)} AS series, count(*) AS entries, avg(weight) AS mean_value,
       sum(weight) AS sum_value
FROM kept GROUP BY 1, 2
"""

BOX_STATISTICS = f"""
WITH {_top_sports_ctes("height", 12)}
SELECT sport AS bucket, {_series_label_sql(12)} AS series, count(*) AS entries, min(height) AS min_value,
       quantile_cont(height, 0.25) AS q1, quantile_cont(height, 0.5) AS median, quantile_cont(height, 0.75) AS q3,
       max(height) AS max_value
FROM kept GROUP BY 1, 2
"""

_LISTINGS_CTE = f"""
listings AS (
    SELECT *, {number("sales_in_thousands")}::DECIMAL(30,12) AS sold,
           CASE manufacturer WHEN 'Velmora Motors' THEN 'VM' WHEN 'Ostrevan Works' THEN 'OW'
                             WHEN 'Brindlecar' THEN 'Brin' ELSE manufacturer END || ' ' || model AS model_label
    FROM car_models)
"""

CAR_DASHBOARD = f"""
WITH {_LISTINGS_CTE},
leaders AS (
    SELECT row_number() OVER (ORDER BY coalesce(sum(sold), 0) DESC, model_label) AS sales_rank, model_label,
           coalesce(sum(sold), 0)::DOUBLE AS sales_in_thousands
    FROM listings WHERE model_label IS NOT NULL GROUP BY model_label ORDER BY sales_rank LIMIT 10)
SELECT *, 100 * sales_in_thousands / nullif(sum(sales_in_thousands) OVER (), 0) AS share_pct FROM leaders
"""

CAR_TOP_MAKERS = f"""
WITH {_LISTINGS_CTE}
SELECT row_number() OVER (ORDER BY coalesce(sum(sold), 0) DESC, manufacturer) AS sales_rank, manufacturer,
       coalesce(sum(sold), 0)::DOUBLE AS sales_in_thousands
FROM listings WHERE manufacturer IS NOT NULL GROUP BY manufacturer ORDER BY sales_rank LIMIT 5
"""

CAR_SPEC_POINTS = f"""
WITH {_LISTINGS_CTE}
SELECT manufacturer, model, model_label, {number("sales_in_thousands")} AS sales_in_thousands,
       {number("price_in_thousands")} AS price_in_thousands, {number("horsepower")} AS horsepower,
       {number("fuel_efficiency")} AS fuel_efficiency
FROM listings WHERE manufacturer IN ('Velmora Motors', 'Ostrevan Works', 'Quarnex', 'Kövesta')
"""

PATIENT_DECODED_RECORDS = f"""
SELECT record_id, {", ".join(f"{number(name)} AS {name}" for name in MEASURES)},
       {", ".join(f"{_label(name)} AS {name}_label" for name in CODE_LABELS)}
FROM patient_records
"""

PATIENT_SLICER_OPTIONS = f"""
WITH options(slicer, parent, option_value) AS (
    SELECT 'sex', '', {_parse_code_sql("sex")}::VARCHAR FROM patient_records
    UNION SELECT 'cp', {_parse_code_sql("sex")}::VARCHAR, {_parse_code_sql("cp")}::VARCHAR FROM patient_records)
{_NUMBERED_OPTIONS_SQL}
"""

PATIENT_DASHBOARD = " UNION ALL ".join(f"""
    SELECT '{name}' AS category, coalesce(own::VARCHAR, '<NA>') AS code, category_label, count(own) AS code_count,
           100 * count(own) / nullif(sum(count(own)) OVER (), 0) AS share_pct, count(outcome) AS cases,
           100 * avg(outcome) AS disease_rate
    FROM (SELECT {_parse_code_sql(name)} AS own, {_label(name)} AS category_label, {_parse_code_sql("target")} AS outcome
          FROM patient_records)
    GROUP BY own, category_label""" for name in CODE_LABELS)

PATIENT_GROUP_MEANS = f"""
SELECT {_label("cp")} AS cp_label, avg({number("chol")}) AS avg_chol, avg({number("trestbps")}) AS avg_trestbps,
       avg({number("thalach")}) AS avg_thalach, count({_parse_code_sql("cp")}) AS code_count
FROM patient_records WHERE {_parse_code_sql("sex")} IN (0, 1) GROUP BY 1
"""
