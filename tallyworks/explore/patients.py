"""Transformations for the clinical feature dashboard. Input measures and category codes are raw strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, when

from tallyworks.functions.numbers import parse_code, parse_number, percent
from tallyworks.functions.text import code_label
from tallyworks.operators.cleaning import cast_to_numeric
from tallyworks.operators.selection import Choice, matches_choice

MEASURES = ("age", "trestbps", "chol", "thalach", "oldpeak")
OUTCOME_COLUMN = "target"

# Labels for each categorical column, indexed by code from 0. The number of major vessels (ca) needs no labels.
CODE_LABELS = {
    "sex": ("Female", "Male"),
    "cp": ("Typical Angina", "Atypical Angina", "Non-anginal Pain", "Asymptomatic"),
    "fbs": ("Normal", "High (> 120 mg/dl)"),
    "restecg": ("Normal", "ST-T Abnormality", "LV Hypertrophy"),
    "exang": ("No", "Yes"),
    "slope": ("Upsloping", "Flat", "Downsloping"),
    "ca": (),
    "thal": ("Unknown", "Fixed Defect", "Normal", "Reversible Defect"),
    "target": ("No Disease", "Disease"),
}


def filter_records(
    records: DataFrame, sexes: Choice = None, chest_pains: Choice = None
) -> DataFrame:
    """Filter records by the selected sex and chest pain codes."""
    return records.filter(
        matches_choice(parse_code(col("sex")), sexes)
        & matches_choice(parse_code(col("cp")), chest_pains)
    )


def distinct_code_combinations(records: DataFrame, *categories: str) -> DataFrame:
    """Return the distinct raw code combinations, with each code formatted as an integer, or null if invalid."""
    codes = {name: parse_code(col(name)) for name in categories}
    raw_codes = records.select(*categories).distinct()
    return raw_codes.withColumns(
        {name: when(code.isNotNull(), code_label(code)) for name, code in codes.items()}
    )


def decoded(records: DataFrame) -> DataFrame:
    """Cast measures to numeric and replace each coded column with its ``<column>_label``."""
    parsed = cast_to_numeric(records, *MEASURES).withColumns(
        {name: parse_code(col(name)) for name in CODE_LABELS}
    )
    return parsed.select(
        *(
            name
            for name in records.columns
            if name not in MEASURES and name not in CODE_LABELS
        ),
        *MEASURES,
        *(
            code_label(col(name), labels).alias(f"{name}_label")
            for name, labels in CODE_LABELS.items()
        ),
    )


def category_breakdown(
    records: DataFrame, categories: Sequence[str] = tuple(CODE_LABELS)
) -> DataFrame:
    """Compute the record count, share and disease rate for each code in each category."""
    # The raw values have low cardinality, so aggregate before parsing.
    raw_counts = (
        records.select(
            col(OUTCOME_COLUMN).alias("outcome"),
            *(col(name).cast("string") for name in categories),
        )
        .unpivot("outcome", list(categories), "category", "spelling")
        .groupBy("category", "spelling", "outcome")
        .agg(expr("count(*) AS records"))
        .withColumns(
            {
                "number": parse_code(col("spelling")),
                "outcome": parse_code(col("outcome")),
            }
        )
    )
    code_counts = raw_counts.groupBy("category", "number").agg(
        expr("sum(IF(number IS NULL, 0, records)) AS code_count"),
        expr("sum(IF(outcome IS NULL, 0, records)) AS cases"),
        expr("sum(outcome * records) AS outcomes"),
    )
    code = col("number")
    labels = [
        when(col("category") == name, code_label(code, CODE_LABELS[name]))
        for name in categories
    ]
    return code_counts.withColumn(
        "total", F.sum("code_count").over(Window.partitionBy("category"))
    ).select(
        "category",
        code_label(code).alias("code"),
        coalesce(*labels).alias("category_label"),
        "code_count",
        percent("code_count", "total").alias("share_pct"),
        "cases",
        percent("outcomes", "cases").alias("disease_rate"),
    )


def group_means(
    records: DataFrame,
    category: str = "cp",
    measures: Sequence[str] = ("chol", "trestbps", "thalach"),
) -> DataFrame:
    """Compute the mean of each measure and the count of non-null codes for each category label."""
    code = parse_code(col(category))
    means = records.groupBy(code.alias("number")).agg(
        *(avg(parse_number(col(name))).alias(f"avg_{name}") for name in measures),
        expr("count(*) AS records"),
    )
    return means.select(
        code_label(col("number"), CODE_LABELS[category]).alias(f"{category}_label"),
        *(f"avg_{name}" for name in measures),
        expr("IF(number IS NULL, 0, records) AS code_count"),
    )
