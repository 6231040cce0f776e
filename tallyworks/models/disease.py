"""Disease outcome prediction from clinical features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyworks.explore.patients import CODE_LABELS, MEASURES, OUTCOME_COLUMN
from tallyworks.models.classifier import with_predicted_probability
from tallyworks.operators.cleaning import cast_to_numeric
from tallyworks.sources.scratch import materialize


def held_out_predictions(records: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Score the records whose id is a multiple of ``hold_out_every`` with a model trained on the rest."""
    parsed = cast_to_numeric(records, *MEASURES, *CODE_LABELS)
    parsed = materialize(
        parsed.withColumn(
            OUTCOME_COLUMN,
            expr(f"CASE {OUTCOME_COLUMN} WHEN 0 THEN 0 WHEN 1 THEN 1 END"),
        )
    )
    is_holdout = col("record_id") % hold_out_every == 0
    scored = with_predicted_probability(
        parsed.filter(~is_holdout & col(OUTCOME_COLUMN).isNotNull()),
        parsed.filter(is_holdout),
        col(OUTCOME_COLUMN),
        {name: col(name) + 0.0 for name in CODE_LABELS if name != OUTCOME_COLUMN},
        {name: col(name) for name in MEASURES},
        "probability",
    )
    return scored.select("record_id", OUTCOME_COLUMN, "probability")
