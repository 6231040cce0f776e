"""Logistic regression on raw features with missing values."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, count, lit, zeroifnull

from tallyworks.functions.text import label as category_label

# Feature hashing fixes the model size regardless of cardinality and handles unseen categories.
HASHED_FEATURES = 2**12
REG_PARAM = 0.002
MAX_ITERATIONS = 50
TOLERANCE = 1e-4


def with_predicted_probability(
    train_df: DataFrame,
    test_df: DataFrame,
    outcome: Column,
    categorical_features: Mapping[str, Column],
    numeric_features: Mapping[str, Column],
    output_col: str,
) -> DataFrame:
    """Fit a binary classifier on ``train_df`` and add the predicted probability to every row of ``test_df``.

    Numeric features are log-scaled (asinh) to dampen outliers, and nulls are imputed with the training mean. If the
    training data lacks either class, no model is fitted and every row gets the smoothed positive rate.
    """
    scaled = {key: asinh(value) for key, value in numeric_features.items()}
    num_rows, num_positives, *means = train_df.agg(
        count("*"), F.sum(outcome.cast("int")), *map(avg, scaled.values())
    ).first()
    if not num_positives or num_positives == num_rows:
        return test_df.withColumn(
            output_col, lit(((num_positives or 0) + 1) / (num_rows + 2))
        )

    features = {
        f"_{key}": category_label(value) for key, value in categorical_features.items()
    } | {
        f"_{key}": zeroifnull(value - (mean or 0.0))
        for (key, value), mean in zip(scaled.items(), means)
    }
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="_features", numFeatures=HASHED_FEATURES
    )
    estimator = LogisticRegression(
        featuresCol="_features",
        labelCol="_outcome",
        probabilityCol="_chances",
        predictionCol="",
        rawPredictionCol="",
        regParam=REG_PARAM,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = estimator.fit(
        hasher.transform(
            train_df.withColumns(features | {"_outcome": outcome.cast("double")})
        )
    )
    # Drop the training summary: it references the session, which Spark 4.1 can't serialize after an observed write.
    model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    scored = model.transform(hasher.transform(test_df.withColumns(features)))
    return scored.select(
        *test_df.columns, vector_to_array(col("_chances"))[1].alias(output_col)
    )
