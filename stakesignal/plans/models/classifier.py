"""Logistic regression training, prediction, evaluation and persistence, shared by the three classifiers."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.operators.lineage import materialize
from stakesignal.session import run_concurrently
from stakesignal.sources.store import Store, Table

MODEL = Table("model")
PREDICTIONS = Table("predictions")
QUALITY = Table("quality")


def with_features(df: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector from SQL expressions, filling nulls with zero."""
    values_sql = ", ".join(f"coalesce(double({expr}), 0D)" for expr in feature_exprs)
    return df.withColumn("features", array_to_vector(F.expr(f"array({values_sql})")))


def fit_classifier(
    examples: DataFrame, num_features: int, **params
) -> LogisticRegressionModel:
    """Fit a logistic regression on a boolean ``label`` and a ``features`` vector of size ``num_features``.

    One zero-vector example per class is added, so that empty or single-class training data
    still produces a model.
    """
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), num_features))
    dummy_examples = examples.sparkSession.range(2, numPartitions=1).select(
        F.expr("double(id)"), zero_vector
    )
    training_df = examples.selectExpr("double(label) AS label", "features").union(
        dummy_examples
    )
    return LogisticRegression(family="binomial", maxIter=30, tol=1e-4, **params).fit(
        materialize(training_df)
    )


def with_probability(
    df: DataFrame, model: LogisticRegressionModel, output_column: str
) -> DataFrame:
    """Replace ``features`` with the predicted probability of the positive class."""
    passthrough_columns = [column for column in df.columns if column != "features"]
    return model.transform(df).select(
        *passthrough_columns,
        vector_to_array(F.col("probability"))[1].alias(output_column),
    )


def evaluate_predictions(
    predictions: DataFrame, label_column: str, probability_column: str
) -> DataFrame:
    """Return one row with the number of labeled predictions, accuracy at a 0.5 threshold and ROC AUC.

    The AUC is null unless both classes are present.
    """
    labeled = predictions.selectExpr(
        f"double({label_column}) AS label", f"{probability_column} AS probability"
    ).dropna()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labeled
    )
    return labeled.agg(
        F.expr("count(*) AS outcome_count"),
        F.expr("avg(int(label = double(probability >= 0.5))) AS accuracy"),
        F.when(F.expr("min(label) < max(label)"), auc).alias("area_under_roc"),
    )


def publish_model(
    store: Store, model: LogisticRegressionModel, metrics: DataFrame
) -> None:
    """Commit the model and its evaluation metrics, along with any predictions already written."""
    run_concurrently(
        store.spark,
        partial(store.save, MODEL, model.save),
        partial(store.replace, QUALITY, metrics),
    )
    store.commit()


def load_model(spark: SparkSession, output_dir: str) -> LogisticRegressionModel:
    """Load the most recently saved model from a job's output directory."""
    locations = Store(spark, output_dir).locations(MODEL)
    if not locations:
        raise FileNotFoundError(f"{output_dir} holds no model")
    return LogisticRegressionModel.load(locations[0])
