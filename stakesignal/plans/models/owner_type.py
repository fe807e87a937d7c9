"""Classification of owner names as entities or individuals, covering cases the keyword rule gets wrong.

The rule misclassifies ``Banks Jo`` as a bank and misses ``Smith 2021 GRAT``. The model is trained on
manual labels, with features such as tokens, suffixes and the last token. The rule's prediction is
also a feature, so the model falls back on the rule when labels are scarce.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions import classify
from stakesignal.functions.text import display_name, null_if_missing
from stakesignal.operators.joins import skew_join
from stakesignal.plans.models import classifier
from stakesignal.plans.scoring.cleaning import distinct_owner_names
from stakesignal.rules import ENTITY, INDIVIDUAL
from stakesignal.schemas import OWNER_REVIEWS, OWNERS
from stakesignal.sources.store import Store, publish
from stakesignal.sources.tables import read_table, read_tables

NUM_HASHED_FEATURES = 2**15
IS_HELD_OUT = "rptownercik % 5 = 0"

_NAME_TERMS_SQL = """concat(
    words,
    transform(words, word -> 'ending ' || right(word, 3)),
    transform(words, word -> 'ending ' || right(word, 4)),
    transform(slice(words, 2, size(words)), word -> 'beginning ' || left(word, 4)),
    array('last ' || coalesce(try_element_at(words, -1), ''), 'words ' || least(size(words), 5), 'rule ' || rule)
)"""


def build_name_labels(reviews: DataFrame) -> DataFrame:
    """Return ``person_name``, ``label`` and ``held_out`` for reviews that have both a name and a label."""
    labeled = reviews.filter(
        F.isnotnull(null_if_missing("rptownername")) & F.isnotnull("is_entity")
    )
    name = display_name("rptownername").alias("person_name")
    return labeled.select(
        name, F.expr("is_entity AS label"), F.expr(f"{IS_HELD_OUT} AS held_out")
    )


def fit_name_model(labels: DataFrame) -> LogisticRegressionModel:
    examples = _with_name_features(labels.filter("NOT held_out"))
    return classifier.fit_classifier(
        examples, NUM_HASHED_FEATURES, regParam=3e-5, standardization=False
    )


def classify_names(owners: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Classify each distinct owner name with both the keyword rule and the model."""
    names = distinct_owner_names(owners).selectExpr(
        "person_name", "owner_type AS rule_type"
    )
    predictions = classifier.with_probability(
        _with_name_features(names), model, "entity_probability"
    )
    return predictions.withColumn(
        "model_type",
        F.expr(f"IF(entity_probability >= 0.5, '{ENTITY}', '{INDIVIDUAL}')"),
    )


def compare_with_rule(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and of the rule on the held-out labels."""
    held_out = skew_join(labels.filter("held_out"), predictions, ["person_name"])
    accuracy_exprs = (
        f"avg(int(label = ({method}_type = '{ENTITY}'))) AS {method}_accuracy"
        for method in ("model", "rule")
    )
    return held_out.selectExpr("count(*) AS outcome_count", *accuracy_exprs)


def _with_name_features(names: DataFrame) -> DataFrame:
    normalized_name = F.translate(F.lower("person_name"), "123456789.", "000000000")
    tokens = F.regexp_extract_all(normalized_name, F.lit(r"[\p{L}\p{M}]+|0+|&"), 0)
    terms = names.withColumns(
        {"words": tokens, "rule": classify.owner_type("person_name")}
    )
    terms = terms.withColumn("terms", F.expr(_NAME_TERMS_SQL))
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(terms).drop("words", "rule", "terms")


def owner_type_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on manually labeled owner types, classify every name, and save the model and its accuracy.

    If ``model_dir`` (the output directory of an earlier run) is given, load that model and skip training.
    """
    if model_dir:
        predictions = classify_names(
            read_table(spark, data_dir, OWNERS), classifier.load_model(spark, model_dir)
        )
        return publish(predictions, classifier.PREDICTIONS, output_dir)
    owners, reviews = read_tables(spark, data_dir, OWNERS, OWNER_REVIEWS)
    store = Store(spark, output_dir)
    labels = build_name_labels(reviews)
    model = fit_name_model(labels)
    predictions = store.replace(classifier.PREDICTIONS, classify_names(owners, model))
    classifier.publish_model(store, model, compare_with_rule(predictions, labels))
    return predictions
