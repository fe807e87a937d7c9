"""Record linkage between prospects and reporting owners, using only names and addresses.

Typos hide true matches, while different people can share a name and relatives can share an address.
The features therefore cover name similarity, agreement on initials and address, and their interaction.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions.text import (
    name_key,
    name_words,
    null_if_missing,
    strip,
    upper_code,
    zip5,
)
from stakesignal.operators.joins import skew_join, tiled_left_join
from stakesignal.operators.lineage import materialize
from stakesignal.operators.ordering import top_k_per_group
from stakesignal.operators.similarity import edit_distance_join
from stakesignal.plans.models import classifier
from stakesignal.plans.research.matching import MAX_EDITS
from stakesignal.schemas import LINK_REVIEWS, OWNERS, PROSPECTS
from stakesignal.sources.store import Store
from stakesignal.sources.tables import read_table, read_tables

PAIR_KEY = ["prospect_id", "rptownercik"]
IS_HELD_OUT = "prospect_id % 5 = 0"

# Sum of edit distances from each token of the prospect's name to the closest token of the owner's most frequent name.
_NAME_EDIT_DISTANCE_SQL = """
    IF(size(listed_words) > 0,
       aggregate(listed_words, 0,
                 (edits, word) -> edits + array_min(transform(filed_words, other -> levenshtein(word, other)))),
       NULL)
"""

_MATCH_ATTRIBUTES = ("name", "initial", "city", "state", "zip")
_IS_SAME_LOCATION = "(same_zip OR same_city)"
FEATURES = (
    "name_edits IS NULL",
    *(f"name_edits <= {threshold}" for threshold in (0, 1, 2, 4)),
    *(
        f"{negation} same_{attribute}"
        for attribute in _MATCH_ATTRIBUTES
        for negation in ("", "NOT")
    ),
    f"name_edits <= 2 AND {_IS_SAME_LOCATION}",
    f"name_edits IS NULL AND {_IS_SAME_LOCATION}",
)


def build_pair_features(
    pairs: DataFrame, prospects: DataFrame, owners: DataFrame
) -> DataFrame:
    """Build similarity ``features`` for each distinct prospect-owner pair.

    A prospect's attributes are equi-joined to all values the owner has ever filed, so the cost per pair
    doesn't grow with the number of the owner's names and addresses.
    """
    pairs = pairs.select(PAIR_KEY).distinct()
    prospect_attributes = _unpivot_attributes(
        prospects, "prospect_id", "full_name", "home_city", "home_state", "home_zipcode"
    )
    owner_columns = (
        "rptownercik",
        "rptownername",
        "rptowner_city",
        "rptowner_state",
        "rptowner_zipcode",
    )
    owner_variants = materialize(owners.groupBy(*owner_columns).count())
    owner_attributes = _unpivot_attributes(owner_variants, *owner_columns).distinct()
    comparable_attributes = skew_join(
        skew_join(pairs, prospect_attributes, ["prospect_id"]),
        owner_attributes.drop("value").distinct(),
        ["rptownercik", "detail"],
    )
    match_flags = (
        skew_join(
            comparable_attributes,
            owner_attributes.withColumn("found", F.lit(True)),
            owner_attributes.columns,
            "left",
        )
        .groupBy(PAIR_KEY)
        .agg(
            *(
                F.expr(
                    f"bool_or(found <=> true) FILTER (WHERE detail = '{name}') AS same_{name}"
                )
                for name in _MATCH_ATTRIBUTES
            )
        )
    )
    most_frequent_names = (
        owner_variants.groupBy("rptownercik", name_words("rptownername").alias("words"))
        .agg(F.expr("sum(count) AS uses"))
        .groupBy("rptownercik")
        .agg(
            F.expr(
                "(max(struct(uses, words)) FILTER (WHERE size(words) > 0)).words AS filed_words"
            )
        )
    )
    comparisons = (
        pairs.join(match_flags, PAIR_KEY, "left")
        .transform(
            skew_join,
            prospects.withColumn("listed_words", name_words("full_name")),
            ["prospect_id"],
            "left",
        )
        .transform(skew_join, most_frequent_names, ["rptownercik"], "left")
        .withColumn("name_edits", F.expr(_NAME_EDIT_DISTANCE_SQL))
    )
    return classifier.with_features(comparisons, FEATURES).select(*PAIR_KEY, "features")


def fit_link_model(
    pair_features: DataFrame, reviews: DataFrame
) -> LogisticRegressionModel:
    training_labels = reviews.filter(f"same_person IS NOT NULL AND NOT ({IS_HELD_OUT})")
    examples = skew_join(
        training_labels.withColumnRenamed("same_person", "label"),
        pair_features,
        PAIR_KEY,
    )
    return classifier.fit_classifier(examples, len(FEATURES), regParam=0.005)


def predict_match_probabilities(
    pair_features: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Predict ``match_probability`` for each pair, whether or not it has been manually reviewed."""
    return classifier.with_probability(pair_features, model, "match_probability")


def find_best_matches(
    prospects: DataFrame, owners: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Return each prospect's best match among owners who ever filed under a name within edit distance 2.

    Candidates are scored regardless of address to find people who have moved, and the model distinguishes
    them from others with the same name. Common names produce many pairs, which are distributed across tasks.
    """
    prospect_names = materialize(
        prospects.select("prospect_id", name_key("full_name").alias("key"))
    )
    owner_names = owners.select("rptownercik", "rptownername").dropna().distinct()
    owner_names = materialize(
        owner_names.select("rptownercik", name_key("rptownername").alias("key"))
    )
    similar_names = edit_distance_join(
        prospect_names, owner_names, [], "key", MAX_EDITS
    ).withColumnRenamed("right_text", "key")
    candidate_owners = materialize(
        skew_join(similar_names, owner_names, ["key"])
        .selectExpr("left_text AS key", "rptownercik")
        .distinct()
    )
    candidate_pairs = materialize(
        tiled_left_join(candidate_owners, prospect_names, ["key"]).select(PAIR_KEY)
    )
    scored = predict_match_probabilities(
        build_pair_features(candidate_pairs, prospects, owners), model
    )
    return top_k_per_group(
        scored, ["prospect_id"], [F.desc("match_probability"), "rptownercik"], 1
    ).select(scored.columns)


def _unpivot_attributes(
    df: DataFrame, key: str, name: str, city: str, state: str, zipcode: str
) -> DataFrame:
    """Unpivot to one row per non-null attribute, with its name in ``detail`` and its normalized ``value``."""
    initial = F.regexp_substr(
        F.lower(null_if_missing(name)),
        F.lit(r"(?<![\p{L}\p{M}'])\p{L}(?![\p{L}\p{M}'])"),
    )
    address = strip(upper_code(city)), strip(upper_code(state)), zip5(zipcode)
    normalized = df.select(key, name_key(name), initial, *address).toDF(
        key, *_MATCH_ATTRIBUTES
    )
    return normalized.unpivot(key, _MATCH_ATTRIBUTES, "detail", "value").dropna()


def prospect_link_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the record linkage model on manually labeled pairs, and save it with its held-out metrics."""
    owners, prospects, reviews = read_tables(
        spark, data_dir, OWNERS, PROSPECTS, LINK_REVIEWS
    )
    pair_features = materialize(build_pair_features(reviews, prospects, owners))
    model = fit_link_model(pair_features, reviews)
    store = Store(spark, output_dir)
    predictions = predict_match_probabilities(pair_features, model).selectExpr(
        *PAIR_KEY, f"{IS_HELD_OUT} AS held_out", "match_probability"
    )
    predictions = store.replace(classifier.PREDICTIONS, predictions)
    held_out = skew_join(reviews, predictions.filter("held_out"), PAIR_KEY)
    classifier.publish_model(
        store,
        model,
        classifier.evaluate_predictions(held_out, "same_person", "match_probability"),
    )
    return predictions


def rated_prospect_matches(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each prospect's best-matching owner and the match probability, without blocking on address.

    ``model_dir`` is the output directory of ``prospect_link_model``. If omitted, a model is trained first.
    """
    owners, prospects = read_tables(spark, data_dir, OWNERS, PROSPECTS)
    if model_dir:
        model = classifier.load_model(spark, model_dir)
    else:
        reviews = read_table(spark, data_dir, LINK_REVIEWS)
        model = fit_link_model(build_pair_features(reviews, prospects, owners), reviews)
    return find_best_matches(prospects, owners, model)
