"""Prediction of which owners will sell shares of which company in the next quarter.

Each example covers an owner, an issuer and a prediction quarter (``outlook``). Its features use only
data available before that quarter, and its label is whether that quarter's own rows show a sale. The
model is tested on the target quarter and trained on those just before it, which prevents data leakage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions.dates import quarter_of_label
from stakesignal.operators.joins import skew_join
from stakesignal.operators.lineage import materialize
from stakesignal.plans.models import classifier
from stakesignal.plans.scoring.cleaning import classify_owners, with_transaction_values
from stakesignal.plans.scoring.facts import filing_key
from stakesignal.rules import ENTITY, PURCHASE, SALE
from stakesignal.schemas import ID_PAIR
from stakesignal.sources.store import Store
from stakesignal.sources.tables import Filings, read_filings

TRAINING_QUARTERS = 3

# Aggregates over an owner-issuer pair's history. ``age`` is 1 for the previous quarter, and ``weight`` decays with it.
_HISTORY_AGGREGATES = {
    "filings": "sum(filings * weight)",
    "selling_filings": "sum(selling_filings * weight)",
    "buying_filings": "sum(buying_filings * weight)",
    "all_filings": "sum(filings)",
    "all_selling_filings": "sum(selling_filings)",
    "selling_quarters": "count_if(selling_filings > 0)",
    "active_quarters": "count(*)",
    "first_age": "max(age)",
    "last_age": "min(age)",
    "last_sale_age": "min(IF(selling_filings > 0, age, NULL))",
    "role_score": "max(role_score)",
    "is_entity": "bool_or(is_entity)",
}

FEATURES = (
    "log1p(filings)",
    "log1p(selling_filings)",
    "log1p(buying_filings)",
    "log1p(all_filings / first_age)",
    "log1p(all_selling_filings / first_age)",
    "log((all_selling_filings + 0.5) / (all_filings + 2))",
    "selling_quarters / (first_age + 1)",
    "active_quarters / (first_age + 1)",
    "1 / first_age",
    "1 / last_age",
    "1 / last_sale_age",
    "role_score / 40",
    "is_entity",
)


def aggregate_quarterly_activity(filings: Filings) -> DataFrame:
    """Aggregate filings by owner-issuer pair and the first quarter in which all their rows were available.

    ``sold`` is true if a sale, its owner and its header all landed in that same quarter.
    """
    landing_quarter = quarter_of_label("archive_quarter")
    owners = (
        classify_owners(filings.owners)
        .groupBy(filing_key(), "rptownercik", landing_quarter.alias("owner_in"))
        .agg(
            F.expr("max(role_score) AS role_score"),
            F.expr(f"bool_or(owner_type = '{ENTITY}') AS is_entity"),
        )
    )
    headers = filings.submissions.select(
        filing_key(), "issuercik", landing_quarter.alias("header_in")
    ).distinct()
    lines = (
        with_transaction_values(filings.transactions)
        .groupBy(filing_key(), landing_quarter.alias("line_in"))
        .agg(
            F.expr(f"bool_or(transaction_type = '{SALE}') AS sells"),
            F.expr(f"bool_or(transaction_type = '{PURCHASE}') AS buys"),
        )
    )
    owner_filings = materialize(
        skew_join(owners.dropna(), headers.dropna(), ["filing"])
    )
    # Count a filing once its owner and header have landed, whether or not transaction lines arrive later.
    events = owner_filings.unionByName(
        skew_join(owner_filings, lines.filter("sells OR buys"), ["filing"]),
        allowMissingColumns=True,
    )
    return events.groupBy(
        *ID_PAIR, F.expr("greatest(owner_in, header_in, line_in) AS quarter")
    ).agg(
        F.expr("count_if(line_in IS NULL) AS filings"),
        F.expr("count_if(sells) AS selling_filings"),
        F.expr("count_if(buys) AS buying_filings"),
        F.expr(
            "count_if(sells AND owner_in = line_in AND header_in = line_in) > 0 AS sold"
        ),
        F.expr("max(role_score) AS role_score"),
        F.expr("bool_or(is_entity) AS is_entity"),
    )


def build_quarterly_features(
    activity: DataFrame, first_quarter: int, last_quarter: int
) -> DataFrame:
    """Build ``features`` and ``label`` for each quarter number in the inclusive range, for pairs seen before it."""
    weighted_activity = (
        activity.selectExpr(
            "*", f"explode(sequence({first_quarter}, {last_quarter})) AS outlook"
        )
        .selectExpr(
            "*",
            "outlook - quarter AS age",
            "decimal(power(0.8, outlook - quarter) * 1000) / 1000 AS weight",
        )
        .filter("age >= 0")
    )
    aggregated = weighted_activity.groupBy(*ID_PAIR, "outlook").agg(
        F.expr("bool_or(age = 0 AND sold) AS label"),
        *(
            F.expr(f"{aggregate} FILTER (WHERE age > 0) AS {name}")
            for name, aggregate in _HISTORY_AGGREGATES.items()
        ),
    )
    examples = classifier.with_features(
        aggregated.filter("active_quarters > 0"), FEATURES
    )
    return examples.select(*ID_PAIR, "outlook", "label", "features")


def predict_sales(
    filings: Filings, store: Store, training_quarters: int = TRAINING_QUARTERS
) -> DataFrame:
    """Predict sales in the latest quarter from earlier ones, and save the predictions, model and metrics.

    Training labels come from the preceding ``training_quarters`` quarters. Features use the full history.
    """
    target_quarter = (
        filings.submissions.agg(F.max(quarter_of_label("archive_quarter"))).first()[0]
        or 0
    )
    examples = materialize(
        build_quarterly_features(
            aggregate_quarterly_activity(filings),
            target_quarter - training_quarters,
            target_quarter,
        )
    )
    is_target = F.col("outlook") == target_quarter
    model = classifier.fit_classifier(
        examples.filter(~is_target), len(FEATURES), regParam=0.005
    )
    predictions = classifier.with_probability(
        examples.filter(is_target), model, "sale_probability"
    )
    predictions = predictions.selectExpr(*ID_PAIR, "label AS sold", "sale_probability")
    predictions = store.replace(classifier.PREDICTIONS, predictions)
    classifier.publish_model(
        store,
        model,
        classifier.evaluate_predictions(predictions, "sold", "sale_probability"),
    )
    return predictions


def next_quarter_sale_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_quarters: int = TRAINING_QUARTERS,
) -> DataFrame:
    """Predict each known owner-issuer pair's next-quarter sale probability, backtested on the latest quarter."""
    return predict_sales(
        read_filings(spark, data_dir), Store(spark, output_dir), training_quarters
    )
