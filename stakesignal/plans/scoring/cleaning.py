"""Row-level cleaning rules for the three filing tables.

The transforms preserve their input columns; Spark prunes any that a job doesn't use.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions import classify
from stakesignal.functions.numbers import finite_or_zero, parse_number
from stakesignal.functions.text import display_name, display_ticker, null_if_missing
from stakesignal.rules import DEFAULT_RULES, VALUE_BUCKETS, ScoringRules
from stakesignal.schemas import OWNERS, TRANSACTIONS
from stakesignal.sources.tables import read_table

ROLE_FIELDS = ("rptowner_relationship", "rptowner_title", "rptowner_txt")


def with_issuer_names(submissions: DataFrame) -> DataFrame:
    """Add ``company_name`` and ``ticker``."""
    return submissions.withColumns(
        {
            "accession_number": null_if_missing("accession_number"),
            "company_name": display_name("issuername"),
            "ticker": display_ticker("issuertradingsymbol"),
        }
    )


def classify_owners(
    owners: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``person_name``, ``owner_type``, a flag per role and ``role_score``."""
    normalized = owners.withColumns(
        {
            "accession_number": null_if_missing("accession_number"),
            "person_name": display_name("rptownername"),
            "role_text": classify.role_text(*ROLE_FIELDS),
        }
    )
    return normalized.withColumns(classify.role_flags("role_text", rules)).withColumns(
        {
            "owner_type": classify.owner_type("person_name", rules),
            "role_score": classify.role_score(rules),
        }
    )


def with_transaction_values(transactions: DataFrame) -> DataFrame:
    """Add ``shares``, ``price``, ``transaction_value`` and ``transaction_type``.

    Sales and purchases both count as positive value; a line that can't be valued counts as zero.
    """
    parsed = transactions.withColumns(
        {
            "accession_number": null_if_missing("accession_number"),
            "trans_code": null_if_missing("trans_code"),
            "shares": parse_number("trans_shares"),
            "price": parse_number("trans_pricepershare"),
        }
    )
    return parsed.withColumns(
        {
            "transaction_value": finite_or_zero(F.expr("shares * price")),
            "transaction_type": classify.transaction_type("trans_code"),
        }
    )


def with_value_buckets(transactions: DataFrame) -> DataFrame:
    """Add a column per value bucket, which holds the line's value or zero."""
    return transactions.withColumns(
        {
            name: F.expr(
                f"IF({classify.bucket_condition_sql(name)}, transaction_value, 0D)"
            )
            for name in VALUE_BUCKETS
        }
    )


def distinct_owner_names(
    owners: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return each distinct ``person_name`` with its ``owner_type`` and ``row_count``."""
    name_counts = owners.groupBy(
        display_name("rptownername").alias("person_name")
    ).count()
    owner_type = classify.owner_type("person_name", rules).alias("owner_type")
    return name_counts.select(
        "person_name", owner_type, F.col("count").alias("row_count")
    )


def transaction_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction line with its value, type and value buckets."""
    lines = with_value_buckets(
        with_transaction_values(read_table(spark, data_dir, TRANSACTIONS))
    )
    return lines.select(
        "accession_number",
        "nonderiv_trans_sk",
        "trans_code",
        "shares",
        "price",
        "transaction_value",
        "transaction_type",
        *VALUE_BUCKETS,
    )


def owner_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every owner name as an individual or an entity by keyword."""
    return distinct_owner_names(read_table(spark, data_dir, OWNERS))


def role_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every owner row with the role flags parsed from its free text and the resulting role score."""
    flags = [role.flag for role in DEFAULT_RULES.roles]
    owners = classify_owners(read_table(spark, data_dir, OWNERS))
    return owners.select("accession_number", "rptownercik", *flags, "role_score")
