"""The fact table: every owner of a filing, joined to its issuer and each of its transactions.

This is the grain at which the measures are defined. Scoring itself never builds it; see ``rollup``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions.text import null_if_missing
from stakesignal.operators.joins import tiled_left_join
from stakesignal.operators.lineage import materialize
from stakesignal.plans.scoring.cleaning import (
    classify_owners,
    with_issuer_names,
    with_transaction_values,
    with_value_buckets,
)
from stakesignal.rules import DEFAULT_RULES, OTHER_TYPE, VALUE_BUCKETS, ScoringRules
from stakesignal.schemas import ID_PAIR, RECORD_KEY
from stakesignal.sources.tables import Filings, read_filings


def filing_key() -> Column:
    """Return the ``filing`` join key shared by the three tables.

    Rows without an accession number must match each other, so their key is the empty string, which
    cannot collide with a real accession number.
    """
    return F.coalesce(null_if_missing("accession_number"), F.lit("")).alias("filing")


def join_owners_to_issuers(
    submissions: DataFrame, owners: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Left join owner rows to their filing's header rows. Unmatched owners get an unknown issuer."""
    headers = submissions.select(
        filing_key(), "issuercik", "issuername", "issuertradingsymbol"
    )
    joined = tiled_left_join(owners.select(filing_key(), "*"), headers, ["filing"])
    owner_issuers = with_issuer_names(classify_owners(joined, rules))
    return owner_issuers.select(
        "filing", "accession_number", *ID_PAIR, *RECORD_KEY, "role_score"
    )


def build_facts(filings: Filings, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Build one row per combination of owner, header and transaction rows within a filing."""
    owner_issuers = materialize(
        join_owners_to_issuers(filings.submissions, filings.owners, rules)
    )
    line_columns = ["trans_code", "transaction_type", "transaction_value"]
    lines = with_transaction_values(filings.transactions).select(
        filing_key(), "nonderiv_trans_sk", *line_columns
    )
    line_defaults = {"transaction_type": OTHER_TYPE, "transaction_value": 0.0}
    facts = tiled_left_join(owner_issuers, lines, ["filing"]).fillna(line_defaults)
    return with_value_buckets(facts).select(
        "accession_number",
        "rptownercik",
        "issuercik",
        "nonderiv_trans_sk",
        *RECORD_KEY,
        "role_score",
        *line_columns,
        *VALUE_BUCKETS,
    )


def filing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the landed filings, without deduplicating or splitting values among joint filers."""
    return build_facts(read_filings(spark, data_dir))
