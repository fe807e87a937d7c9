"""Schemas for the input tables and the scored table."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
INSTANT = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class InputTable:
    """An input table definition. Missing columns are read as null unless they are ``required``."""

    name: str
    schema: StructType
    required: tuple[str, ...]
    member: str | None = None


# Added to the three filing tables at ingestion; not present in the source archives.
LANDING_COLUMNS = ("archive_quarter", "received_at")

SUBMISSIONS = InputTable(
    "submissions",
    _schema(
        accession_number=TEXT,
        filing_date=TEXT,
        period_of_report=TEXT,
        date_of_orig_sub=TEXT,
        document_type=TEXT,
        issuercik=LONG,
        issuername=TEXT,
        issuertradingsymbol=TEXT,
        remarks=TEXT,
        archive_quarter=TEXT,
        received_at=INSTANT,
    ),
    required=("accession_number", "issuername", "issuertradingsymbol"),
    member="SUBMISSION.tsv",
)

OWNERS = InputTable(
    "reporting_owners",
    _schema(
        accession_number=TEXT,
        rptownercik=LONG,
        rptownername=TEXT,
        rptowner_relationship=TEXT,
        rptowner_title=TEXT,
        rptowner_txt=TEXT,
        rptowner_city=TEXT,
        rptowner_state=TEXT,
        rptowner_zipcode=TEXT,
        archive_quarter=TEXT,
        received_at=INSTANT,
    ),
    required=("accession_number", "rptownername"),
    member="REPORTINGOWNER.tsv",
)

TRANSACTIONS = InputTable(
    "nonderiv_trans",
    _schema(
        accession_number=TEXT,
        nonderiv_trans_sk=LONG,
        security_title=TEXT,
        trans_date=TEXT,
        trans_code=TEXT,
        trans_shares=TEXT,
        trans_pricepershare=TEXT,
        trans_acquired_disp_cd=TEXT,
        shrs_ownd_folwng_trans=TEXT,
        direct_indirect_ownership=TEXT,
        archive_quarter=TEXT,
        received_at=INSTANT,
    ),
    required=("accession_number", "trans_code", "trans_shares", "trans_pricepershare"),
    member="NONDERIV_TRANS.tsv",
)

FILING_TABLES = (SUBMISSIONS, OWNERS, TRANSACTIONS)

ARCHIVES = InputTable(
    "quarter_archives",
    _schema(
        archive_id=LONG, archive_path=TEXT, fetched_at=INSTANT, zip_bytes=BinaryType()
    ),
    required=("archive_id", "archive_path", "fetched_at", "zip_bytes"),
)

SAVED_SCREENS = InputTable(
    "saved_screens",
    _schema(
        screen_id=LONG,
        owner_types=ArrayType(TEXT),
        tiers=ArrayType(TEXT),
        min_score=IntegerType(),
        search_name=TEXT,
        search_company=TEXT,
        search_ticker=TEXT,
    ),
    required=("screen_id",),
)

PROSPECTS = InputTable(
    "prospects",
    _schema(
        prospect_id=LONG,
        list_name=TEXT,
        full_name=TEXT,
        home_city=TEXT,
        home_state=TEXT,
        home_zipcode=TEXT,
        is_contact=BooleanType(),
    ),
    required=("prospect_id", "full_name"),
)

OWNER_REVIEWS = InputTable(
    "owner_reviews",
    _schema(
        review_id=LONG, rptownercik=LONG, rptownername=TEXT, is_entity=BooleanType()
    ),
    required=("rptownercik", "rptownername", "is_entity"),
)

LINK_REVIEWS = InputTable(
    "link_reviews",
    _schema(
        review_id=LONG, prospect_id=LONG, rptownercik=LONG, same_person=BooleanType()
    ),
    required=("prospect_id", "rptownercik", "same_person"),
)

# A record is one owner at one company, identified by three name columns. The type is derived from the owner's name.
RECORD_NAMES = ("person_name", "company_name", "ticker")
RECORD_KEY = ("person_name", "owner_type", "company_name", "ticker")

# The same owner-company pair, keyed by the CIKs in the filings.
ID_PAIR = ("rptownercik", "issuercik")

MEASURES = {
    "total_reported_transaction_value": DOUBLE,
    "max_transaction_value": DOUBLE,
    "open_market_transaction_value": DOUBLE,
    "grant_award_value": DOUBLE,
    "option_exercise_value": DOUBLE,
    "gift_value": DOUBLE,
    "transaction_count": LONG,
    "filing_count": LONG,
    "role_score": LONG,
}

# Maps each percentile column to the measure it ranks.
PERCENTILES = {
    "reported_value_pct": "total_reported_transaction_value",
    "open_market_value_pct": "open_market_transaction_value",
    "max_transaction_pct": "max_transaction_value",
    "activity_pct": "filing_count",
    "role_pct": "role_score",
}

TOTAL = "total_reported_transaction_value"
SCORE = "capacity_signal_score"
TIER = "capacity_tier"

SCORES_SCHEMA = _schema(
    **dict.fromkeys(RECORD_KEY, TEXT),
    **MEASURES,
    **dict.fromkeys(PERCENTILES, DOUBLE),
    owner_type_adjustment=LONG,
    capacity_signal_score=DOUBLE,
    capacity_tier=TEXT,
    why_surfaced=TEXT,
)
SCORED_COLUMNS = tuple(SCORES_SCHEMA.names)
