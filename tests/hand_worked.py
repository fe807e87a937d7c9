"""Small synthetic inputs that cover each job's boundary conditions, with hand-calculated expected rows.

When records differ only in the value of one sale, their scores depend on the record count: a single
record scores 100, two score 56.2 and 93.8, and four score 34.4, 53.1, 71.9 and 90.6.
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from hashlib import sha256
from itertools import count
from typing import NamedTuple

from stakesignal.rules import TIERS
from tests.support import START, at, header, line, owner

TIER_1, TIER_2, TIER_3, TIER_4 = (tier.label for tier in TIERS)
JO = (1, "JO")
SAM = (2, "SAM")
KIM = (3, "KIM")
LEE = (4, "LEE")
FUND = (9, "BIG FUND")
SALE = "Open Market Sale"
PURCHASE = "Open Market Purchase"

_line_ids = count(1)


class ExpectedResult(NamedTuple):
    """Input tables and a job's expected rows after filtering by ``where`` and selecting ``columns``."""

    tables: dict[str, list[dict]]
    columns: str
    rows: Iterable[Sequence]
    where: str = "true"


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 6 January 2025."""
    return START.date() + timedelta(offset)


def format_day(offset: int) -> str:
    return day(offset).strftime("%d-%b-%Y")


def trade(
    price: float | None, on: int = 0, code: str = "S", shares: float = 1, **fields
) -> dict:
    price_text = None if price is None else str(price)
    return line(
        None,
        next(_line_ids),
        code,
        str(shares),
        price_text,
        trans_date=format_day(on),
        **fields,
    )


def filing(
    accession: str,
    owners: list[tuple],
    *trades: dict,
    issuer: int | None = 1,
    on: int = 0,
    **fields,
) -> dict:
    """Build a filing's rows for the three tables, filed and received the same day. Owners are (id, name[, role])."""
    header_fields = {
        "issuercik": issuer,
        "filing_date": format_day(on),
        "document_type": "4",
        **fields,
    }
    submission = header(accession, received_at=at(days=on), **header_fields)
    metadata = {
        name: submission[name]
        for name in ("accession_number", "archive_quarter", "received_at")
    }
    return {
        "submissions": [submission],
        "reporting_owners": [
            owner(accession, *details, rptownercik=cik) | metadata
            for cik, *details in owners
        ],
        "nonderiv_trans": [row | metadata for row in trades],
    }


def make_amendment(
    accession: str, owners: list[tuple], *trades: dict, of: int, **fields
) -> dict:
    return filing(
        accession,
        owners,
        *trades,
        **{"document_type": "4/A", "date_of_orig_sub": format_day(of), **fields},
    )


def tables(*filings: dict, **extra_tables: list[dict]) -> dict[str, list[dict]]:
    table_names = {name for source in (*filings, extra_tables) for name in source}
    return {
        name: [
            row for source in (*filings, extra_tables) for row in source.get(name, [])
        ]
        for name in table_names
    }


AMENDED_FILINGS = tables(
    filing("A1", [JO]),
    filing("A2", [JO, SAM]),
    filing("A3 OTHER OWNER", [KIM]),
    filing("A4 OTHER FORM", [JO], document_type="5"),
    filing("A5 OTHER ISSUER", [JO], issuer=2),
    make_amendment("A0 SORTS FIRST", [KIM], of=0),
    make_amendment("B", [JO], of=0, on=5),
    make_amendment("C", [JO], of=5, on=9),
    make_amendment("D A DAY OFF", [JO], of=1, on=9),
)

# Jo files in the first, second and fourth quarters, and Sam outranks Jo in the second.
MULTI_QUARTER_FILINGS = tables(
    filing("A", [JO], trade(10)),
    filing("B", [JO], trade(20), on=100),
    filing("C", [SAM], trade(30), on=100),
    filing("D", [JO], trade(40), on=300),
)

FOUR_OWNER_FILINGS = tables(
    *(filing(filer[1], [filer], trade(10 * filer[0])) for filer in (JO, SAM, KIM, LEE))
)

# Two owners of one issuer. The issuer's PageRank c starts at 1/3 and becomes 0.9 - 0.85 * c on each iteration.
EXPECTED_HUB_PAGERANK = 0.9 / 1.85 + (1 / 3 - 0.9 / 1.85) * 0.85**20

OWNER_NAMES = [f"Owner {i}" for i in range(30)]
OWNERS_IN_HASH_ORDER = sorted(
    OWNER_NAMES, key=lambda name: sha256(f"{name}|Acme Corp|ACME".encode()).digest()
)
