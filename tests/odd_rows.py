"""The small sample tables extended with edge-case rows. All names and data quality issues are synthetic."""

import random
from datetime import datetime, timezone
from pathlib import Path

from tests.support import TABLES, at, header, line, owner, read_rows, write_tables

NON_NULLABLE_COLUMNS = {
    "archive_quarter",
    "received_at",
    "nonderiv_trans_sk",
    "prospect_id",
}


def _make_filing(
    accession: str,
    filing_date: str,
    form_type: str = "4",
    original_date: str | None = None,
    **fields
) -> dict:
    defaults = {
        "issuercik": 7,
        "document_type": form_type,
        "filing_date": filing_date,
        "date_of_orig_sub": original_date,
    }
    return header(accession, 'ODD, "QUOTED"\\ INC.', "odd.b", **(defaults | fields))


def _make_sale(
    accession: str,
    key: int,
    trade_date: str,
    shares: str,
    price: str,
    code: str = "S",
    **fields
) -> dict:
    return line(
        accession,
        key,
        code,
        shares,
        price,
        trans_date=trade_date,
        shrs_ownd_folwng_trans=str(key),
        **fields
    )


# A branching amendment chain that is five levels deep and includes same-day amendments.
RELATED_FILINGS = [
    _make_filing("F1", "06-JAN-2025"),
    _make_filing("F2", "06-JAN-2025"),
    _make_filing("F3", "06-JAN-2025", "4/A", "06-JAN-2025"),
    _make_filing("F4", "06-JAN-2025", "4/A", "06-jan-2025"),
    _make_filing("F0", "07-JAN-2025", "4/A", "06-JAN-2025"),
    _make_filing("F5", "08-JAN-2025", "4/A", "07-JAN-2025"),
    _make_filing("F6", "09-JAN-2025", "4/A", "07-JAN-2025"),
    _make_filing("F7", "10-JAN-2025", "4/A", "08-JAN-2025"),
    _make_filing("F8", "05-JAN-2025", "4/A", "06-JAN-2025"),
    _make_filing("F9", "31-FEB-2025", "4/A", "06-JAN-2025"),
]

QUARTER_END = datetime(2025, 3, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)

EXTRA_ROWS = {
    "submissions": [
        *RELATED_FILINGS,
        _make_filing("OLD", "01-MAR-2021", received_at=at(hours=24)),
        _make_filing("GAP", "01-APR-2027", received_at=at(days=820)),
        _make_filing(
            "TIE",
            "06-JAN-2025",
            issuercik=None,
            received_at=at(hours=48, microseconds=1),
        ),
        _make_filing("TIE", "06-JAN-2025", received_at=at(hours=48, microseconds=1)),
        header("N/A", None, "NONE"),
    ],
    "reporting_owners": [
        *(
            owner(
                row["accession_number"], "O'ODD ÉLA", rptownercik=7, rptowner_state="ny"
            )
            for row in RELATED_FILINGS
        ),
        *(
            owner(accession, "odd family trust ", "Other", rptownercik=8)
            for accession in ("F2", "F4", "F0")
        ),
        owner(
            "OLD",
            "O'ODD ELA",
            "Officer",
            rptownercik=7,
            rptowner_state="NY",
            rptowner_zipcode="10001-1",
        ),
        owner(
            "TIE",
            "ela  o'odd",
            "ten",
            rptowner_title="percent",
            rptownercik=9,
            rptowner_zipcode="10001",
        ),
        owner("GAP", " two\r\nlines\t", rptownercik=10, received_at=at(days=820)),
        owner("", "NONE", None),
    ],
    "nonderiv_trans": [
        _make_sale("F1", 1, "01-JAN-2025", "50000", "10"),
        _make_sale("F2", 2, "31-JAN-2025", "50000", "10", received_at=at(hours=24)),
        _make_sale(
            "F2",
            3,
            "03-MAR-2025",
            "99999.9999",
            "10",
            received_at=at(hours=24, microseconds=1),
        ),
        _make_sale("F3", 4, "01-JUN-2025", "5", "0", "G", received_at=QUARTER_END),
        _make_sale(
            "F3", 5, "02-JUN-2025", "5", "N/A", "g\u00a0", received_at=at(hours=-24)
        ),
        _make_sale("TIE", 6, "29-FEB-2023", "-2", "1.25"),
        _make_sale("GAP", 7, "01-JAN-1899", "1e308", "10", received_at=at(days=820)),
        _make_sale("F5", 8, "02-JAN-2025", "1", "3"),
        _make_sale("F6", 8, "03-JAN-2025", "2", "3"),
        _make_sale("null", 8, "04-JAN-2025", "4", "3", received_at=at(days=3)),
    ],
    "prospects": [
        {
            "prospect_id": 1,
            "full_name": "Éla O'Odd",
            "home_state": "Ny",
            "is_contact": True,
        },
        {"prospect_id": 2, "full_name": "O. Odd, Elaa", "home_state": "NY"},
        {"prospect_id": 3, "full_name": "none", "home_state": "N/A"},
    ],
}


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> str:
    """Copy the sample tables, injecting nulls, duplicate rows and keys, and ``EXTRA_ROWS``."""
    rng = random.Random(1)
    tables = {name: read_rows(sample_dir, name) for name in TABLES}
    for name, extra_rows in EXTRA_ROWS.items():
        rows = tables[name]
        if name != "prospects":
            rows += [dict(row) for row in rng.sample(rows, len(rows) // 15)]
        for row in rows:
            row.update(
                {
                    column: None
                    for column in row
                    if column not in NON_NULLABLE_COLUMNS and rng.random() < 0.01
                }
            )
        rows += extra_rows
        rng.shuffle(rows)
    return write_tables(output_dir, **tables)
