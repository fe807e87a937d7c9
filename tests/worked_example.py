"""Test data: nine synthetic filings and the seven expected score records, calculated by hand."""

from stakesignal.rules import DEFAULT_REASON, REASONS, TIERS
from tests.support import header, line, owner

SUBMISSIONS = [
    header("A1", "ACME CORP", "acme"),
    header("A2", "ACME CORP", "ACME"),
    header("A3", "Acme Corp", "acme"),
    header("A4", "BETA-WORKS INC.", "btw"),
    header("A5", "BETA-WORKS INC.", "btw"),
    header("A6", "GAMMA 3D LTD", "N/A"),
    header("A7", "ACME CORP", "acme"),
    header("A9", "ACME CORP", "acme"),
]
OWNERS = [
    owner("A1", "O'HARA JO", "Director,Officer", rptowner_title="CEO"),
    owner("A2", "o'hara jo", "Director"),
    owner("A3", "O'HARA JO", "Director"),
    owner("A4", "NORTH CAPITAL L.P.", "TenPercentOwner"),
    owner("A4", "LEE SAM", "Director,Other", rptowner_txt="see remarks"),
    owner("A5", "AGNEW KIM", "Officer", rptowner_title="CFO"),
    owner("A6", "DIAZ ALEX", "Director"),
    owner("A8", "PARK RILEY", "Other", rptowner_txt="coordinator"),
    owner("A9", None, None),
]
LINES = [
    line("A1", 1, "S", "10000", "60"),
    line("A1", 2, "M", "10000", "5"),
    line("A2", 3, "P", "8000", "50"),
    line("A3", 4, "G", "100", None),
    line("A4", 5, "P", "20000", "25"),
    line("A5", 6, "s", "1000", "150"),
    line("A5", 7, "A", "500", "10"),
    line("A7", 8, "S", "9", "9"),
    line("A8", 9, "F", "1,000", "10"),
    line("A8", 10, "G", "10", "20"),
    line("A9", 11, None, "10", "10"),
]
TABLES = {
    "submissions": SUBMISSIONS,
    "reporting_owners": OWNERS,
    "nonderiv_trans": LINES,
}


def _make_score_row(record_key, measures, ranks, score, tier_number, reason_numbers):
    percentiles = [rank / 7 * 100 for rank in ranks]
    reason_text = (
        ", ".join(REASONS[number - 1].phrase for number in reason_numbers)
        or DEFAULT_REASON
    )
    adjustment = -5 if record_key[1] == "Entity" else 0
    return (
        *record_key,
        *measures,
        *percentiles,
        adjustment,
        score,
        TIERS[tier_number - 1].label,
        f"Surfaced because of {reason_text}.",
    )


EXPECTED_SCORES = [
    _make_score_row(
        ("O'Hara Jo", "Individual", "Acme Corp", "ACME"),
        (1_050_000, 600_000, 1_000_000, 0, 50_000, 0, 4, 3, 40),
        (7, 7, 7, 7, 6.5),
        98.9,
        1,
        (2, 4, 5, 6, 7),
    ),
    _make_score_row(
        ("Lee Sam", "Individual", "Beta-Works Inc.", "BTW"),
        (500_000, 500_000, 500_000, 0, 0, 0, 1, 1, 35),
        (5.5, 5.5, 5.5, 3.5, 5),
        74.6,
        2,
        (3, 4, 5, 6),
    ),
    _make_score_row(
        ("North Capital L.P.", "Entity", "Beta-Works Inc.", "BTW"),
        (500_000, 500_000, 500_000, 0, 0, 0, 1, 1, 25),
        (5.5, 5.5, 5.5, 3.5, 2.5),
        64.3,
        3,
        (1, 3, 4, 5),
    ),
    _make_score_row(
        ("Park Riley", "Individual", "Nan", "NAN"),
        (200, 200, 0, 0, 0, 200, 2, 1, 40),
        (3, 2.5, 3, 3.5, 6.5),
        49.3,
        4,
        (6,),
    ),
    _make_score_row(
        ("Agnew Kim", "Entity", "Beta-Works Inc.", "BTW"),
        (155_000, 150_000, 0, 5_000, 0, 0, 2, 1, 30),
        (4, 2.5, 4, 3.5, 4),
        46.1,
        4,
        (1, 3, 6),
    ),
    _make_score_row(
        ("Nan", "Individual", "Acme Corp", "ACME"),
        (100, 100, 0, 0, 0, 0, 0, 1, 0),
        (2, 2.5, 2, 3.5, 1),
        30.4,
        4,
        (),
    ),
    _make_score_row(
        ("Diaz Alex", "Individual", "Gamma 3D Ltd", "NAN"),
        (0, 0, 0, 0, 0, 0, 0, 1, 25),
        (1, 2.5, 1, 3.5, 2.5),
        26.4,
        4,
        (),
    ),
]
