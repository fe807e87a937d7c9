"""End-to-end CLI tests, from a directory of archives to a profile."""

from pathlib import Path

import pytest

from stakesignal.cli import main
from tests import worked_example
from tests.archive_samples import make_archive_members
from tests.support import make_zip


@pytest.fixture
def call(spark, capsys, tmp_path):
    """Return a CLI runner that expands ``{0}`` to a directory with the worked example's archive under ``raw``."""
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "2025q1_form345.zip").write_bytes(
        make_zip(make_archive_members(*worked_example.TABLES.values()))
    )

    def run_cli(command: str, *extra_args: str, status: int = 0) -> str:
        assert (
            main([*(arg.format(tmp_path) for arg in command.split()), *extra_args])
            == status
        )
        return "".join(capsys.readouterr())

    return run_cli


def test_score_then_screen_then_profile(call):
    report = call(
        "score-archives --archives {0}/raw --quarter 2025q1 --output {0}/scores"
    )
    assert "North Capital L.P." in report and "trans_pricepershare" in report
    assert list(Path(call("locate --output {0}/scores").strip()).glob("*.csv"))
    assert "only: input_columns" in call(
        "locate --output {0}/scores --table absent", status=2
    )

    matches = call(
        "screen --scores {0}/scores --output {0}/export --owner-types Entity --min-score 0 --tiers 4"
    )
    assert "Agnew Kim" in matches and "North Capital" not in matches
    assert "$1,050,000" in call(
        "profile --scores {0}/scores --label", "O'Hara Jo — Acme Corp"
    )
    assert "not a valid" in call(
        "screen --scores {0}/scores --output {0}/export --search-name (", status=2
    )


def test_ingested_store_can_be_used_as_data_dir(call):
    assert "ok" in call("ingest --archives {0}/raw --store {0}/store")
    assert "O'Hara Jo" in call(
        "run owner_types --data {0}/store --output {0}/out --format csv"
    )
    assert "takes no screen" in call(
        "run owner_types --data {0}/store --output {0}/out --min-score 1", status=2
    )
    assert call("superseded --output {0}/out") == ""


def test_release_then_build_dashboard_panels(call):
    assert "no scored CSV" in call(
        "panels --scores {0}/out --output {0}/panels", status=2
    )
    assert "added" in call(
        "release --archives {0}/raw --store {0}/store --output {0}/out"
    )
    output = call("panels --scores {0}/out --output {0}/panels --search-name hara")
    assert (
        "$1,050,000" in output
        and "Lee Sam" not in output
        and "dashboard_profiles" in output
    )
