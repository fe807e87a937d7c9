"""Score, screen and research public insider-ownership filings."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stakesignal.catalog import all_jobs, parameters
from stakesignal.plans.archives import scoring
from stakesignal.plans.archives.ingest import load_new_quarters
from stakesignal.plans.archives.inspection import QUARANTINED_ARCHIVES
from stakesignal.plans.archives.release import ARCHIVE_REPORT, release_new_quarters
from stakesignal.plans.screening import dashboard
from stakesignal.plans.screening.published import serve_dashboard
from stakesignal.plans.screening.reports import get_top_records
from stakesignal.plans.screening.screen import BadPatternError, Screen, apply_screen
from stakesignal.rules import ENTITY, INDIVIDUAL, TIERS
from stakesignal.session import build_session
from stakesignal.sources.archives import OK, read_archives
from stakesignal.sources.scores_csv import SCORES_CSV, read_scores_csv
from stakesignal.sources.store import Store, Table, publish
from stakesignal.sources.tables import UnusableInputError
from stakesignal.streaming.runner import Pace

MAX_DISPLAY_ROWS = 50


class UsageError(ValueError):
    """An option doesn't apply to the chosen job."""


def score_archives(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score one quarter's ZIP archives and publish the ranked CSV."""
    scoring.build_scores_from_archives(spark, args.archives, args.output, args.quarter)
    store = Store(spark, args.output)
    _show("archives left out", store.read(QUARANTINED_ARCHIVES).orderBy("archive_path"))
    _show(
        "input columns",
        store.read(scoring.INPUT_COLUMNS).orderBy("member", "column_name"),
    )
    _show(
        "top records",
        store.read(scoring.TOP_RECORDS)
        .orderBy("list_position")
        .select(*dashboard.DISPLAY_COLUMNS),
    )
    _show(
        "distributions",
        store.read(scoring.DISTRIBUTIONS).orderBy("dimension", "list_position"),
    )
    _show_locations(store)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the quarters that a store doesn't hold yet. The store can then be any job's data folder."""
    report = load_new_quarters(
        Store(spark, args.store), read_archives(spark, args.archives)
    )
    _show(
        "archives",
        report.groupBy("archive_quarter", "status")
        .count()
        .orderBy("archive_quarter", "status"),
    )
    _show("not loaded", report.filter(report.status != OK))


def release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the new quarters in a store, publish the scores of its whole history, and list what changed."""
    changes = release_new_quarters(spark, args.archives, args.store, args.output)
    output = Store(spark, args.output)
    _show(
        "not loaded",
        output.read(ARCHIVE_REPORT).filter(f"status <> '{OK}'").orderBy("archive_path"),
    )
    _show("changes", changes.groupBy("change_type").count().orderBy("change_type"))
    _show_locations(output)


def panels(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store and show every panel of the dashboard for one screen of a scored CSV."""
    served = serve_dashboard(
        spark,
        args.scores,
        _settings_from_args(Screen, args) or Screen(),
        output_dir=args.output,
    )
    for name, rows in served._asdict().items():
        order = [
            column for column in ("facet", "list_position") if column in rows.columns
        ]
        _show(name, rows.orderBy(order) if order else rows)
    _show_locations(Store(spark, args.output))


def screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Filter a scored CSV, export the matches and show their headline figures."""
    matches = dashboard.export_screen(
        spark, args.scores, _settings_from_args(Screen, args) or Screen(), args.output
    )
    _show("summary", dashboard.summarize_screen(matches))
    _show("best matches", get_top_records(matches).select(*dashboard.DISPLAY_COLUMNS))
    _show_locations(Store(spark, args.output))


def profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the profile behind one label of a screened list."""
    screened = apply_screen(
        read_scores_csv(spark, args.scores),
        _settings_from_args(Screen, args) or Screen(),
    )
    dashboard.find_profile(screened, args.label).show(truncate=False, vertical=True)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any job on a data folder and store its result."""
    job = all_jobs()[args.job]
    options = {
        "screen": _settings_from_args(Screen, args),
        "pace": _settings_from_args(Pace, args),
        "rerun": args.rerun,
        "model_dir": args.model_dir,
        "prospects_dir": args.prospects_dir,
        "store_dir": args.store_dir,
    }
    options = {name: value for name, value in options.items() if value}
    if unknown := set(options) - set(parameters(job)):
        raise UsageError(f"{args.job} takes no {' or '.join(sorted(unknown))} options")
    stores_its_own_tables = "output_dir" in parameters(job)
    if stores_its_own_tables:
        options["output_dir"] = args.output
    result = job(spark, args.data, **options)
    if args.format or not stores_its_own_tables:
        result = publish(
            result,
            Table(f"{args.job}_result", file_format=args.format or "parquet"),
            args.output,
        )
    _show(args.job, result)
    _show_locations(Store(spark, args.output))


def locate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that hold a table's current files, one per line; by default those of the scored CSV."""
    store = Store(spark, args.output)
    table = Table(args.table)
    if table not in store:
        raise FileNotFoundError(
            f"{args.output} holds no table {table.name}, only: {', '.join(store.table_names())}"
        )
    for path in store.locations(table):
        print(path)


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of an output folder that no table uses any more."""
    for path in Store(spark, args.output).superseded():
        print(path)


def _settings_from_args[Settings](
    settings: type[Settings], args: argparse.Namespace
) -> Settings | None:
    """The dataclass filled from the options named like its fields, or None if none was given."""
    values = {field.name: getattr(args, field.name) for field in fields(settings)}
    values = {name: value for name, value in values.items() if value is not None}
    return settings(**values) if values else None


def _show(title: str, rows: DataFrame) -> None:
    print(title.replace("_", " "))
    rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_locations(store: Store) -> None:
    for name in store.table_names():
        print(f"{name}: {', '.join(store.locations(Table(name)))}")


def _tier(number: str) -> str:
    labels = {str(place): tier.label for place, tier in enumerate(TIERS, 1)}
    if number not in labels:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(labels)}")
    return labels[number]


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    filters = argparse.ArgumentParser(add_help=False)
    group = filters.add_argument_group("screen")
    group.add_argument(
        "--owner-types",
        nargs="*",
        choices=[INDIVIDUAL, ENTITY],
        help=f"default: {INDIVIDUAL}",
    )
    group.add_argument(
        "--tiers", nargs="*", type=_tier, metavar="NUMBER", help="1 to 4; default: all"
    )
    group.add_argument("--min-score", type=float, help="default: 50")
    for subject in ("name", "company", "ticker"):
        group.add_argument(f"--search-{subject}", metavar="PATTERN")
    group.add_argument(
        "--literal",
        action="store_const",
        const=True,
        help="take searches as plain text",
    )

    parser = argparse.ArgumentParser(prog="stakesignal", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *required: str, **settings
    ) -> argparse.ArgumentParser:
        about = _summary(action)
        added = commands.add_parser(
            action.__name__.replace("_", "-"), help=about, description=about, **settings
        )
        for name in required:
            added.add_argument(f"--{name}", required=True)
        added.set_defaults(action=action)
        return added

    command(score_archives, "archives", "quarter", "output")
    command(ingest, "archives", "store")
    command(release, "archives", "store", "output")
    command(panels, "scores", "output", parents=[filters])
    command(screen, "scores", "output", parents=[filters])
    command(profile, "scores", "label", parents=[filters])
    command(locate, "output").add_argument("--table", default=SCORES_CSV.name)
    command(superseded, "output")

    jobs = all_jobs()
    listing = "jobs:\n" + "\n".join(
        f"  {name:28}{_summary(job)}" for name, job in jobs.items()
    )
    layout = argparse.RawDescriptionHelpFormatter
    runner = command(
        run, "data", "output", parents=[filters], epilog=listing, formatter_class=layout
    )
    runner.add_argument("job", choices=jobs, metavar="JOB")
    runner.add_argument(
        "--format",
        choices=["parquet", "csv"],
        help="store the returned rows in this format",
    )
    runner.add_argument(
        "--rerun",
        nargs="+",
        metavar="QUARTER",
        help="quarters of the score history to replace",
    )
    runner.add_argument(
        "--model-dir",
        help="use the model in this earlier output folder instead of learning one",
    )
    runner.add_argument(
        "--prospects-dir",
        help="the folder with the researchers' lists, if not the data folder",
    )
    runner.add_argument(
        "--store-dir",
        help="where a release keeps its filings, if not inside the output folder",
    )
    group = runner.add_argument_group("pace of a stream")
    group.add_argument(
        "--interval",
        help="keep running, looking for files this often, such as '5 minutes'",
    )
    group.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stakesignal").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except (
        AnalysisException,
        BadPatternError,
        FileNotFoundError,
        UnusableInputError,
        UsageError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    return 0
