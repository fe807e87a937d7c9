"""Build every dashboard panel from a published scores CSV, without recomputing the scores."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions.display import record_label
from stakesignal.functions.score import score_order
from stakesignal.operators.lineage import scratch_path, scratch_scope
from stakesignal.operators.ordering import with_global_row_number
from stakesignal.plans.screening import dashboard
from stakesignal.plans.screening.screen import Screen, default_owner_types
from stakesignal.schemas import SCORE
from stakesignal.session import run_concurrently
from stakesignal.sources.scores_csv import load_scores_csv
from stakesignal.sources.store import Store, Table

# Maps each headline metric's display label to its formatted text column.
HEADLINE_METRICS = {
    "Records": "records_text",
    "Unique Owners": "owners_text",
    "Companies": "companies_text",
    "Top Score": "top_score_text",
}


class Panels(NamedTuple):
    """The dashboard panels for one screen and one search, each with its full set of columns."""

    facets: DataFrame
    summary: DataFrame
    ranked: DataFrame
    search: DataFrame
    profiles: DataFrame


PANEL_TABLES = tuple(Table(f"dashboard_{name}") for name in Panels._fields)


class PublishedScores:
    """A scores CSV that is loaded and validated once, then queried with any number of screens.

    Filing tables are not read and scores are not recomputed. See ``load_scores_csv`` for the
    supported paths and validation errors.
    """

    def __init__(self, spark: SparkSession, scores_csv: str):
        self._scores = load_scores_csv(spark, scores_csv)
        self._default_types = default_owner_types(self._scores)

    def screened(self, screen: Screen = Screen()) -> DataFrame:
        """Return the records that match ``screen``, with all 22 columns."""
        return self._scores.filter(
            screen.with_default_types(self._default_types).condition(
                self._scores.sparkSession
            )
        )

    def facets(self) -> DataFrame:
        return dashboard.list_facets(self._scores)

    def summary(self, screen: Screen = Screen()) -> DataFrame:
        return dashboard.summarize_screen(self.screened(screen))

    def ranked(self, screen: Screen = Screen()) -> DataFrame:
        return dashboard.build_ranked_list(self.screened(screen))

    def search(self, screen: Screen) -> DataFrame:
        return dashboard.build_ranked_list(
            self.screened(screen), dashboard.SEARCH_COLUMNS
        )

    def profiles(self, screen: Screen = Screen()) -> DataFrame:
        """Return one profile per label, with ``list_position`` following the score order of the source records."""
        top_records = with_global_row_number(
            dashboard.get_top_record_per_label(self.screened(screen)), score_order()
        )
        return top_records.select("list_position", *dashboard.profile_fields())

    def panels(self, screen: Screen = Screen(), search: Screen | None = None) -> Panels:
        """Build all five panels. The search panel uses ``screen`` unless ``search`` is provided."""
        tasks = [
            partial(build_panel, screen) for build_panel in (self.summary, self.ranked)
        ]
        tasks += [
            partial(self.search, search or screen),
            partial(self.profiles, screen),
        ]
        return Panels(*run_concurrently(self._scores.sparkSession, self.facets, *tasks))


def serve_dashboard(
    spark: SparkSession,
    scores_csv: str,
    screen: Screen = Screen(),
    search: Screen | None = None,
    output_dir: str | None = None,
) -> Panels:
    """Build the five panels from published scores, write them in a single commit and return the stored panels."""
    store = Store(spark, output_dir)
    with scratch_scope(spark):
        panels = PublishedScores(spark, scores_csv).panels(screen, search)
        stored = run_concurrently(
            spark,
            *(partial(store.replace, *panel) for panel in zip(PANEL_TABLES, panels)),
        )
        store.commit()
    return Panels(*stored)


def flatten_panels(panels: Panels) -> DataFrame:
    """Union the panels into one table, with a row per filter option, headline metric, listed record and profile."""

    def project_panel(
        df: DataFrame, panel: Column, label: Column | str, detail: Column | str
    ) -> DataFrame:
        score = F.col(SCORE) if SCORE in df.columns else F.lit(None).cast("double")
        return df.select(panel, "list_position", label, detail, score)

    stack_args = ", ".join(
        f"{position}L, '{label}', {column}"
        for position, (label, column) in enumerate(HEADLINE_METRICS.items(), 1)
    )
    metrics = panels.summary.selectExpr(
        f"stack({len(HEADLINE_METRICS)}, {stack_args}) AS (list_position, label, text)"
    )
    projected_panels = (
        project_panel(
            panels.facets,
            F.col("facet"),
            "facet_value",
            F.when(F.col("selected_by_default"), "selected"),
        ),
        project_panel(metrics, F.lit("summary"), "label", "text"),
        project_panel(panels.ranked, F.lit("ranked"), record_label(), "ticker"),
        project_panel(panels.search, F.lit("search"), record_label(), "ticker"),
        project_panel(panels.profiles, F.lit("profile"), "record_label", "total_text"),
    )
    return reduce(DataFrame.union, projected_panels).toDF(
        "panel", "list_position", "label", "detail", SCORE
    )


def published_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    screen: Screen = Screen(),
    search: Screen = dashboard.EXAMPLE_SEARCH,
) -> DataFrame:
    """Publish the landed filings' scores as CSV, and serve the whole dashboard from that CSV."""
    output_dir = output_dir or scratch_path(spark)
    dashboard.publish_scores_csv(spark, data_dir, output_dir)
    return flatten_panels(
        serve_dashboard(spark, output_dir, screen, search, output_dir)
    )
