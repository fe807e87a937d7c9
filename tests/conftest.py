import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stakesignal.session import build_session
from stakesignal.sources.store import Store

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so run the tests in one that is far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # The tests run thousands of tiny plans, for which the optimising JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that contains the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(configure: Callable[[dict], None]) -> None:
    """Disable automatic broadcast joins so that Spark plans queries as it would for large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def plans(
    spark: SparkSession,
    configure: Callable[[dict], None],
    monkeypatch: pytest.MonkeyPatch,
) -> list[str]:
    """Capture the physical plans of subsequent DataFrame actions and writes, for testing multi-step jobs."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    dataframe_cls = type(spark.range(0))
    captured_plans = []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df, *args):
            captured_plans.append(
                df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .split("== Initial Plan ==")[0]
            )
            return action(df, *args)

        return wrapper

    for name in ("collect", "count", "isEmpty", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_capture(getattr(dataframe_cls, name))
        )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    return captured_plans


@pytest.fixture
def stop_at_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Inject a failure immediately before or after the job's n-th subsequent commit."""

    def inject_failure(commit_number: int, after: bool = False) -> None:
        original_commit, commit_calls = Store.commit, []

        def failing_commit(store: Store, **progress) -> None:
            commit_calls.append(progress)
            if len(commit_calls) != commit_number or after:
                original_commit(store, **progress)
            if len(commit_calls) == commit_number:
                raise RuntimeError("stopped on purpose")

        monkeypatch.setattr(Store, "commit", failing_commit)

    return inject_failure
