"""Shared fixtures for the Spark session and input datasets."""

import json

import pytest
from hypothesis import HealthCheck, settings

from ratingspark.cluster import session_builder
from ratingspark.sources.folders import Location
from tests.support import awkward as awkward_rows
from tests.support.dataset import Dataset, get_sample_folder

settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        metavar="NAME",
        help="only check the jobs, on these tables: awkward, empty, or a folder in TEST_DATA_DIR",
    )


def pytest_collection_modifyitems(config, items):
    if config.getoption("tables"):
        items[:] = [item for item in items if "dataset" in item.fixturenames]


def pytest_generate_tests(metafunc):
    """Parametrize ``dataset`` from ``--tables``, defaulting to the test module's ``TABLES``."""
    if "dataset" in metafunc.fixturenames:
        names = metafunc.config.getoption("tables") or metafunc.module.TABLES
        metafunc.parametrize("dataset", names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("ratingspark tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Dataset:
    return Dataset.write(tmp_path_factory.mktemp("awkward"), awkward_rows.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Dataset:
    """Return a dataset in which every table except ``dense_layers`` is empty."""
    layers = {"dense_layers": awkward_rows.tables()["dense_layers"]}
    return Dataset.write(tmp_path_factory.mktemp("empty"), layers)


@pytest.fixture(scope="module")
def dataset(request) -> Dataset:
    """Return the dataset named by the current test parameter."""
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(request.param)
    return Dataset(get_sample_folder(request.param))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def crash_at_commit(monkeypatch):
    """Inject a failure into the n-th upcoming commit, after its tables have been written.

    By default, the failure occurs before the manifest is published. With ``after``, the manifest
    is published but the job still sees a failure. Returns a list that records the manifest of
    every commit attempt.
    """

    def inject_failure(n: int, after: bool = False) -> list[dict]:
        manifests = []
        original_publish = Location.publish_text

        def publish_or_crash(folder: Location, name: str, text: str) -> None:
            manifests.append(json.loads(text))
            should_crash = len(manifests) == n
            if after or not should_crash:
                original_publish(folder, name, text)
            if should_crash:
                raise InterruptedError("a crash arranged by the test")

        monkeypatch.setattr(Location, "publish_text", publish_or_crash)
        return manifests

    return inject_failure
