import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from latelane.session import CHECKPOINT_DIR_KEY, build_session
from latelane.sources.filesystem import FileSystem
from tests import awkward
from tests.support import write_inputs


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="sf0.001,awkward",
        help="Comma-separated inputs for whole-query tests: folders in TEST_DATA_DIR, 'awkward[:SEED]' or 'empty'.",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("--data-sets").split(","),
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use a time zone far from UTC with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("latelane-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def data_dir(request, sample_root, tmp_path_factory):
    dataset, _, seed = request.param.partition(":")
    if dataset == "awkward":
        return write_inputs(
            tmp_path_factory.mktemp(dataset), **awkward.generate_tables(int(seed or 0))
        )
    if dataset == "empty":
        return write_inputs(tmp_path_factory.mktemp(dataset))
    return str(sample_root / dataset)


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that fails a job just before it completes a write to a path containing `fragment`."""
    original_write_text = FileSystem.write_text

    @contextmanager
    def inject_write_failure(fragment):
        def write_or_fail(fs, path, text=""):
            if fragment in path:
                raise InterruptedError("stopped by the test")
            original_write_text(fs, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(FileSystem, "write_text", write_or_fail)
            yield

    return inject_write_failure
