from pathlib import Path

import pytest

from argumark.models.model import Model
from argumark.queries.data import DataFolder
from argumark.session import build_session
from argumark.sources.outputs import Output
from tests.plain import ReferenceModel
from tests.samples import folder_from_environment, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Tests run many small plans once each, which is fastest with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        # Python workers must be able to import the classes that some tests define.
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    return folder_from_environment(
        "TEST_DATA_DIR", "the sample tables sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def awkward(spark, data_root, tmp_path_factory) -> DataFolder:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", data_dir)
    return DataFolder(spark, str(data_dir))


@pytest.fixture(scope="session")
def medium(spark, data_root) -> DataFolder:
    """Return the sf0.01 dataset, which is large enough for training."""
    return DataFolder(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def ensemble(awkward) -> Model:
    return awkward.ensemble()


@pytest.fixture(scope="session")
def model(ensemble) -> Model:
    return ensemble.folds(0)


@pytest.fixture(scope="session")
def plain(awkward) -> ReferenceModel:
    return ReferenceModel(awkward.path)


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "job output"))


@pytest.fixture
def fail_commit(monkeypatch):
    """``fail_commit(name, n)`` fails the n-th upcoming commit to that output, after writing but before committing."""
    original_commit = Output.commit

    def inject_failure(name: str, attempt: int = 1) -> None:
        countdown = iter(range(attempt - 1, -1, -1))

        def failing_commit(self, write, **options):
            def write_then_fail(path: str) -> None:
                write(path)
                raise OSError("stopped for the test")

            should_fail = self.path.endswith(f"/{name}") and next(countdown, None) == 0
            return original_commit(
                self, write_then_fail if should_fail else write, **options
            )

        monkeypatch.setattr(Output, "commit", failing_commit)

    return inject_failure
