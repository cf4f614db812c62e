"""Row count metrics for a run. They are observed during writes, so the report needs no extra Spark job."""

import json

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from argumark.sources.outputs import Output
from argumark.sources.storage import Storage

REPORT_FILE = "counts.json"


class RunMetrics:
    def __init__(self):
        self._observations = []

    def count(self, rows: DataFrame, **metrics: Column | bool) -> DataFrame:
        """Return ``rows`` with an observation that sums each metric on write. Boolean metrics count matching rows.

        Write the result without further transformations: Spark counts final-stage tasks once, even if retried.
        """
        self._observations.append(observation := Observation())
        return rows.observe(observation, *sum_aggregates(**metrics))

    def totals(self) -> dict[str, int]:
        """Return all metric totals. Blocks until every observed DataFrame has been written."""
        return {
            name: total
            for observation in self._observations
            for name, total in observation.get.items()
        }


def sum_aggregates(**metrics: Column | bool) -> list[Column]:
    """Build a sum aggregate for each numeric or boolean metric. Nulls are ignored, and empty input yields 0."""
    return [
        coalesce(F.sum(lit(metric).cast("long")), lit(0)).alias(name)
        for name, metric in metrics.items()
    ]


def conditions_by_value(column: str, *values: str) -> dict[str, Column]:
    """Map each of ``values`` to an equality condition on ``column``, for counting rows per value."""
    return {value: col(column) == value for value in values}


def write_report(counts: dict[str, int], output: Output) -> None:
    """Commit ``counts`` as the run's ``report``. This is the final write of a run."""
    content = json.dumps(counts, indent=2).encode()
    storage = Storage(output.spark, output.path)
    (output / "report").commit(
        lambda directory: storage.write_bytes(f"{directory}/{REPORT_FILE}", content)
    )


def read_report(output: Output) -> dict[str, int]:
    """Read the counts from the latest completed run."""
    return json.loads(
        Storage(output.spark, output.path).read_bytes(
            (output / "report").latest(REPORT_FILE)
        )
    )
