"""Load query inputs from a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from argumark.models.model import Model
from argumark.models.pretrained import load_model_folder, unpack_model_files
from argumark.models.store import load_model
from argumark.operators.essays import essays_from_files
from argumark.session import new_scratch_dir
from argumark.sources.outputs import Output
from argumark.sources.tables import read_table, table_source_glob


@dataclass(frozen=True)
class DataFolder:
    """Accessor for the tables and models in a data directory; ``data["uploads"]`` reads the ``uploads`` table."""

    spark: SparkSession
    path: str

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self.spark, self.path, table)

    def source(self, table: str) -> str:
        """Return the path glob for reading the table as a streaming source."""
        return table_source_glob(self.path, table)

    def essays(self) -> DataFrame:
        return essays_from_files(self["essay_files"])

    def corpus(self) -> tuple[DataFrame, DataFrame]:
        """Return the unlabelled discourses and the essays."""
        return self["discourses"], self.essays()

    def rated_corpus(self) -> tuple[DataFrame, DataFrame]:
        """Return the labelled discourses and the essays."""
        return self["rated_discourses"], self.essays()

    def ensemble(self) -> Model:
        """Load the model with all of its checkpoints."""
        return load_model(self.spark, self.path)

    def first_fold(self) -> Model:
        """Return the model with only its first checkpoint, the default for scoring."""
        return self.ensemble().folds(0)

    def pretrained(self) -> Model:
        """Load the transformer checkpoints from the ``pretrained_files`` table."""
        return load_model_folder(
            self.spark, unpack_model_files(self["pretrained_files"], self.output())
        )

    def encoders(self) -> Model:
        """Load the tokenizer and encoders without the classification heads."""
        return load_model(self.spark, self.path, with_heads=False)

    def output(self) -> Output:
        """Return an ``Output`` in a new scratch directory."""
        return Output(self.spark, new_scratch_dir(self.spark, "output"))
