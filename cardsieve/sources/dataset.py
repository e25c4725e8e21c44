"""Input tables for the named queries, each stored as a ``NAME.parquet`` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.operators.forest import Forest
from cardsieve.sources.feed import read_file_feed, read_parquet_stream
from cardsieve.sources.splits import spread

TABLES = {
    "raw_transactions": schemas.RAW_SCHEMA,
    "processed_transactions": schemas.SCORED_SCHEMA,
    "change_messages": schemas.MESSAGES_SCHEMA,
    "history_train": schemas.HISTORY_SCHEMA,
    "history_test": schemas.HISTORY_SCHEMA,
    "history_csv": schemas.CSV_ARCHIVE_SCHEMA,
    "forest_nodes": schemas.FOREST_NODES_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """A directory of input tables, read with fixed schemas. Timestamps without a time zone are treated as UTC."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLES[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        return read_parquet_stream(self.spark, self.path(table), TABLES[table])

    @property
    def raw(self) -> DataFrame:
        """Raw transactions from the source table."""
        return self.read("raw_transactions")

    @property
    def scored(self) -> DataFrame:
        """Scored transactions from previous runs."""
        return self.read("processed_transactions")

    @property
    def messages(self) -> DataFrame:
        """CDC messages for the source table, repartitioned if needed for parallel decoding."""
        return spread(self.read("change_messages"))

    @property
    def feed(self) -> DataFrame:
        """CDC messages as a streaming DataFrame."""
        return read_file_feed(self.spark, self.path("change_messages"))

    @property
    def train(self) -> DataFrame:
        """Labelled training set."""
        return self.read("history_train")

    @property
    def test(self) -> DataFrame:
        """Labelled test set, from a later period than the training set."""
        return self.read("history_test")

    @property
    def csv_archive(self) -> DataFrame:
        """Labelled CSV exports, stored as one row per line."""
        return self.read("history_csv")

    def load_forest(self) -> Forest:
        """Load the deployed model from its node table."""
        return Forest.from_table(self.read("forest_nodes"))
