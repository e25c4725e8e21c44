"""Output tables written by the jobs, stored under a single root directory."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from cardsieve.functions.clock import utc_date
from cardsieve.operators.dashboard import DETAILED_PANELS_SCHEMA, PANELS_SCHEMA
from cardsieve.schemas import (
    HISTORY_SCHEMA,
    MESSAGES_SCHEMA,
    POSITION_SCHEMA,
    RAW_SCHEMA,
    SCORED_SCHEMA,
    TIME_COLUMN,
    build_schema,
)
from cardsieve.sources.tables import AppendTable, SnapshotTable

# In addition to the 21 scored columns, a stored row records its lineage (source message and model) where known,
# and the number of duplicate rows it represents after compaction.
STORED_SCORED_SCHEMA = build_schema(
    SCORED_SCHEMA,
    POSITION_SCHEMA,
    fraud_probability=DoubleType(),
    model_version=IntegerType(),
    copies=LongType(),
)
ALERTS_SCHEMA = build_schema(
    POSITION_SCHEMA,
    alert_id=StringType(),
    trans_num=StringType(),
    is_fraud=IntegerType(),
    short_id=StringType(),
    message=StringType(),
)
RECEIPTS_SCHEMA = build_schema(ALERTS_SCHEMA, status=StringType())
LOADED_HISTORY_SCHEMA = build_schema(
    build_schema(file_name=StringType()), HISTORY_SCHEMA
)
PROMOTIONS_SCHEMA = build_schema(
    current_version=IntegerType(),
    current_quality=DoubleType(),
    candidate_quality=DoubleType(),
    promoted=BooleanType(),
)

_UNSCORABLE_REASON_SCHEMA = build_schema(reason=StringType(), bad_features=StringType())
_REJECTION_REASON_SCHEMA = build_schema(overlong_columns=StringType())
_MALFORMED_LINES_SCHEMA = build_schema(
    file_name=StringType(),
    reason=StringType(),
    bad_columns=StringType(),
    line=StringType(),
)


@dataclass(frozen=True)
class TableStore:
    """Provides access to a deployment's tables. Append tables are created on access if they do not exist."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def raw(self) -> AppendTable:
        """Submitted transactions, partitioned by date."""
        return self._table("transactions", RAW_SCHEMA, by_date=True)

    @property
    def scored(self) -> AppendTable:
        """All scored transactions, flagged or not, partitioned by date."""
        return self._table("processed_transactions", STORED_SCORED_SCHEMA, by_date=True)

    @property
    def archive(self) -> AppendTable:
        """Old unflagged rows archived from the scored table, partitioned by date."""
        return self._table("archive", STORED_SCORED_SCHEMA, by_date=True)

    @property
    def outbox(self) -> AppendTable:
        """Chat alerts queued for delivery."""
        return self._table("outbox", ALERTS_SCHEMA)

    @property
    def receipts(self) -> AppendTable:
        """Delivery status of each alert in the outbox."""
        return self._table("receipts", RECEIPTS_SCHEMA)

    @property
    def history(self) -> AppendTable:
        """Labelled transactions loaded from CSV exports."""
        return self._table("history", LOADED_HISTORY_SCHEMA)

    @property
    def panels(self) -> SnapshotTable:
        """Latest snapshot of the dashboard panels."""
        return SnapshotTable(self.spark, self.path("dashboard"), PANELS_SCHEMA)

    @property
    def database_panels(self) -> SnapshotTable:
        """Latest snapshot of the dashboard panels computed from the database."""
        return SnapshotTable(
            self.spark, self.path("database_dashboard"), DETAILED_PANELS_SCHEMA
        )

    @property
    def promotions(self) -> AppendTable:
        """Deployed and candidate model metrics, and the promotion decision, for each retraining run."""
        return self._table("promotions", PROMOTIONS_SCHEMA)

    @property
    def rejected_messages(self) -> AppendTable:
        """CDC messages that could not be scored, with their raw payloads."""
        return self._table(
            "quarantine/messages",
            build_schema(MESSAGES_SCHEMA, _UNSCORABLE_REASON_SCHEMA),
        )

    @property
    def resolved_messages(self) -> AppendTable:
        """Partitions and offsets of quarantined messages that were successfully scored on replay."""
        return self._table("quarantine/resolved", POSITION_SCHEMA)

    @property
    def unscorable(self) -> SnapshotTable:
        """Source rows that could not be scored in the latest batch scoring or backfill run."""
        return SnapshotTable(
            self.spark,
            self.path("quarantine/unscorable"),
            build_schema(RAW_SCHEMA, _UNSCORABLE_REASON_SCHEMA),
        )

    @property
    def refused_raw(self) -> AppendTable:
        """Submitted transactions rejected for exceeding a column length limit in the source table."""
        return self._table(
            "quarantine/overlong_raw",
            build_schema(RAW_SCHEMA, _REJECTION_REASON_SCHEMA),
        )

    @property
    def refused_scored(self) -> AppendTable:
        """Scored rows rejected for exceeding a column length limit in the database."""
        return self._table(
            "quarantine/overlong_scored",
            build_schema(SCORED_SCHEMA, _REJECTION_REASON_SCHEMA),
        )

    @property
    def unaddressed(self) -> AppendTable:
        """Scored rows that produced no alert because the transaction ID is missing."""
        return self._table("quarantine/unaddressed", SCORED_SCHEMA)

    @property
    def malformed_lines(self) -> AppendTable:
        """CSV export lines that could not be loaded or used for training."""
        return self._table("quarantine/csv_lines", _MALFORMED_LINES_SCHEMA)

    @property
    def unusable_history(self) -> AppendTable:
        """Labelled rows with no feature vector because a feature is missing."""
        return self._table(
            "quarantine/unusable_history",
            build_schema(LOADED_HISTORY_SCHEMA, bad_columns=StringType()),
        )

    def _table(
        self, name: str, schema: StructType, *, by_date: bool = False
    ) -> AppendTable:
        partition_columns = {"txn_date": utc_date(TIME_COLUMN)} if by_date else None
        return AppendTable(
            self.spark, self.path(name), schema, partition_columns
        ).create()
