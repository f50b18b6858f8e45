"""Schemas for each stage of the pipeline."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return an all-nullable copy of `schema` with the given columns added or retyped."""
    return columns(
        **{
            **{struct_field.name: struct_field.dataType for struct_field in schema},
            **types,
        }
    )


@dataclass(frozen=True)
class DatasetSpec:
    """Staging configuration for one record type.

    Attributes:
        record: The schema of a single record in a page.
        keys: The fields that uniquely identify a record within a day.
        renames: A mapping from source field name to column name, for renamed fields.
        lowercased: The fields whose values are lowercased.
    """

    record: StructType
    keys: tuple[str, ...]
    renames: Mapping[str, str] = field(default_factory=dict)
    lowercased: tuple[str, ...] = ()

    def column_of(self, field_name: str) -> str:
        """Return the staged column name for a record field."""
        return self.renames.get(field_name, field_name)

    def widened_to(self, table_schema: StructType) -> DatasetSpec:
        """Return a copy of this spec with a record field for each column added to silver."""
        staged_columns = self.staged.names
        added_fields = {
            struct_field.name: struct_field.dataType
            for struct_field in table_schema
            if struct_field.name not in staged_columns
        }
        return replace(self, record=extend_schema(self.record, **added_fields))

    @property
    def record_columns(self) -> list[str]:
        """The staged column names, excluding lineage columns."""
        return [self.column_of(name) for name in self.record.names]

    @property
    def staged(self) -> StructType:
        """The silver table schema: record columns followed by lineage columns."""
        record_types = {
            self.column_of(struct_field.name): struct_field.dataType
            for struct_field in self.record
        }
        return columns(**record_types, run_id=TEXT, ingestion_timestamp=TIME, dt=TEXT)

    @property
    def staged_key(self) -> list[str]:
        """The unique key of a silver row. `dt` comes last because it is a poor sort key."""
        return [*map(self.column_of, self.keys), "dt"]


# A game record from the catalog feed. Prices and owner ranges arrive as strings and are not cast.
GAMES_DATASET = DatasetSpec(
    record=columns(
        appid=LONG,
        name=TEXT,
        developer=TEXT,
        publisher=TEXT,
        score_rank=TEXT,
        positive=INT,
        negative=INT,
        userscore=INT,
        owners=TEXT,
        average_forever=INT,
        average_2weeks=INT,
        median_forever=INT,
        median_2weeks=INT,
        ccu=INT,
        price=TEXT,
        initialprice=TEXT,
        discount=TEXT,
    ),
    keys=("appid",),
    renames={"name": "game_title"},
    lowercased=("name", "developer", "publisher"),
)

RESPONSES_SCHEMA = columns(
    source=TEXT,
    dt=TEXT,
    run_id=TEXT,
    page=INT,
    attempt=INT,
    fetched_at=TIME,
    http_status=INT,
    payload=TEXT,
)

# Poller timing log: request and response timestamps, without payloads.
REQUESTS_SCHEMA = columns(
    source=TEXT,
    dt=TEXT,
    run_id=TEXT,
    page=INT,
    attempt=INT,
    sent_at=TIME,
    fetched_at=TIME,
    http_status=INT,
)

LANDING_FILES_SCHEMA = columns(object_name=TEXT, payload=TEXT, modified_at=TIME)

BRONZE_SCHEMA = columns(
    payload=TEXT,
    ingestion_timestamp=TIME,
    ingestion_date=DATE,
    source=TEXT,
    run_id=TEXT,
    dt=TEXT,
    page=INT,
    source_file=TEXT,
)

SILVER_SCHEMA = GAMES_DATASET.staged

COMMITS_SCHEMA = columns(
    snapshot_id=LONG, table_name=TEXT, committed_at=TIME, parent_id=LONG, operation=TEXT
)

FILE_ENTRIES_SCHEMA = columns(
    status=INT,
    snapshot_id=LONG,
    data_file=columns(
        file_path=TEXT, partition=columns(dt=TEXT), file_size_in_bytes=LONG
    ),
)

# File entry status codes: whether a commit added or deleted the data file.
FILE_ADDED, FILE_DELETED = 1, 2

CHECKPOINTS_SCHEMA = columns(
    table_name=TEXT, last_snapshot_id=LONG, last_replicated_at=TIME
)
