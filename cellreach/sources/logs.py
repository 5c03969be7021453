"""The two append-only coverage logs, stored as time-partitioned tables."""

import secrets
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    lit,
    timestamp_seconds,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cellreach.functions import times
from cellreach.scratch import materialize, generate_unique_name
from cellreach.sources.warehouse import Warehouse


class SchemaMismatch(ValueError):
    """Raised when column names or types do not exactly match the target log's schema."""


@dataclass(frozen=True)
class PartitionGranularity:
    """A time partitioning scheme: the partition column and how it is derived from ``update_time``."""

    column: str
    data_type: DataType
    seconds: int
    derive: Callable[[str], Column]


HOURLY = PartitionGranularity(
    "update_hour", StringType(), times.SECONDS_PER_HOUR, times.hour_label
)
DAILY = PartitionGranularity(
    "update_date", DateType(), times.SECONDS_PER_DAY, times.utc_date
)


@dataclass(frozen=True)
class LogLayout:
    """The name, flag column and partitioning of a coverage log."""

    name: str
    flag: str
    grain: PartitionGranularity
    description: str

    @property
    def schema(self) -> StructType:
        """The observation schema."""
        column_types = {
            "h3_index": StringType(),
            self.flag: BooleanType(),
            "update_time": TimestampType(),
        }
        return StructType(
            [StructField(name, data_type) for name, data_type in column_types.items()]
        )

    @property
    def stored_schema(self) -> StructType:
        """The observation schema plus the partition column."""
        return self.schema.add(self.grain.column, self.grain.data_type)

    def partitioned(self, df: DataFrame) -> DataFrame:
        """Validate the input schema, put the columns in schema order and add the partition column."""
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        if sorted(df.dtypes) != sorted(expected_types.items()):
            raise SchemaMismatch(
                f"{self.name} takes {expected_types}, not {dict(df.dtypes)}"
            )
        return df.select(
            *expected_types, self.grain.derive("update_time").alias(self.grain.column)
        )


EXPLORER = LogLayout(
    "explorer_updates",
    "explorer_coverage",
    HOURLY,
    "Snapshots of the cells that hold a hotspot",
)
MAPPERS = LogLayout(
    "mappers_updates",
    "mappers_coverage",
    DAILY,
    "One row per finished uplink probe of a cell",
)


class Log:
    """A coverage log in a warehouse, created with its declared schema if missing. Supports one writer at a time."""

    def __init__(self, warehouse: Warehouse, layout: LogLayout):
        self.layout = layout
        self._warehouse = warehouse
        self._files = warehouse.files
        self._folder = warehouse.folder(layout.name)
        schema_path = f"{self._folder}/_SCHEMA"
        if not self._files.exists(schema_path):
            self._files.create_text(schema_path, layout.stored_schema.simpleString())
        elif self._files.read_text(schema_path) != layout.stored_schema.simpleString():
            raise SchemaMismatch(
                f"{self._folder} was created as {self._files.read_text(schema_path)}"
            )

    def read(self) -> DataFrame:
        """Read all observations, including the partition column."""
        return self._read(self._folder)

    def attach(self) -> str:
        """Register the log and all its partitions in the catalog, and return its qualified table name."""
        warehouse, layout = self._warehouse, self.layout
        table_name = warehouse.qualified(layout.name)
        if warehouse.spark.catalog.tableExists(table_name):
            warehouse.list_new_partitions(table_name, self._folder)
        else:
            partition_by = [layout.grain.column]
            warehouse.list_in_catalog(
                layout.name,
                layout.stored_schema,
                self._folder,
                layout.description,
                partition_by,
            )
        return table_name

    def append(self, df: DataFrame, cluster: bool = False) -> None:
        """Append each row to its time partition. If ``cluster`` is set, sort each file by cell."""
        # With the default attempt ID, this write would also commit pending output left by a killed job.
        writer = self._writer(df, cluster).option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer.mode("append").parquet(self._folder)
        self._show_new_rows()

    def append_once(self, df: DataFrame, batch_id: str) -> bool:
        """Append all rows, including duplicates, idempotently per ``batch_id``. Return whether the batch was new.

        Rows are written to a staging directory and are committed once a marker file references it. The staged files
        are then moved into the log; if that is interrupted, the next call with the same ID moves the rest without
        reading ``df``.
        """
        marker_path = f"{self._folder}/_batches/{batch_id}"
        if is_new := not self._files.exists(marker_path):
            attempt_id = generate_unique_name(batch_id)
            self._writer(df).parquet(f"{self._folder}/_pending/{attempt_id}")
            self._files.create_text(marker_path, attempt_id)
        staging_dir = f"{self._folder}/_pending/{self._files.read_text(marker_path)}"
        for partition in self._warehouse.partitions(staging_dir):
            for file_name in self._files.names(f"{staging_dir}/{partition}"):
                self._files.move(
                    f"{staging_dir}/{partition}/{file_name}",
                    f"{self._folder}/{partition}/{file_name}",
                )
        if is_new:
            self._files.remove(f"{self._folder}/_pending/{attempt_id}")
        self._show_new_rows()
        return is_new

    def append_missing(self, df: DataFrame) -> DataFrame:
        """Append observations that are not already in the log, and return those rows with all their columns.

        This is idempotent, even when retried after a partial write. Only the partitions that the input rows
        belong to are read.
        """
        columns = self.layout.schema.names
        df = materialize(df)
        affected_partitions = {
            str(value)
            for (value,) in df.select(self.layout.grain.derive("update_time"))
            .distinct()
            .collect()
        }
        if not affected_partitions:
            return df
        if partition_paths := [
            path
            for value, path in self._partitions().items()
            if value in affected_partitions
        ]:
            existing_df = self._read(*partition_paths).select(*columns).distinct()
            join_conditions = [
                df[name].eqNullSafe(existing_df[name]) for name in columns
            ]
            df = materialize(df.join(existing_df, join_conditions, "left_anti"))
        self.append(df.select(*columns), cluster=True)
        return df

    def seed(self, history_df: DataFrame) -> None:
        """Backfill the log with historical observations, once. An interrupted backfill resumes without duplication."""
        marker_path = f"{self._folder}/_SEEDED"
        if self._files.exists(marker_path):
            return
        if self._partitions():
            history_df = history_df.exceptAll(self.read().select(*history_df.columns))
        self.append(history_df)
        self._files.create_text(marker_path, "")

    def partition_summary(self) -> DataFrame:
        """Count total rows, rows with a true flag and distinct cells in each non-empty partition."""
        seconds = self.layout.grain.seconds
        partition_start = timestamp_seconds(
            times.time_bucket("min(update_time)", seconds) * seconds
        )
        return (
            self.read()
            .groupBy(self.layout.grain.column)
            .agg(
                lit(self.layout.name).alias("log_name"),
                partition_start.alias("partition_start"),
                count("*").alias("row_count"),
                count_if(self.layout.flag).alias("true_rows"),
                count_distinct("h3_index").alias("cells"),
            )
            .drop(self.layout.grain.column)
        )

    def _writer(self, df: DataFrame, cluster: bool = False) -> DataFrameWriter:
        partition_column = self.layout.grain.column
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        rebalanced_df = self.layout.partitioned(df).hint("rebalance", partition_column)
        if cluster:
            rebalanced_df = rebalanced_df.sortWithinPartitions(
                partition_column, "h3_index"
            )
        return rebalanced_df.write.partitionBy(partition_column)

    def _show_new_rows(self) -> None:
        if self._warehouse.listed:
            self.attach()

    def _partitions(self) -> dict[str, str]:
        """Map each partition value to its directory."""
        return {
            name.split("=")[1]: f"{self._folder}/{name}"
            for name in self._warehouse.partitions(self._folder)
        }

    def _read(self, *paths: str) -> DataFrame:
        reader = self._warehouse.spark.read.schema(self.layout.stored_schema)
        return reader.option("basePath", self._folder).parquet(*paths)
