"""A directory of versioned Parquet tables, registered in one Spark catalog database."""

import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellreach import scratch
from cellreach.sources.filesystem import FileSystem

_MARKER_FILE = "_table.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def to_sql_literal(value: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(folder_name: str) -> str:
    column, value = map(unquote, folder_name.split("="))
    return f"PARTITION ({column} = {'NULL' if value == _NULL_PARTITION else to_sql_literal(value)})"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"not a name for a table or database: {name!r}")
    return name


class Warehouse:
    """Tables under ``<root>/<name>``. If ``listed``, each write registers ``<name>.<table>`` in the catalog.

    Overwriting a Parquet directory deletes it first, so a job that fails mid-write would lose the table. Instead,
    each overwrite goes to a new version directory and is committed by creating a marker file.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "coverage",
        listed: bool = True,
    ):
        self.spark = spark
        self.name = _validate_identifier(name)
        self.files = FileSystem(spark, root)
        self.root = self.files.qualify(root)
        self.listed = listed
        self._own_versions: dict[str, list[str]] = defaultdict(list)

    @classmethod
    def fresh(cls, spark: SparkSession, listed: bool = False) -> "Warehouse":
        """Create an empty, uniquely named warehouse under the shared scratch directory."""
        return cls(
            spark,
            scratch.get_checkpoint_dir(spark),
            scratch.generate_unique_name("coverage"),
            listed,
        )

    def for_trials(self) -> "Warehouse":
        """Return the sibling ``<name>_test`` warehouse used for test loads."""
        return Warehouse(self.spark, self.root, f"{self.name}_test", self.listed)

    def qualified(self, table: str) -> str:
        """Return the qualified SQL name of a table or view."""
        return f"`{self.name}`.`{_validate_identifier(table)}`"

    def folder(self, table: str) -> str:
        """Return the table's storage directory."""
        return f"{self.root}/{self.name}/{_validate_identifier(table)}"

    def exists(self, table: str) -> bool:
        """Return whether the table has a committed version."""
        return self._current(table) is not None

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of a table."""
        version_dir, metadata = self._require(table)
        schema = StructType.fromJson(metadata["schema"])
        return self.spark.read.schema(schema).parquet(version_dir).select(*schema.names)

    def properties(self, table: str) -> dict:
        """Return the properties of the latest committed version, or an empty dict if there is none."""
        return self._require(table)[1]["properties"] if self.exists(table) else {}

    def replace(
        self,
        table: str,
        df: DataFrame,
        description: str,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Commit ``df`` and ``properties`` as a new table version and return a DataFrame that reads it.

        ``df`` may be derived from the table itself. Versions written by earlier runs are never deleted.
        """
        versions = self._versions(table)
        next_version = int(versions[-1].split("_")[1]) + 1 if versions else 1
        version_dir = f"{self.folder(table)}/{scratch.generate_unique_name(f'version_{next_version:09d}')}"
        df.write.partitionBy(*partition_by).parquet(version_dir)
        metadata = {
            "description": description,
            "schema": df.schema.jsonValue(),
            "partition_by": list(partition_by),
            "properties": dict(properties or {}),
        }
        self.files.create_text(f"{version_dir}/{_MARKER_FILE}", json.dumps(metadata))
        if self.listed:
            self.list_in_catalog(
                table, df.schema, version_dir, description, partition_by
            )

        # Retain this run's last two versions, since a reader may still be using the older one.
        retained_versions = self._own_versions[table]
        retained_versions.append(version_dir)
        while len(retained_versions) > 2:
            self.files.remove(retained_versions.pop(0))
        return (
            self.spark.read.schema(df.schema).parquet(version_dir).select(*df.columns)
        )

    def attach(self, table: str) -> str:
        """Register the table's current version in the catalog and return its qualified name."""
        version_dir, metadata = self._require(table)
        schema = StructType.fromJson(metadata["schema"])
        self.list_in_catalog(
            table,
            schema,
            version_dir,
            metadata["description"],
            metadata["partition_by"],
        )
        return self.qualified(table)

    def list_in_catalog(
        self,
        table: str,
        schema: StructType,
        location: str,
        description: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register an external table at ``location`` without modifying any data files.

        If the schema and description are unchanged, the table is altered in place so dependent views stay readable.
        """
        name = self.qualified(table)
        catalog = self.spark.catalog
        self.create_database()
        if catalog.tableExists(name):
            existing_table = catalog.getTable(name)
            if existing_table.tableType != "EXTERNAL":
                raise ValueError(f"{name} exists and is not an external table")
            column_types = {
                field.name: field.dataType.simpleString() for field in schema
            }
            if (
                dict(self.spark.table(name).dtypes) == column_types
                and existing_table.description == description
            ):
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {to_sql_literal(location)}"
                )
            else:
                self.spark.sql(f"DROP TABLE {name}")
        partitioning = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) USING parquet {partitioning}"
            f" COMMENT {to_sql_literal(description)} LOCATION {to_sql_literal(location)}"
        )
        if partition_by:
            self._move_partitions(name, location)
            self.list_new_partitions(name, location)

    def list_new_partitions(self, name: str, location: str) -> None:
        """Register new partitions under ``location`` and refresh the table. Supports only one partition column."""
        new_partitions = sorted(
            self.partitions(location) - self._listed_partitions(name)
        )
        if new_partitions:
            self.spark.sql(
                f"ALTER TABLE {name} ADD {' '.join(map(_partition_clause, new_partitions))}"
            )
        self.spark.catalog.refreshTable(name)

    def partitions(self, location: str) -> set[str]:
        """Return the partition directory names under ``location``, such as ``region=usa``."""
        return {name for name in self.files.names(location) if "=" in name}

    def create_database(self) -> None:
        """Create the warehouse's catalog database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {to_sql_literal(f'{self.root}/{self.name}')}"
        )

    def create_view(self, view: str, query: str) -> str:
        """Create a view, or alter it in place so it stays available, and return its qualified name."""
        name = self.qualified(view)
        self.spark.sql(
            f"{'ALTER' if self.spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
        )
        return name

    def _listed_partitions(self, name: str) -> set[str]:
        return {
            partition
            for (partition,) in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }

    def _move_partitions(self, name: str, location: str) -> None:
        stored_partitions = self.partitions(location)
        for partition in self._listed_partitions(name):
            clause = _partition_clause(partition)
            path_literal = to_sql_literal(f"{location}/{partition}")
            action = (
                f"{clause} SET LOCATION {path_literal}"
                if partition in stored_partitions
                else f"DROP {clause}"
            )
            self.spark.sql(f"ALTER TABLE {name} {action}")

    def _versions(self, table: str) -> list[str]:
        return [
            name
            for name in self.files.names(self.folder(table))
            if name.startswith("version_")
        ]

    def _current(self, table: str) -> str | None:
        version_dirs = (
            f"{self.folder(table)}/{name}" for name in reversed(self._versions(table))
        )
        return next(
            (
                path
                for path in version_dirs
                if self.files.exists(f"{path}/{_MARKER_FILE}")
            ),
            None,
        )

    def _require(self, table: str) -> tuple[str, dict]:
        version_dir = self._current(table)
        if version_dir is None:
            raise LookupError(
                f"table {table} has not been written to {self.root}/{self.name}"
            )
        return version_dir, json.loads(
            self.files.read_text(f"{version_dir}/{_MARKER_FILE}")
        )
