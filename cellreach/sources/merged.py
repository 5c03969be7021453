"""A merge-on-read table with one row per key that supports upserts without a full rewrite each time."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cellreach.operators.columns import select_sql
from cellreach.scratch import generate_unique_name
from cellreach.sources.manifest import Manifest
from cellreach.sources.warehouse import Warehouse


class MergeOnReadTable:
    """A table that appends changes as Parquet parts and merges them on read with ``merge_sql``, a query on ``{rows}``.

    Once the combined size of newer parts reaches that of an older part, the next merge compacts them together. This
    keeps the part count low and rewrites each row only a logarithmic number of times. In SQL the table is a view.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, merge_sql: str = "SELECT * FROM {rows}"
    ):
        self._warehouse = warehouse
        self._name = name
        self._combine = merge_sql
        self._folder = warehouse.folder(name)
        self._manifest = Manifest(warehouse.spark, self._folder)
        self._own_parts: set[str] = set()

    def marks(self) -> dict:
        """Return the commit metadata recorded so far, such as the last batch number."""
        return (self._manifest.read() or {}).get("marks", {})

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally filtered to the keys in ``only``."""
        state = self._manifest.read()
        if state is None:
            raise LookupError(
                f"table {self._name} has not been written to {self._folder}"
            )
        df = self._read(state["parts"], StructType.fromJson(state["schema"]))
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        return df if len(state["parts"]) == 1 else select_sql(self._combine, rows=df)

    def merge(self, changes_df: DataFrame, **marks: object) -> bool:
        """Atomically merge rows and record ``marks`` as commit metadata.

        Skips the merge if the given ``marks`` are already recorded. Returns whether the merge was applied.
        """
        state = self._manifest.read() or {"parts": {}, "marks": {}}
        if marks and all(
            state["marks"].get(key) == value for key, value in marks.items()
        ):
            return False
        part_names = list(state["parts"])
        part_sizes = list(state["parts"].values())
        compaction_start = next(
            (
                i
                for i, size in enumerate(part_sizes)
                if size <= sum(part_sizes[i + 1 :])
            ),
            len(part_sizes),
        )
        if part_names[compaction_start:]:
            to_compact_df = self._read(
                part_names[compaction_start:], StructType.fromJson(state["schema"])
            )
            changes_df = to_compact_df.unionByName(changes_df, allowMissingColumns=True)

        new_part = generate_unique_name("part")
        merged_df = select_sql(self._combine, rows=changes_df)
        merged_df.write.parquet(f"{self._folder}/{new_part}")
        parts = dict(zip(part_names[:compaction_start], part_sizes)) | {
            new_part: self._warehouse.files.size(f"{self._folder}/{new_part}")
        }
        self._manifest.commit(
            {
                "schema": merged_df.schema.jsonValue(),
                "parts": parts,
                "marks": state["marks"] | marks,
            }
        )
        if self._warehouse.listed:
            self._publish(parts)

        # Retain the parts that were just compacted until the next merge, since a reader may still be using them.
        for stale_part in self._own_parts - set(part_names):
            self._warehouse.files.remove(f"{self._folder}/{stale_part}")
        self._own_parts = self._own_parts & set(part_names) | {new_part}
        return True

    def _read(self, parts: Iterable[str], schema: StructType) -> DataFrame:
        return self._warehouse.spark.read.schema(schema).parquet(
            *(f"{self._folder}/{part}" for part in parts)
        )

    def _publish(self, parts: Iterable[str]) -> None:
        union_sql = " UNION ALL ".join(
            f"SELECT * FROM parquet.`{self._folder}/{part}`" for part in parts
        )
        self._warehouse.create_database()
        self._warehouse.create_view(
            self._name, self._combine.format(rows=f"({union_sql})")
        )
