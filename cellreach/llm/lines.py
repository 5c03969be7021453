"""Cross-document line deduplication using an LSM-style index of sorted runs of line hashes.

A run is a Parquet table of hashes, bucketed and sorted by hash, so its side of a join needs no shuffle. Each batch
of documents is anti-joined against the runs with a sort-merge join, and its new hashes become a level 0 run. When a
level has ``fanout`` runs, they are compacted into one run at the next level. Everything here runs in the JVM.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
)

from cellreach import scratch
from cellreach.llm.documents import ASCII_WHITESPACE, ascii_lower, select_ids_and_texts
from cellreach.llm.groups import shuffle_partitions
from cellreach.operators.columns import (
    with_columns_evaluated_once,
    ensure_parallelism,
    union_all,
)
from cellreach.sources.manifest import Manifest
from cellreach.sources.warehouse import to_sql_literal

_LAST_POSITION = 2**63 - 1


class IndexRun(NamedTuple):
    """A sorted run's level and its folder within the index."""

    level: int
    folder: str


def _with_position(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return select_ids_and_texts(docs, id_col, text_col).withColumn(
        "position", coalesce("doc_id", lit(_LAST_POSITION))
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Hash the lines long enough to deduplicate. At 128 bits, collisions are negligible even for a trillion keys."""
    lines = texts.select(
        "position", "text_hash", posexplode(_split_lines()).alias("line_no", "line")
    )
    stripped = btrim("line", lit(ASCII_WHITESPACE))
    line_hash = unhex(substring(sha2(ascii_lower(stripped), 256), 1, 32))
    return (
        lines.filter(length(stripped) >= min_chars)
        .withColumn("hash", line_hash)
        .drop("line")
    )


def _group_repeats_by_text(duplicates: DataFrame) -> DataFrame:
    return duplicates.groupBy("position", "text_hash").agg(
        collect_set("line_no").alias("dropped")
    )


def _remove_dropped_lines(texts: DataFrame, dropped_by_text: DataFrame) -> DataFrame:
    """Rebuild each text without its ``dropped`` lines."""
    joined = texts.join(
        dropped_by_text.hint("shuffle_hash"), ["position", "text_hash"], "left"
    )
    with_lines = with_columns_evaluated_once(
        joined,
        lines=_split_lines(),
        dropped=coalesce("dropped", array().cast("array<int>")),
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return with_lines.select(
        "doc_id",
        array_join(
            transform(retained_line_nos, lambda line_no: col("lines")[line_no]), "\n"
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
    )


class LineIndex:
    """A persistent index, stored in ``folder``, of the hashes of all added lines of at least ``min_chars``.

    The bucket count is the session's shuffle partition count when the first batch is added. Runs replaced by
    compaction are not deleted, because the results for their batches still depend on them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_chars: int = 10, fanout: int = 3
    ):
        if fanout < 2:
            raise ValueError("a compaction needs at least two runs")
        self._spark = spark
        self._folder = folder
        self._min_chars = min_chars
        self._fanout = fanout
        self._manifest = Manifest(spark, folder)
        state = self._manifest.read() or {
            "buckets": shuffle_partitions(spark),
            "runs": [],
            "batches": {},
        }
        self._buckets = state["buckets"]
        self._batches = state["batches"]
        self.runs = [IndexRun(*run) for run in state["runs"]]

    def add(
        self,
        docs: DataFrame,
        batch_id: str,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Index documents and deduplicate them as in ``drop_repeated_lines``; earlier batches take precedence.

        Idempotent: adding an existing ``batch_id`` again leaves the index unchanged and returns the same result.
        """
        texts = _with_position(docs, id_col, text_col)
        return _remove_dropped_lines(
            texts,
            _group_repeats_by_text(
                self.admit(_hash_lines(texts, self._min_chars), batch_id)
            ),
        )

    def admit(self, lines: DataFrame, batch_id: str) -> DataFrame:
        """Index lines by ``hash`` and ``position``, and return those already seen in an earlier batch or position."""
        if batch_id not in self._batches:
            runs = self._compacted(self.runs)
            new_hashes = (
                lines.groupBy("hash")
                .agg(F.min("position").alias("position"))
                .repartition(self._buckets, "hash")
            )
            for run in runs:
                new_hashes = new_hashes.join(
                    self.read(run.folder).hint("merge"), "hash", "left_anti"
                )
            runs = [*runs, IndexRun(0, self._write(new_hashes))]
            batches = self._batches | {batch_id: runs[-1].folder}
            self._manifest.commit(
                {"buckets": self._buckets, "runs": runs, "batches": batches}
            )
            self.runs, self._batches = runs, batches
        return lines.join(
            self.read(self._batches[batch_id]), ["hash", "position"], "left_anti"
        )

    def read(self, folder: str) -> DataFrame:
        """Read a run, which holds each ``hash`` with the ``position`` of its first occurrence."""
        # Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps the files.
        table_name = scratch.generate_unique_name("line_run")
        self._spark.sql(
            f"CREATE TABLE {table_name} (hash binary, position long) USING parquet CLUSTERED BY (hash) SORTED BY (hash)"
            f" INTO {self._buckets} BUCKETS LOCATION {to_sql_literal(f'{self._folder}/{folder}')}"
        )
        run = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return run

    def _write(self, hashes: DataFrame) -> str:
        run_name = scratch.generate_unique_name("line_run")
        writer = (
            hashes.write.format("parquet")
            .bucketBy(self._buckets, "hash")
            .sortBy("hash")
        )
        writer.saveAsTable(run_name, path=f"{self._folder}/{run_name}")
        self._spark.sql(f"DROP TABLE {run_name}")
        return run_name

    def _compacted(self, runs: list[IndexRun]) -> list[IndexRun]:
        """Merge each full level into one run at the next. Runs have disjoint hashes and are in descending level order."""
        while (
            len(tail := runs[-self._fanout :]) == self._fanout
            and tail[0].level == tail[-1].level
        ):
            merged = union_all(self.read(run.folder) for run in tail).repartition(
                self._buckets, "hash"
            )
            runs = [
                *runs[: -self._fanout],
                IndexRun(tail[0].level + 1, self._write(merged)),
            ]
        return runs


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 10,
    batches: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines that already appear in an earlier document.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_lines``, and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A to Z. A line of at least ``min_chars`` code
    points is retained only in the lowest-id document that contains it, including any repeats within that document.
    The corpus is split into ``batches`` id ranges and added to a temporary index; the number of batches does not
    affect the result.

    A null or empty text counts as one empty line, and a text with all lines dropped becomes empty. Rows with the same
    id are treated as one document, and null ids are ordered last. An empty input produces no rows. Long texts are not
    truncated, and other columns are ignored.
    """
    texts = _with_position(docs, id_col, text_col)
    (quantiles,) = texts.agg(
        percentile_approx("position", [i / batches for i in range(batches)], 100)
    ).first()
    boundaries = (quantiles or [])[1:]
    batch_id = sum(
        ((col("position") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    hashed = _hash_lines(ensure_parallelism(texts, "position"), min_chars).withColumn(
        "batch", batch_id
    )

    with scratch.staged(hashed, "batch") as lines, scratch.working_folder(
        docs.sparkSession, "line_index"
    ) as folder:
        index = LineIndex(docs.sparkSession, folder, min_chars)
        duplicates = [
            index.admit(lines.filter(col("batch") == i), str(i))
            for i in range(len(boundaries) + 1)
        ]
        return _remove_dropped_lines(
            texts, scratch.materialize(_group_repeats_by_text(union_all(duplicates)))
        )
