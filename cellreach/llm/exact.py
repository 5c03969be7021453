"""Exact deduplication using an extendible hash index of texts, stored as Parquet in a shared folder.

A text's key is its UTF-8 bytes with ASCII whitespace removed. The leading bits of the key's hash select a directory
slot, which points to a bucket. An overfull bucket is split on its next bit, and the directory doubles when the split
exceeds its depth (Fagin et al., "Extendible Hashing", 1979). One task processes each bucket's hash range. It chains
the keys that share a hash and compares their bytes, so a hash collision never merges two different texts.
"""

import hashlib
import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    least,
    length,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
)

from cellreach import scratch
from cellreach.llm.batches import bounded_slices, utf8_values
from cellreach.llm.documents import (
    ASCII_WHITESPACE,
    select_ids_and_texts,
    filter_kept_rows,
)
from cellreach.sources.filesystem import FileSystem
from cellreach.sources.manifest import Manifest

_INITIAL_DEPTH = 3
# The directory is broadcast, so it is capped at 2 ** 20 slots. Beyond that, buckets grow instead of splitting.
_MAX_DEPTH = 20
_BYTES_PER_BATCH = 4 << 20
_STORED_ROW = -1

# An entry represents ``copies`` rows with the same key, and holds the best row's ``length``, ``doc_id`` and ``row``.
_ENTRY_COLUMNS = ("hash", "size", "copies", "length", "doc_id", "row", "key")
_BUCKET_COLUMNS = ("leader", *_ENTRY_COLUMNS)
_STAGED_COLUMNS = ("text_hash", "text_sha256", *_BUCKET_COLUMNS)
_COLUMN_TYPES = {"key": "binary", "text_sha256": "string"}


def _ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {_COLUMN_TYPES.get(name, 'long')}" for name in columns)


def _to_batches(
    rows: Iterable[dict], columns: Iterable[str]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, _COLUMN_TYPES.get(name, "int64")) for name in columns])
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += 256 + len(row["key"] or b"")
        if buffer_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _sort_key(row: dict) -> tuple:
    return -row["length"], row["doc_id"] is None, row["doc_id"] or 0, row["row"]


def _combine(batch: pa.RecordBatch, hash_key: Callable[[bytes], int]) -> Iterator[dict]:
    """Set each row's ``leader`` to the best row with the same key in its batch. Only the leader retains the key."""
    whitespace = ASCII_WHITESPACE.encode()
    groups = defaultdict(list)
    for row, text in zip(
        batch.drop_columns("text").to_pylist(), utf8_values(batch["text"])
    ):
        groups[text.translate(None, whitespace)].append(row)
    for key, rows in groups.items():
        leader = min(rows, key=_sort_key)
        group_fields = {
            "text_sha256": hashlib.sha256(key).hexdigest(),
            "leader": leader["row"],
            "hash": int.from_bytes(hash_key(key).to_bytes(8), signed=True),
            "size": len(key),
            "copies": len(rows),
        }
        yield from (
            row | group_fields | {"key": key if row is leader else None} for row in rows
        )


@dataclass
class _ChainEntry:
    """One distinct key in a hash collision chain."""

    best: dict
    copies: int = 0
    leaders: list[int] = field(default_factory=list)


def _merge_duplicate_entries(entries: Iterable[dict]) -> Iterator[dict]:
    """Merge hash-sorted entries with equal keys. Emit one result per leader, with the key only on the first."""
    for _, hash_group in itertools.groupby(entries, itemgetter("hash")):
        chain: list[_ChainEntry] = []
        for entry in hash_group:
            node = next(
                (node for node in chain if node.best["key"] == entry["key"]), None
            )
            if node is None:
                chain.append(node := _ChainEntry(entry))
            node.best = min(node.best, entry, key=_sort_key)
            node.copies += entry["copies"]
            node.leaders.append(entry["row"])
        for node in chain:
            merged = node.best | {"copies": node.copies}
            yield merged | {"leader": node.leaders[0]}
            yield from (
                merged | {"leader": leader, "key": None} for leader in node.leaders[1:]
            )


def _deduplicate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[span]
        for batch in batches
        for span in bounded_slices(batch["size"].to_numpy(), _BYTES_PER_BATCH)
    )
    entries = itertools.chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    return _to_batches(_merge_duplicate_entries(entries), ("bucket", *_BUCKET_COLUMNS))


class Bucket(NamedTuple):
    """A bucket of keys whose hashes start with the ``depth``-bit ``prefix``, and its folder in the index, if any."""

    depth: int
    prefix: int
    folder: str | None = None

    def split(self, bits: int) -> list["Bucket"]:
        """Split this bucket's hash range on ``bits`` additional bits and return the child buckets."""
        return [
            Bucket(self.depth + bits, (self.prefix << bits) + suffix, self.folder)
            for suffix in range(1 << bits)
        ]


def _with_bucket(entries: DataFrame, buckets: list[Bucket]) -> DataFrame:
    """Add each entry's index in ``buckets``, looked up in a directory whose depth is the maximum bucket depth."""
    global_depth = max(bucket.depth for bucket in buckets)
    directory = np.full(1 << global_depth, -1, np.int64)
    for bucket_id, bucket in enumerate(buckets):
        shift = global_depth - bucket.depth
        directory[bucket.prefix << shift : (bucket.prefix + 1) << shift] = bucket_id
    slots = entries.sparkSession.createDataFrame(
        pa.table({"slot": np.arange(1 << global_depth), "bucket": directory})
    )
    with_slot = entries.withColumn(
        "slot", shiftrightunsigned("hash", 64 - global_depth)
    )
    return with_slot.join(broadcast(slots), "slot").drop("slot")


class TextIndex:
    """A persistent index, stored in ``folder``, of the distinct keys of all inserted batches.

    A bucket is overfull when its keys exceed ``bucket_bytes``. ``hash_key`` maps a key to an unsigned 64-bit integer
    and must not change for the life of the index. Superseded buckets are left in place for the index owner to expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = 16 << 20,
        hash_key: Callable[[bytes], int] = xxhash.xxh3_64_intdigest,
    ):
        self._spark = spark
        self._folder = folder
        self._bucket_bytes = bucket_bytes
        self._hash_key = hash_key
        self._manifest = Manifest(spark, folder)

    def buckets(self) -> list[Bucket]:
        """Return the current buckets, which cover the hash space without overlap."""
        state = self._manifest.read()
        return (
            [Bucket(*bucket) for bucket in state["buckets"]]
            if state
            else Bucket(0, 0).split(_INITIAL_DEPTH)
        )

    def insert(
        self,
        docs: DataFrame,
        batch_id: str,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Insert documents and return their ``exact_duplicates`` results, taking all earlier batches into account.

        Only buckets that receive a key are read and rewritten. Inserts are idempotent: a ``batch_id`` already in the
        index changes nothing and returns its earlier result, so an interrupted job can be rerun.
        """
        batches = (self._manifest.read() or {}).get("batches", {})
        if batch_id not in batches:
            batches[batch_id] = scratch.generate_unique_name("batch")
            with scratch.staged(
                self._keyed(docs, id_col, text_col), compression="zstd"
            ) as staged_df:
                buckets = self._merge(
                    staged_df.filter("row = leader").select(*_ENTRY_COLUMNS),
                    f"{batches[batch_id]}/buckets",
                )
                self._decide(staged_df, batches[batch_id])
            self._manifest.commit({"buckets": buckets, "batches": batches})
        return self._spark.read.parquet(f"{self._folder}/{batches[batch_id]}/decisions")

    def _keyed(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        hash_key = self._hash_key

        def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _to_batches(
                (row for batch in batches for row in _combine(batch, hash_key)),
                _STAGED_COLUMNS,
            )

        ranking_cols = {"length": length("text"), "row": monotonically_increasing_id()}
        return (
            select_ids_and_texts(docs, id_col, text_col)
            .withColumns(ranking_cols)
            .mapInArrow(combine, _ddl(_STAGED_COLUMNS))
        )

    def _read(self, *folders: str) -> DataFrame:
        return self._spark.read.schema(_ddl(_BUCKET_COLUMNS)).parquet(
            *(f"{self._folder}/{name}" for name in folders)
        )

    def _merge(self, entries: DataFrame, target: str) -> list[Bucket]:
        """Upsert ``entries``, rewriting the affected buckets under ``target``, and return all buckets."""
        buckets = self.buckets()
        affected_ids = {
            row.bucket
            for row in _with_bucket(entries, buckets)
            .select("bucket")
            .distinct()
            .collect()
        } or {0}
        affected = [buckets[bucket_id] for bucket_id in sorted(affected_ids)]
        if folders := [bucket.folder for bucket in affected if bucket.folder]:
            existing = (
                self._read(*folders)
                .filter("key IS NOT NULL")
                .withColumn("row", lit(_STORED_ROW))
            )
            entries = entries.unionByName(existing.select(*_ENTRY_COLUMNS))

        new_buckets = self._split_overfull(entries, affected)
        partitioned = _with_bucket(entries, new_buckets).repartitionById(
            len(new_buckets), col("bucket").cast("int")
        )
        merged = partitioned.sortWithinPartitions("hash").mapInArrow(
            _deduplicate_bucket, _ddl(("bucket", *_BUCKET_COLUMNS))
        )
        merged.write.partitionBy("bucket").parquet(
            f"{self._folder}/{target}", compression="zstd"
        )

        names = FileSystem(self._spark, self._folder).names(f"{self._folder}/{target}")
        paths = {name: f"{target}/{name}" for name in names}
        unchanged = [
            bucket
            for bucket_id, bucket in enumerate(buckets)
            if bucket_id not in affected_ids
        ]
        return unchanged + [
            bucket._replace(folder=paths.get(f"bucket={n}"))
            for n, bucket in enumerate(new_buckets)
        ]

    def _split_overfull(
        self, entries: DataFrame, buckets: list[Bucket]
    ) -> list[Bucket]:
        # Splitting cannot spread one long or heavily duplicated key, so count each hash once and cap its size.
        load = least(F.max("size") + 32, lit(self._bucket_bytes // 8))
        hash_loads = scratch.materialize(
            entries.groupBy("hash").agg(load.alias("load"))
        )
        while True:
            bucket_loads = (
                _with_bucket(hash_loads, buckets)
                .groupBy("bucket")
                .agg(F.sum("load").alias("load"))
            )
            split_bits = {
                bucket_id: min(
                    math.ceil(math.log2(total / self._bucket_bytes)),
                    _MAX_DEPTH - buckets[bucket_id].depth,
                )
                for bucket_id, total in bucket_loads.filter(
                    col("load") > self._bucket_bytes
                ).collect()
            }
            if not any(split_bits.values()):
                return buckets
            buckets = [
                child
                for bucket_id, bucket in enumerate(buckets)
                for child in bucket.split(split_bits.get(bucket_id, 0))
            ]

    def _decide(self, staged_df: DataFrame, target: str) -> None:
        merge_results = self._read(f"{target}/buckets").selectExpr(
            "leader", "doc_id AS keep_id", "row AS keep_row", "copies AS group_size"
        )
        decisions = staged_df.join(merge_results, "leader").selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "row = keep_row AS kept",
            "text_sha256",
            "text_hash",
        )
        decisions.write.parquet(f"{self._folder}/{target}/decisions")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash`` for each input row.

    Texts are duplicates if they match after removing ASCII whitespace; ``text_sha256`` hashes that normalized text.
    The duplicate with the most code points is kept, with ties broken by lowest id. The index lasts only for this call.

    Null texts are treated as empty, and null ids sort last. Identical rows each count in ``group_size``, and only one
    of them is ``kept``. Empty input returns no rows. Long texts are not truncated, and other columns are ignored.
    """
    with scratch.working_folder(docs.sparkSession, "text_index") as folder:
        return scratch.materialize(
            TextIndex(docs.sparkSession, folder).insert(docs, "all", id_col, text_col)
        )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate texts, returning exactly one unchanged row per group: the one that ``exact_duplicates`` keeps."""
    return filter_kept_rows(
        docs, exact_duplicates(docs, id_col, text_col), id_col, text_col
    )
