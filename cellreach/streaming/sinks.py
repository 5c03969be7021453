"""Exactly-once warehouse sinks. Each resumes from a checkpoint stored alongside its table.

Without ``every_seconds``, a query processes the available data and stops; with it, it triggers at that interval.
No query uses a watermark: the latest timestamp wins regardless of arrival order, so late data is never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from cellreach.sources.warehouse import Warehouse


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], bool],
    warehouse: Warehouse,
    checkpoint_name: str,
    every_seconds: int | None,
) -> StreamingQuery:
    """Start or resume a query from its warehouse checkpoint, passing each batch's updated rows to ``write_batch``.

    ``write_batch`` also receives the batch ID. It returns False if it skipped computing an already processed batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id):
            # Force evaluation with a no-op write: the state store only commits if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.folder('_checkpoints')}/{checkpoint_name}"
    ).start()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    ``dropDuplicates`` shuffles every duplicate of a row to one task. Aggregating combines them before the shuffle.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    return (
        timestamped.groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def build_sum_sql(group_keys: str, *count_columns: str) -> str:
    """Build a SQL template that groups ``{rows}`` by ``group_keys`` and sums ``count_columns``."""
    return f"SELECT {group_keys}, {', '.join(f'sum({name}) AS {name}' for name in count_columns)} FROM {{rows}} GROUP BY {group_keys}"
