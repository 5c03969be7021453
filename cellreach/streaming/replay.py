"""Replay a stored table through a stream in chunks, for backfills too large for a single batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from cellreach.functions import times
from cellreach.scratch import working_folder
from cellreach.sources.filesystem import FileSystem


def replay(
    df: DataFrame,
    time_column: str,
    num_chunks: int,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Assign days to chunks round-robin. Add each chunk to the source, restart the query and wait for it to finish."""
    spark = df.sparkSession
    day = coalesce(times.time_bucket(time_column, times.SECONDS_PER_DAY), lit(0))
    with working_folder(spark, "replay") as work_dir:
        fs = FileSystem(spark, work_dir)
        df.withColumn("part", pmod(day, lit(num_chunks))).write.partitionBy(
            "part"
        ).parquet(f"{work_dir}/waiting")
        fs.create_text(f"{work_dir}/landed/_OPEN", "")
        for chunk_id in range(num_chunks):
            if fs.exists(f"{work_dir}/waiting/part={chunk_id}"):
                fs.move(
                    f"{work_dir}/waiting/part={chunk_id}",
                    f"{work_dir}/landed/{chunk_id}",
                )
            stream = spark.readStream.schema(df.schema).parquet(
                f"{work_dir}/landed", recursiveFileLookup=True
            )
            start_query(stream).awaitTermination()
