"""Replay historical data through a streaming job, for backtesting or warm-up."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, percentile_approx

from tickloom.sources import folders
from tickloom.streaming.job import StreamJob


def replay_history(
    job: StreamJob, history_df: DataFrame, slices: int, time_column: str = "datetime"
) -> DataFrame:
    """Run a new job over `history_df` in about `slices` equally sized, time-ordered micro-batches.

    Returns the job's result. A table's files are not ordered by time, so the rows are first staged by slice.
    """
    spark = job.spark
    input_path = f"{job.folder}/feed"
    boundaries = history_df.agg(
        percentile_approx(
            time_column, [(index + 1) / slices for index in range(slices)]
        )
    ).scalar()
    slice_index = sum(
        (col(time_column) > get(boundaries, index)).cast("int")
        for index in range(slices - 1)
    )
    with folders.scratch_folder(spark, job.folder) as staging_path:
        history_df.withColumn("slice", lit(slice_index)).write.partitionBy(
            "slice"
        ).parquet(staging_path)
        stream_df = spark.readStream.schema(history_df.schema).parquet(
            f"{input_path}/*"
        )
        query = job.start(stream_df)
        try:
            for index in range(slices):
                if folders.exists(spark, f"{staging_path}/slice={index}"):
                    folders.move(
                        spark, f"{staging_path}/slice={index}", f"{input_path}/{index}"
                    )
                    query.processAllAvailable()
        finally:
            query.stop()
    return job.read()
