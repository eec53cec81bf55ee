"""Monthly accident counts kept current while accident features arrive.

The counts are a streaming aggregation: Spark keeps one state row per (year,
month) in its state store, so the state stays as small as the number of
months however many accidents arrive, and no accident is dropped for being
late.  Each batch publishes the complete, small result table, so a replayed batch
changes nothing.  State and stored counts belong together, so a
table has one landing folder, and Spark refuses to go on from another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadsight import schemas
from roadsight.functions.flags import flag_is_true
from roadsight.sources.store import TableStore
from roadsight.streaming.common import file_stream, progress_folder, run_to_end


def monthly_counts(features: DataFrame) -> DataFrame:
    """Per (year, month): accidents, pedestrian and bicycle involvement."""
    return features.groupBy(F.col("accident_year").cast("int").alias("year"),
                            F.col("accident_month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(flag_is_true(F.col("accident_involving_pedestrian"))).alias("pedestrian"),
        F.count_if(flag_is_true(F.col("accident_involving_bicycle"))).alias("bicycle"))


def start(spark: SparkSession, landing_folder: str, store: TableStore, table: str = "accident_counts_by_month",
          checkpoint: str | None = None, fmt: str = "parquet", files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream; progress and state are kept in ``checkpoint``."""
    checkpoint = checkpoint or progress_folder(spark, store, table)
    features = file_stream(spark, landing_folder, schemas.ACCIDENT_FEATURES, fmt, files_per_batch)
    return (monthly_counts(features).writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, _: store.replace(table, df))
            .trigger(availableNow=True).start())


def run(spark: SparkSession, landing_folder: str, store: TableStore, table: str = "accident_counts_by_month",
        checkpoint: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Process all files in the landing folder and return the stored counts."""
    run_to_end(start(spark, landing_folder, store, table, checkpoint, fmt))
    return store.read(table)
