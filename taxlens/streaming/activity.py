"""Each outlet's latest open-month activity, kept current as summary updates stream in.

Updates are reduced to the latest activity time per outlet and tax month by a streaming `max` aggregation (order of arrival and repeats do not matter),
merged by key into a snapshot table after each micro-batch. The online flag
is derived when the table is read, from the month of the run time asked for, so
one stream serves every month and keeps what arrives early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from taxlens.functions.columns import conform_types, freshness_flag
from taxlens.functions.periods import DEFAULT_AS_OF, TaxMonth
from taxlens.schemas import ACTIVITY, INPUT_SCHEMAS, LATEST_ACTIVITY
from taxlens.streaming.keyed_table import file_limit, read_current, upsert_writer

MONTHLY_ACTIVITY = StructType([*LATEST_ACTIVITY.fields, StructField("period", IntegerType())])


def latest_by_month(stream: DataFrame) -> DataFrame:
    rows = stream.where(F.col("period").isNotNull() & F.col("nopd").isNotNull())
    return rows.groupBy("nopd", "period").agg(F.max("lastupdate_today").alias("last_activity"))


def with_freshness(latest: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return conform_types(latest.withColumn("fresh", freshness_flag("last_activity", as_of)), ACTIVITY)


def run_activity_freshness(
    spark: SparkSession, source: str, table: str, checkpoint: str, as_of=DEFAULT_AS_OF, files_per_batch: int | None = None
) -> DataFrame:
    """Process the summary updates under `source` that have arrived; return the current flags."""
    stream = (
        spark.readStream.schema(INPUT_SCHEMAS["outlet_summary"])
        .options(**file_limit(files_per_batch))
        .parquet(source)
    )
    query = (
        latest_by_month(stream)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_writer(table, ["nopd", "period"]))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = read_current(spark, table, MONTHLY_ACTIVITY)
    return with_freshness(latest.where(F.col("period") == TaxMonth.of(as_of).period).drop("period"), as_of)
