"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage of a long job: if an executor is lost later,
its tasks read the table again instead of repeating everything before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path for a new table under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str, compression: str = "zstd") -> DataFrame:
    """Write a DataFrame to a new shared table and return the table."""
    spark = df.sparkSession
    folder = new_folder(spark, purpose)
    schema = df.schema
    df.write.option("compression", compression).parquet(folder)
    return spark.read.schema(schema).parquet(folder)
