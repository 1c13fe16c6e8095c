"""Parquet readers and writers for the catalog tables.

Every reader applies the declared schema so that columns arrive in declared order
and type whatever the files carry, and so that Parquet scans prune columns and
push filters. Writers never replace an existing location unless asked to.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.schema import CRAWL_RUNS_SCHEMA, LANDED_PAGES_SCHEMA, VARIANT_SCHEMA
from vitrine.session import accept_repeated_keys


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_variants(spark: SparkSession, path: str) -> DataFrame:
    """Read a variant table with its declared 32-column schema (scan_variants)."""
    return _conform(spark.read.parquet(path), VARIANT_SCHEMA)


def read_crawl_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read the crawl requests with their declared schema; the session then takes JSON with repeated keys."""
    accept_repeated_keys(spark)
    return _conform(spark.read.parquet(path), CRAWL_RUNS_SCHEMA)


def read_landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed pages with their declared schema; the session then takes JSON with repeated keys."""
    accept_repeated_keys(spark)
    return _conform(spark.read.parquet(path), LANDED_PAGES_SCHEMA)


def write_table(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` as Parquet at ``path``; an existing location fails unless ``replace``."""
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)


def write_variants(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Store variant rows with the declared 32-column schema and read them back."""
    write_table(_conform(df, VARIANT_SCHEMA), path, replace)
    return read_variants(df.sparkSession, path)


def write_bucketed_variants(df: DataFrame, path: str, buckets: int, in_place: bool = False) -> DataFrame:
    """Store variant rows at ``path`` hashed by variant_id into ``buckets`` and read them back as a catalog table.

    Joins on variant_id with rows hashed into as many partitions don't shuffle the table.
    ``in_place`` says that most rows lie in their buckets already, as after a merge into such
    a table; they are then written from where they are. The table's name in the catalog, for
    later sessions that share one, is the last part of ``path``.
    """
    spark = df.sparkSession
    name = re.sub(r"\W", "_", path.rstrip("/").rsplit("/", 1)[-1])
    rows = _conform(df, VARIANT_SCHEMA)
    if not in_place:
        rows = rows.repartition(buckets, "variant_id")
    rows.write.bucketBy(buckets, "variant_id").sortBy("variant_id").option("path", path).saveAsTable(name)
    return spark.table(name)


def stage_table(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Save a table between steps and return the reloaded copy.

    The reloaded DataFrame has no lineage back to the inputs, so later steps
    start from the stored files rather than recomputing them.
    """
    write_table(df, path, replace)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_variants_jdbc(spark: SparkSession, url: str, table: str, num_partitions: int,
                       lower_id: int, upper_id: int, properties: dict | None = None) -> DataFrame:
    """Read a variant table from a database in ``num_partitions`` parallel range scans on variant_id."""
    df = spark.read.jdbc(url, table, column="variant_id", lowerBound=lower_id, upperBound=upper_id,
                         numPartitions=num_partitions, properties=properties or {})
    return _conform(df, VARIANT_SCHEMA)


def write_variants_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
                        replace: bool = False, properties: dict | None = None) -> None:
    """Write variant rows to a new database table in batched inserts.

    A database upsert is not expressible through Spark's JDBC writer, so the
    merged table is written whole to its own table, as with Parquet.
    """
    options = dict(properties or {}, batchsize=str(batch_size))
    _conform(df, VARIANT_SCHEMA).write.mode("overwrite" if replace else "errorifexists") \
        .jdbc(url, table, properties=options)
