"""Result pages of the store's query interface, landed as files.

The store answers a query in pages: a JSON document holding a ``results``
array of records and a ``next`` link (null on the last page).  Pages are
landed one file per page under ``<root>/station_id=<id>/page=<n>/``, so the
station and page number travel in the path and every page is read in
parallel; the position inside the page comes from the array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tributary.sources.small_files import list_files_per_key, read_files, write_file_per_key


def page_schema(record: StructType) -> StructType:
    """Schema of one landed page."""
    return StructType([
        StructField("results", ArrayType(record)),
        StructField("next", StringType()),
    ])


def write_result_pages(pages: DataFrame, root: str) -> None:
    """Land pages (station_id, page, results, next), one file per page."""
    document = F.to_json(F.struct("results", "next"), {"ignoreNullFields": "false"})
    write_file_per_key(pages.select("station_id", "page", document), root, "json")


def read_result_pages(spark: SparkSession, root: str, record: StructType) -> DataFrame:
    """One row per record over all pages: station_id, page, pos and the record's fields."""
    pages = read_files(list_files_per_key(spark, root, ["station_id", "page"]), root)
    rows = pages.select("station_id", F.col("page").cast("int").alias("page"),
                        F.posexplode(F.from_json("text", page_schema(record))["results"]).alias("pos", "r"))
    return rows.select("station_id", "page", F.col("pos").cast("int").alias("pos"),
                       *[F.col(f"r.`{f.name}`").alias(f.name) for f in record.fields])
