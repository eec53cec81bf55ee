"""Download bookkeeping: which manifest URLs have not landed yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.sources import raw


def strip_blanks(text: Column) -> Column:
    """Text without leading and trailing white space, tabs included."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def url_file_name(url: Column) -> Column:
    """Last '/'-separated segment of a URL's path, without query string or fragment."""
    path = F.regexp_replace(url, r"[?#].*$", "")
    return F.substring_index(path, "/", -1)


def pending(manifest_lines: DataFrame, landed: DataFrame) -> DataFrame:
    """(manifest, file_name, url) for every listed file whose base name has not landed.

    Blank lines are ignored; a file listed several times keeps the URL of its
    first listing.  Landed names compare exactly, so a ``.part`` download
    does not count.
    """
    listed = (manifest_lines
              .select("manifest", "line_no", strip_blanks(F.col("url")).alias("url"))
              .where(F.col("url") != "")
              .withColumn("file_name", url_file_name(F.col("url"))))
    first = listed.groupBy("manifest", "file_name").agg(
        F.min_by("url", "line_no").alias("url"))
    names = landed.select(F.substring_index(F.col("path"), "/", -1).alias("file_name")).distinct()
    return first.join(names, "file_name", "left_anti").select("manifest", "file_name", "url")


def pending_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest URLs whose file has not landed in the download folder yet."""
    return pending(raw.source_urls(spark, data_dir), raw.landed_files(spark, data_dir))


PENDING_SOURCES_SQL = """
WITH l AS (SELECT manifest, line_no, regexp_replace(url, '^\\s+|\\s+$', '', 'g') AS url FROM source_urls),
n AS (SELECT manifest, line_no, url,
             regexp_replace(regexp_replace(url, '[?#].*$', ''), '^.*/', '') AS file_name
      FROM l WHERE url <> ''),
f AS (SELECT manifest, file_name, arg_min(url, line_no) AS url FROM n GROUP BY 1, 2)
SELECT manifest, file_name, url FROM f
WHERE file_name NOT IN (SELECT regexp_replace(path, '^.*/', '') FROM landed_files)
"""
