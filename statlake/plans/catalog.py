"""Publication catalogue reads: the index and lookups by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.sources.tables import read_table

DETAIL_COLUMNS = ["title", "publication_date", "abstract", "journal_name", "role", "weblink"]


def publication_index(catalog: DataFrame) -> DataFrame:
    """Id, title, journal and date of every entry (only these columns are read)."""
    return catalog.select("id", "title", "journal_name", "publication_date")


def publication_lookup(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Full entries for a table of requested ids; a missing id gives ``found = false`` and NULLs."""
    entries = catalog.select("id", *DETAIL_COLUMNS).withColumn("found", F.lit(True))
    return (requests.select("id").join(entries, "id", "left")
            .select("id", F.coalesce("found", F.lit(False)).alias("found"), *DETAIL_COLUMNS))


def run_publication_index(spark: SparkSession, base: str) -> DataFrame:
    return publication_index(read_table(spark, base, "publications"))


PUBLICATION_INDEX_SQL = "SELECT id, title, journal_name, publication_date FROM publications"
