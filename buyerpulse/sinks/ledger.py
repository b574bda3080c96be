"""Tracks what has been loaded into a versioned table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from buyerpulse.sinks.versioned import VersionedTable
from buyerpulse.sinks.writers import read_with_schema_of, write_table
from buyerpulse.sources.tables import empty_like


class Ledger:
    """A load log that commits atomically with a versioned table. Entries are written first, under the table's
    next version, and become visible only once that version is committed."""

    def __init__(self, table: VersionedTable):
        self.path = f"{table.path}/ledger"
        self.version = table.next_version()

    def read(self, template_df: DataFrame) -> DataFrame:
        """Return the committed entries, with the schema of `template_df` plus a `version` column."""
        if not self.version:
            return empty_like(template_df).withColumn("version", lit(0))
        return read_with_schema_of(template_df, self.path).filter(
            col("version") < self.version
        )

    def write(self, entries: DataFrame) -> DataFrame:
        """Write and return the entries for the next version, overwriting any left by a failed load."""
        return write_table(entries, f"{self.path}/version={self.version}")
