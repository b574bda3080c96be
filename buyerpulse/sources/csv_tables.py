"""Reader for directories of spreadsheet-style CSV files, with doubled quotes and multi-line fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark reads both an empty field and "" as null, unless `nullValue` is a sentinel that never occurs in the data.
_NULL_SENTINEL = "\uffffnull\uffff"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    encoding: str = "UTF-8",
    line_end: str | None = None,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read CSV files whose header matches the schema.

    Empty fields are read as null; with `keep_empty_text`, quoted empty fields are read as ''. If `line_end` is
    omitted, it is detected per file. Multi-line CSV files are not splittable, so prefer many files to one large file.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        encoding=encoding,
        lineSep=line_end,
        nullValue=_NULL_SENTINEL if keep_empty_text else None,
    )
