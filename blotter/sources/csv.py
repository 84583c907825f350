"""CSV folders: the format the jobs exchange and publish results in.

Two layouts are supported.

``exact=False`` is Spark's default CSV layout: values are trimmed on write and
an empty text reads back as NULL.  It is what a plain
``spark.read.csv(path, header=True)`` expects.

``exact=True`` is lossless: leading and trailing spaces are kept, NULL is an
unquoted empty field, the empty text is a quoted ``""``, and values may hold
line breaks.  The cleaning job writes this layout so that the analysis jobs,
which read it back, see exactly the cleaned values (``'ROBBERY '`` stays
distinct from ``'ROBBERY'``).

Writes replace earlier output.  Spark's file commit protocol moves task output
into place only when the whole job commits and then writes ``_SUCCESS``, so a
run that stops half way leaves no part files a rerun would keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T

# Text that marks NULL on read in the exact layout.  The writer emits NULL as an
# unquoted empty field, so this marker only has to be a value that never occurs.
_NEVER_A_VALUE = "\u0000\u0001null\u0001\u0000"

# Upper bound on rows per written file, so a multi-line (non-splittable) read
# of the folder still spreads over many tasks.
MAX_RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str, exact: bool = False) -> None:
    """Write ``df`` as a CSV folder with a header row, replacing earlier output."""
    writer = (
        df.write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    )
    if exact:
        writer = writer.option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        )
    writer.csv(path)


def csv_reader(spark: SparkSession, exact: bool = False) -> DataFrameReader:
    """A reader for CSV with a header row, in either layout; values may hold line breaks."""
    reader = spark.read.option("header", True).option("multiLine", True)
    if exact:
        reader = (
            reader.option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", _NEVER_A_VALUE)
            .option("emptyValue", "")
        )
    return reader


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    exact: bool = False,
    infer: bool = False,
) -> DataFrame:
    """Read a CSV folder (or file) with a header row.

    Without ``schema`` and ``infer`` every column is a string.  A missing path
    raises ``AnalysisException`` (``PATH_NOT_FOUND``) when the read is planned.
    """
    reader = csv_reader(spark, exact)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
