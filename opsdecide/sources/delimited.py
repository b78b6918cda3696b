"""Reading an uploaded delimited text file whose separator and encoding are unknown.

Of ``,`` ``;`` and tab, the separator that splits the header into the most
columns wins (ties in that order); the file is read as UTF-8 unless any line
holds bytes that are not valid UTF-8, then as Latin-1.  The file itself is then
read by Spark's distributed CSV reader with a header and inferred types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATORS = (",", ";", "\t")


class EmptyInputError(ValueError):
    """The uploaded file has no lines."""


def sniff_dialect(spark: SparkSession, path: str) -> tuple[str, str]:
    """(separator, encoding) from the header and from the bytes of every line."""
    lines = spark.read.text(path)
    first = lines.where(F.trim("value") != "").first()
    if first is None:
        raise EmptyInputError(f"no data in {path}")
    valid = lines.agg(F.bool_and(F.is_valid_utf8("value"))).first()[0]
    encoding, header = "UTF-8" if valid else "ISO-8859-1", first[0]
    best = max(SEPARATORS, key=lambda s: (len(header.split(s)), -SEPARATORS.index(s)))
    return best, encoding


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """The file as a typed table, with the sniffed separator and encoding."""
    sep, encoding = sniff_dialect(spark, path)
    df = (spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
          .option("inferSchema", True).option("nullValue", "").option("mode", "PERMISSIVE").csv(path))
    return df.select(*[F.col(f"`{c}`").alias(c.strip()) for c in df.columns])
