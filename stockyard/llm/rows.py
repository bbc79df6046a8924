"""An identity for the rows of a table that is the same at every read."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import run_folder


def with_row(docs: DataFrame) -> DataFrame:
    """``(doc, row)``: each row of ``docs`` as a struct, and the file and place it is read from.

    Spark cuts files into partitions by the cores that it has at that moment, so
    numbers that it gives rows by partition can differ between two reads; a row's place in its file
    can't. Rows that don't come straight from files are written to a table first.
    """
    try:
        read = docs.select(docs.metadataColumn("_metadata").getField("row_index"))
        read.schema
    except AnalysisException:
        path = run_folder(docs.sparkSession, "rows")
        docs.write.parquet(path)
        docs = docs.sparkSession.read.parquet(path)
    place = docs.metadataColumn("_metadata")
    row = F.struct(F.xxhash64(place.getField("file_path")).alias("file"), place.getField("row_index").alias("at"))
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row.alias("row"))
