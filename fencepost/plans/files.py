"""File jobs: scan registry and reading exports, trim an extract, publish to a topic.

Each takes the paths it works on; nothing here names a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.functions.records import encode_value, message_value
from fencepost.sources.files import (
    EXACT_TEXT,
    READING_SCHEMA,
    read_csv,
    read_csv_inferred,
    read_json_archives,
    read_registry_csv,
    with_file_position,
    with_input_file,
    write_csv,
)
from fencepost.sources.topic import message_frame, write_topic

EXTRACT_ROWS = 1000


def scan_node_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Node registry rows from CSV files, with the declared schema."""
    return read_registry_csv(spark, path)


def scan_readings_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Reading rows from CSV files, with column types inferred from the text."""
    return read_csv_inferred(spark, path)


def scan_reading_archives_json(spark: SparkSession, folder: str) -> DataFrame:
    """Reading rows from every gzipped JSON-lines archive below ``folder``."""
    return read_json_archives(spark, folder)


def extract_first_rows(
    spark: SparkSession, source: str, target: str, order: list[str], n: int = EXTRACT_ROWS
) -> tuple[DataFrame, int]:
    """Keep the first ``n`` rows of a readings CSV in ``order`` (nulls first), write them as CSV.

    A prefix, not a sample: a top-n sort in which every task keeps only its
    own first n rows before the merge.  The extract is read back and counted.
    Source and extract mark missing values (``EXACT_TEXT``), so empty text stays
    empty text.
    """
    rows = read_csv(spark, source, READING_SCHEMA, **EXACT_TEXT)
    first = rows.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
    write_csv(first.coalesce(1), target, **EXACT_TEXT)
    extract = read_csv(spark, target, READING_SCHEMA, **EXACT_TEXT)
    return extract, extract.count()


def count_records(df: DataFrame, file_column: str = "file") -> DataFrame:
    """Rows per input file plus a total row with a null file (a rollup, one partial aggregate).

    Without ``file_column`` in ``df``, the file each row was read from is used.
    """
    if file_column not in df.columns:
        df = df.withColumn(file_column, F.col("_metadata.file_name"))
    return df.rollup(file_column).agg(F.count(F.lit(1)).alias("records"))


def publish_node_registry(
    spark: SparkSession, csv_path: str, target: str, fmt: str = "parquet", **options
) -> DataFrame:
    """Publish every registry row from CSV as one node-topic message; count rows per file.

    Each message carries ``seq``, the row's position in file order (files by
    name, then line), as a header, because parallel writers do not keep order.
    Within a file, the split's start and the row's place in its split give
    line order; the dense position comes from the bucketed running count.
    """
    rows = read_registry_csv(spark, csv_path)
    numbered = with_file_position(rows, "seq")
    messages = numbered.select(*message_frame(encode_value(), headers={"seq": F.col("seq")}), "seq", "file")
    write_topic(messages, target, fmt, **options)
    return count_records(rows.select(F.col("_metadata.file_name").alias("file")), "file")


def replay_reading_archives(
    spark: SparkSession, folder: str, target: str, fmt: str = "parquet", **options
) -> DataFrame:
    """Publish every reading of the gzipped JSON archives as a message; count rows per archive file."""
    rows = with_input_file(read_json_archives(spark, folder), folder)
    fields = [f.name for f in READING_SCHEMA.fields]
    cells = [F.col(c).cast("string") for c in fields]
    write_topic(rows.select(*message_frame(message_value(cells)), "input_file"), target, fmt, **options)
    return count_records(rows.select(F.col("input_file").alias("source_file")), "source_file")
