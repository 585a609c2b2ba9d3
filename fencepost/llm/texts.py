"""Helpers shared by the text operators: row ids, written tables, and the hash split of documents."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fencepost.session import work_path

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text that a task works on at once.
PORTION_BYTES = 4_000_000


#: Whether Spark removes a query's shuffle files when it ends, or when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str, free_shuffle: bool = False) -> DataFrame:
    """Write a result to the shared folder and read it back.

    This cuts the lineage: an executor lost later costs a reread, not a rerun
    of everything before.  With ``free_shuffle``, the shuffle files behind the
    result go at once, so that they don't take disk beside those of later steps.
    """
    path, conf = work_path(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true" if free_shuffle else before)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", uid: str = "_uid") -> DataFrame:
    """Add a unique, never null row id that sorts like ``id_col``.

    Where the ids are whole numbers and unique, they are used as they are.  A
    table with null, repeated or other ids gets new ones, in the order of
    (id, text), nulls first; equal rows get different ids.
    """
    ids = docs.select(F.col(id_col).alias("i"))
    if isinstance(ids.schema["i"].dataType, IntegralType) and ids.groupBy("i").count().where("i is null or count > 1").isEmpty():
        return docs.withColumn(uid, F.col(id_col).cast("long"))
    ordered = docs.orderBy(F.col(id_col).asc_nulls_first(), F.col(text_col).asc_nulls_first())
    return written(ordered.withColumn(uid, F.monotonically_increasing_id()), "numbered")


def utf8(text: str | Column) -> Column:
    """A text as UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def held_out(id_col: str, parts: int, part: int = 2) -> Column:
    """Whether crc32 of the id as text, modulo ``parts``, is ``part``; null ids count as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % parts == part


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def small_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Hand whole texts to Python in smaller batches than the default, which is made for short rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def portions(batch: pa.RecordBatch, column: int, size: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """An Arrow batch in slices whose texts in ``column`` take about ``size`` bytes; a longer text is alone in its slice."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop
