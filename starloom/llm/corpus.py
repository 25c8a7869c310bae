"""Corpus table loading and column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.extracts import tasks_to_fill_cores

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = "document_key"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus folder, repartitioning deterministically if too small to use all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    num_partitions = tasks_to_fill_cores(spark, path)
    # Break ties on text; otherwise rows with the same ID would stay in nondeterministic shuffle order.
    sort_cols = [df[0], "text"] if "text" in df.columns else [df[0]]
    return (
        df.repartition(num_partitions, df[0]).sortWithinPartitions(*sort_cols)
        if num_partitions
        else df
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into an array of words. Splitting on one character is twice as fast as matching ``WORD_PATTERN``."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def document_key() -> Column:
    """Build a join key from the ID and a text hash, which identifies documents even with null or duplicate IDs.

    The hash is 64 bits wide because it is all that distinguishes documents with a null ID.
    """
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the documents whose ``document_key`` does not appear in ``exclusions``."""
    excluded_keys = exclusions.select(DOCUMENT_KEY)
    return docs.join(
        excluded_keys, document_key() == excluded_keys[DOCUMENT_KEY], "left_anti"
    )


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the ``row`` struct and add ``result_cols``, replacing any fields with the same name."""
    row = F.col("row")
    for name in result_cols:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to ``fold``. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
