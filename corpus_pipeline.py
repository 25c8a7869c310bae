"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory. Its output is written to
Parquet before the next stage reads it, so losing an executor only reruns tasks of the current stage. Stages handle
nulls, duplicate rows and extra columns the same way as their operators, and return empty output for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import read_table
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.packing import pack_sequences, tokenize_into_chunks
from starloom.llm.quality import drop_low_quality
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.substrings import remove_duplicate_substrings
from starloom.llm.tokens import TokenEncoder
from starloom.session import session_builder
from starloom.storage.folders import new_scratch_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove remaining duplicate substrings, update ``n_chars``, and drop documents that become empty."""
    deduped_df = remove_duplicate_substrings(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return (
        deduped_df.where(is_unchanged | (F.col("n_removed") < F.col("n_words")))
        .select(row.alias("row"))
        .select("row.*")
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with the benchmark or contain a shorter benchmark item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each chunk a position in a 1,024-token sequence."""
    return pack_sequences(
        tokenize_into_chunks(docs, TokenEncoder.from_file()).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a corpus directory and return the packed chunks.

    A stage's intermediate results are cleaned up as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_folder(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args(argv)
    with scratch_scope():
        run(
            session_builder("corpus-pipeline").getOrCreate(), options.corpus
        ).write.parquet(options.output)


if __name__ == "__main__":
    main()
