"""Predefined reports, each running one operator with its default settings over an entire corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source) and ``benchmark`` (item_id, text). Reports
replace text and token outputs with checksums, so runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.batches import text_bytes
from starloom.llm.context_mixing import finalize_scores, partial_scores, train_model
from starloom.llm.corpus import in_fold, read_table, text_or_empty, split_words
from starloom.llm.decontamination import find_contamination
from starloom.llm.language_id import train_language_model, with_language
from starloom.llm.packing import pack_sequences, tokenize_into_chunks
from starloom.llm.quality import evaluate_quality
from starloom.llm.sharding import assign_shards
from starloom.llm.simhash import find_near_duplicate_groups
from starloom.llm.spans import count_covered_words
from starloom.llm.substrings import remove_duplicate_substrings
from starloom.llm.tokens import TokenEncoder
from starloom.llm.training_order import write_training_order
from starloom.llm.unigrams import count_tokens, compute_unigram_scores
from starloom.storage.folders import new_scratch_folder

SHARDS = 40
# Storage overhead per document, in addition to its text.
ROW_OVERHEAD_BYTES = 16


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the thresholds for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("outlying", ",").alias("outlying"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by substring deduplication, and hash the remaining words."""
    deduplicated_df = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    remaining_text = F.concat_ws(" ", split_words(text_or_empty()))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the benchmark items they match."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        count_covered_words(F.col("hit_spans")).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with context-mixing and unigram models, both trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(1).alias("held_out"), "text"
    )
    train_df = docs.where(~F.col("held_out"))
    model = train_model(train_df)
    scored_df = finalize_scores(
        compute_unigram_scores(
            docs, count_tokens(train_df), score=partial_scores(model)
        ),
        model,
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with 20% of the corpus held out from training."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", in_fold(0))
    model = train_language_model(docs.where(~F.col("held_out")))
    return with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def training_order_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled token shards in a scratch directory and return each document's location."""
    docs = read_table(spark, data_dir, "documents")
    return write_training_order(
        docs, new_scratch_folder(spark, "token_shards"), TokenEncoder.from_file()
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack document chunks into training sequences and return each chunk's position."""
    chunks_df = tokenize_into_chunks(
        read_table(spark, data_dir, "documents"), TokenEncoder.from_file()
    )
    return pack_sequences(chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to byte-balanced shards by language, source and size, co-locating duplicates."""
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.length(text_bytes()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.xxhash64(text_bytes()).alias("text_hash"),
    )
    return assign_shards(
        metadata_df, ["lang", "source", "size"], SHARDS, group="text_hash"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
