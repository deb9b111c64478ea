"""Jobs that run the corpus operators with production settings on a directory of input tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.llm import (
    bpe,
    class_lm,
    decontamination,
    language_id,
    line_dedup,
    near_dedup,
    quality,
    sentence_dedup,
    token_counts,
    url_filter,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string",
    "benchmark": "item_id bigint, text string",
}

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

# Exact duplicates of this many words are always detected, even in text without sentence boundaries.
PASSAGE_WORDS = 50

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual BPE vocabulary from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return bpe.read_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by CRC32 of `doc_id`, so any tool can reproduce the split. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _with_held_out(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select(
        "doc_id", held_out.alias("held_out"), *results.drop("doc_id").columns
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    verdicts = url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"),
        url_filter.create_rule_table(spark, URL_RULES),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentence spans from the documents, keeping the first occurrence."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sentence_dedup.remove_repeated_spans(
        docs, sentence_dedup.SpanSize(passage_words=PASSAGE_WORDS)
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. One third of the documents are `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    return _with_held_out(
        language_id.identify_language(docs, language_id.fit(docs.where(~held_out))),
        held_out,
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from the documents, keeping the first occurrence."""
    return line_dedup.remove_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the quality filters."""
    return quality.assess(read_table(spark, data_dir, "documents"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.flag_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    ).drop("text")


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model. One seventh of the documents are `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    return _with_held_out(
        class_lm.score(docs, class_lm.fit(docs.where(~held_out))), held_out
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of exact and near copies that each document belongs to."""
    return near_dedup.duplicate_classes(read_table(spark, data_dir, "documents"))


def token_trees(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add each document's token count and the tree used to update it incrementally after edits."""
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), read_vocabulary(tokenizer_dir)
    )


def encode_with_checksums(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Encode each document as packed `token_ids`, with SHA-256 checksums of the IDs and the decoded bytes."""
    return bpe.encode(docs, vocabulary, packed=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute checksums of each document's token IDs and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return encode_with_checksums(docs, read_vocabulary(tokenizer_dir)).drop("token_ids")
