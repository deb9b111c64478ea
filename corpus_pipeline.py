"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All stages but
the last return the `documents` schema with `n_chars` recomputed. Extra input columns are ignored,
null ids, languages and sources are passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.llm import decontamination, jobs, line_dedup, near_dedup, quality
from ledgersift.sources.scratch import create_scratch_folder, scratch_scope


def _to_documents(df: DataFrame) -> DataFrame:
    return df.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.length("text").cast("long").alias("n_chars"),
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop null, short, repetitive or heavily stripped documents."""
    return _to_documents(quality.keep_good(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines. A document is dropped only if the removal leaves it blank."""
    deduped_df = line_dedup.remove_repeated_runs(docs)
    return _to_documents(
        deduped_df.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate cluster. Documents with no words are all kept."""
    return _to_documents(near_dedup.drop_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return _to_documents(
        decontamination.drop_contaminated(
            docs, jobs.read_table(spark, sf_dir, "benchmark")
        )
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with checksums of the ids and the decoded text. Null text is treated as empty."""
    return jobs.encode_with_checksums(docs, jobs.read_vocabulary())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared scratch directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(str(stage_dir))
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result.schema).parquet(str(stage_dir))
        previous_dir = stage_dir
    return docs
