"""Read ledger CSV exports and rebuild CSV files from archived lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgersift.functions.clock import floor_div
from ledgersift.sources.inputs import LEDGER_COLUMNS

LINES_PER_PART = 1_000_000

# The CSV reader splits lines and skips headers, but fails on a line with too many fields. Use
# separator and quote characters that cannot occur within a line, so each line is read as one field.
_RAW_LINE_OPTIONS = {
    "sep": "\r",
    "quote": "\n",
    "escape": "\n",
    "header": "true",
    "recursiveFileLookup": "true",
}

# Match a field and its trailing comma. Quotes are literal unless they enclose the whole field.
_QUOTED = '"(?:[^"]++|"")*+"'
_CELL = f"({_QUOTED}|[^,]*+),"

# Accepted numeric formats. Without this check, the JVM would also parse "12d" and "0x1p3" as amounts.
_NUMBER_FORMATS = {
    "int": r"\A[+-]?[0-9]++\z",
    "double": r"\A(?:[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Inf)\z",
}


def is_blank_line(line: Column) -> Column:
    """Return whether the CSV reader would skip the line as blank."""
    return ~line.rlike(r"[^\x00-\x20]")


def split_cells(line: Column) -> Column:
    """Split a line into unquoted fields, returning at most the eleven ledger fields plus one extra."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED}\z"), unescaped).otherwise(field)

    max_fields = len(LEDGER_COLUMNS) + 1
    raw_fields = F.slice(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CELL)), 1, max_fields
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",", max_fields)
    )


def cells_to_columns(fields: Column) -> dict[str, Column]:
    """Map the output of `split_cells` to ledger columns as strings. Missing and empty fields become null."""
    return {
        name: F.nullif(F.get(fields, position), F.lit(""))
        for position, name in enumerate(LEDGER_COLUMNS)
    }


def cast_cell(field: Column, dtype: str) -> Column:
    """Cast a field to its declared type, returning null if it cannot be parsed."""
    if dtype == "string":
        return field
    return F.when(field.rlike(_NUMBER_FORMATS[dtype]), field.try_cast(dtype))


def _parse_lines(lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    # Use a generator (explode) so each line is split once, however many filters and columns use its fields.
    split_df = lines_df.select(
        *passthrough_cols, F.explode(F.array(split_cells(F.col("line")))).alias("cells")
    )
    fields = cells_to_columns(F.col("cells"))
    return split_df.select(
        *passthrough_cols,
        *(
            cast_cell(fields[name], dtype).alias(name)
            for name, dtype in LEDGER_COLUMNS.items()
        ),
    )


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, glob or directory with the declared ledger schema.

    Each file's header is skipped without validation, and fields are mapped by position. A malformed
    field becomes null without affecting the rest of the row, so no data line is dropped.
    """
    return _parse_lines(
        spark.read.schema("line string").options(**_RAW_LINE_OPTIONS).csv(path)
    )


def stream_ledger_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Streaming version of `read_ledger_csv`. Adds `file_id` from a `file_id=N` parent directory."""
    file_id = F.regexp_extract(
        "_metadata.file_path", r".*/file_id=(-?[0-9]+)/", 1
    ).try_cast("long")
    lines_df = (
        spark.readStream.schema("line string")
        .options(**_RAW_LINE_OPTIONS)
        .csv(landing_dir)
    )
    return _parse_lines(lines_df.withColumn("file_id", file_id), "file_id")


def write_landing_files(
    lines_df: DataFrame,
    landing_dir: str,
    partition_col: str | None = None,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write `(file_id, line_no, line)` rows verbatim as text files under `file_id=N` in a new directory.

    Large files are split into parts that each repeat the header, so they can be written in parallel.
    `partition_col` adds an outer partition level and must be constant within a file.
    """
    file_key = [partition_col, "file_id"] if partition_col else ["file_id"]
    part_key = [*file_key, "part"]
    part = floor_div(F.col("line_no"), lines_per_part).alias("part")
    parts_df = lines_df.select(*file_key, part, "line_no", "line")
    preceding_parts_window = (
        Window.partitionBy(*file_key)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    repeated_headers_df = (
        parts_df.where(~is_blank_line(F.col("line")))
        .groupBy(*part_key)
        .agg(F.min_by("line", "line_no").alias("first_line"))
        .select(
            *part_key, F.first("first_line").over(preceding_parts_window).alias("line")
        )
        .where(F.col("line").isNotNull())
    )
    (
        parts_df.unionByName(repeated_headers_df, allowMissingColumns=True)
        .repartition(*part_key)
        .sortWithinPartitions(*part_key, F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy(*part_key)
        .text(landing_dir)
    )
