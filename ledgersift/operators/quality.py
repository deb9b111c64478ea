"""Data quality checks that account for every line and row that does not reach silver unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.ledger import TRANSACTION_KEY
from ledgersift.functions.money import (
    OVERFLOW_THRESHOLD,
    to_money,
    is_finite,
    round_to_cents,
    sum_of,
    times,
    sum_money,
)
from ledgersift.functions.text import ascii_lower
from ledgersift.operators import cleanse
from ledgersift.operators.cleanse import DETAIL_COLUMNS, SILVER_COLUMN_MAPPING
from ledgersift.operators.evaluation import with_computed_once
from ledgersift.sources import csv_files
from ledgersift.sources.inputs import LEDGER_COLUMNS

# The columns that the ledger schema declares not null.
REQUIRED_COLUMNS = ("step", "type", "amount")


class ReconciliationError(RuntimeError):
    """Raised when a stored layer does not reconcile with bronze."""


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return each CSV file's header (`line_no` and `line`) and the number of `data_lines` after it."""
    line_no = F.when(~csv_files.is_blank_line(F.col("line")), F.col("line_no"))
    return lines.groupBy("file_id").agg(
        F.min(line_no).alias("line_no"),
        F.min_by("line", line_no).alias("line"),
        F.greatest(F.count(line_no) - 1, F.lit(0)).alias("data_lines"),
    )


def _with_cells(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    split_lines = with_computed_once(
        lines.where(~csv_files.is_blank_line(line)), cells=csv_files.split_cells(line)
    )
    return split_lines.withColumn("is_complete", F.size("cells") == len(LEDGER_COLUMNS))


def _first_violation(cells: dict[str, Column]) -> Column:
    """Return the `reason` and `column_name` of a data line's first schema violation, or null if valid."""

    def violation_when(
        condition: Column, reason: str, column: str | None = None
    ) -> Column:
        violation = F.struct(
            F.lit(reason).alias("reason"),
            F.lit(column).cast("string").alias("column_name"),
        )
        return F.when(condition, violation)

    type_checks = [
        violation_when(
            cells[name].isNotNull()
            & csv_files.cast_cell(cells[name], data_type).isNull(),
            "BAD_VALUE",
            name,
        )
        for name, data_type in LEDGER_COLUMNS.items()
        if data_type != "string"
    ]
    null_checks = [
        violation_when(cells[name].isNull(), "MISSING_REQUIRED", name)
        for name in REQUIRED_COLUMNS
    ]
    return F.coalesce(
        violation_when(~F.col("is_complete"), "CELL_COUNT"), *type_checks, *null_checks
    )


def offending_lines(lines: DataFrame, file_summaries: DataFrame) -> DataFrame:
    """Return the CSV lines that violate the ledger schema, each with the first applicable reason.

    `file_summaries` is the output of `summarize_files(lines)`. Every line is validated as data
    within its partition, so only invalid lines are shuffled for the anti join that removes headers.
    """
    cells = csv_files.cells_to_columns(F.col("cells"))
    bad_data = (
        with_computed_once(_with_cells(lines), fault=_first_violation(cells))
        .where(F.col("fault").isNotNull())
        .select("file_id", "line_no", "fault.*", "line")
        .join(file_summaries, ["file_id", "line_no"], "left_anti")
    )
    header_names = F.array(*(ascii_lower(cells[name]) for name in LEDGER_COLUMNS))
    bad_headers = (
        _with_cells(file_summaries)
        .where(~F.col("is_complete") | (header_names != F.lit(list(LEDGER_COLUMNS))))
        .select("file_id", "line_no", F.lit("BAD_HEADER").alias("reason"), "line")
    )
    return bad_data.unionByName(bad_headers, allowMissingColumns=True)


def line_counts(file_summaries: DataFrame, invalid_lines: DataFrame) -> DataFrame:
    """Count valid data lines and invalid lines per file. A bad header counts as an invalid line."""
    counts = invalid_lines.groupBy("file_id").agg(
        F.count("*").alias("offending_lines"),
        F.count_if(F.col("reason") != "BAD_HEADER").alias("bad_data_lines"),
    )
    return (
        file_summaries.join(counts, "file_id", "left")
        .fillna(0, ["offending_lines", "bad_data_lines"])
        .select(
            "file_id",
            (F.col("data_lines") - F.col("bad_data_lines")).alias("good_lines"),
            "offending_lines",
        )
    )


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows that the integrity filter drops, unchanged, with the first applicable `reason`."""
    amount = F.col("amount")

    def is_missing(account_column: str) -> Column:
        return F.coalesce(F.trim(account_column), F.lit("")) == ""

    reason = (
        F.when(amount.isNull(), "MISSING_AMOUNT")
        .when(~is_finite(amount), "NON_FINITE_AMOUNT")
        .when(amount < 0, "NEGATIVE_AMOUNT")
        .when(is_missing("nameorig"), "MISSING_ORIGINATOR")
        .when(is_missing("namedest"), "MISSING_BENEFICIARY")
    )
    return bronze.withColumn("reason", reason).where(F.col("reason").isNotNull())


def find_duplicate_conflicts(bronze: DataFrame) -> DataFrame:
    """Return duplicated transactions and the columns in which their duplicates differ."""

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    differing_columns = [
        F.when(has_conflict(name), raw_name)
        for raw_name, name in SILVER_COLUMN_MAPPING.items()
        if name in DETAIL_COLUMNS
    ]
    versions = (
        cleanse.valid_rows(bronze).groupBy(*TRANSACTION_KEY, *DETAIL_COLUMNS).count()
    )
    return (
        cleanse.with_discrepancy(versions)
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            F.concat_ws(",", *differing_columns).alias("differing_columns"),
            round_to_cents(F.min("orig_balance_discrepancy")).alias("min_discrepancy"),
            round_to_cents(F.max("orig_balance_discrepancy")).alias("max_discrepancy"),
        )
        .where(F.col("copies") > 1)
    )


def compute_control_totals(bronze: DataFrame) -> DataFrame:
    """Count rejected, duplicate and retained bronze rows per transaction type, with exact amounts."""
    # Null out the key of rejected rows so they aggregate into one group per type without a second scan.
    is_valid = cleanse.is_valid()
    key_columns = [
        F.when(is_valid, F.col(name)).alias(name)
        for name in TRANSACTION_KEY
        if name != "tx_type"
    ]
    is_retained = F.col("amount").isNotNull()
    duplicate_count = F.col("count") - 1
    exact_amount = to_money(F.coalesce("amount", F.lit(0.0)))
    return (
        cleanse.standardize(bronze)
        .groupBy("tx_type", *key_columns)
        .count()
        .groupBy("tx_type")
        .agg(
            F.sum("count").alias("bronze_rows"),
            F.sum(F.when(is_retained, 0).otherwise(F.col("count"))).alias(
                "rejected_rows"
            ),
            F.sum(F.when(is_retained, duplicate_count).otherwise(0)).alias(
                "duplicate_rows"
            ),
            F.count_if(is_retained).alias("silver_rows"),
            sum_of(times(exact_amount, duplicate_count)).alias("duplicate_amount"),
            sum_of(exact_amount).alias("silver_amount"),
        )
    )


def check_layers(control_totals: DataFrame, silver: DataFrame, gold: DataFrame) -> None:
    """Raise `ReconciliationError` unless silver (per type) and gold (overall) match `compute_control_totals`."""
    silver_keys = (F.lit("silver"), F.col("tx_type"))
    gold_keys = (F.lit("gold"), F.lit("all types"))
    negated_totals = (-F.col("silver_rows"), times("silver_amount", -1))
    zero_tolerance = F.lit(0.0)
    amount = F.col("amount")
    volume = F.col("total_volume_moved")
    # Amounts above OVERFLOW_THRESHOLD are summed as doubles. Gold also publishes doubles, which are
    # accurate to the cent up to about 10^13.
    silver_tolerance = F.when(amount > OVERFLOW_THRESHOLD, amount * 1e-13).otherwise(
        zero_tolerance
    )
    gold_tolerance = (
        F.when(volume > OVERFLOW_THRESHOLD, volume * 1e-13)
        .when(volume > 1e13, volume * 1e-15)
        .otherwise(zero_tolerance)
    )
    mismatches = (
        control_totals.select(*silver_keys, *negated_totals, zero_tolerance)
        .union(
            silver.select(*silver_keys, F.lit(1), to_money(amount), silver_tolerance)
        )
        .union(control_totals.select(*gold_keys, *negated_totals, zero_tolerance))
        .union(
            gold.select(
                *gold_keys, "total_transactions", to_money(volume), gold_tolerance
            )
        )
        .toDF("layer", "tx_type", "rows", "money", "rounding")
        .groupBy("layer", "tx_type")
        .agg(
            F.sum("rows").alias("rows"),
            sum_money("money").alias("money"),
            F.sum("rounding").alias("rounding"),
        )
        .where(
            (F.col("rows") != 0)
            | (F.nanvl(F.abs("money"), zero_tolerance) > F.col("rounding"))
        )
    )
    if mismatch := mismatches.first():
        raise ReconciliationError(
            f"{mismatch.layer} ({mismatch.tx_type}) differs from bronze by {mismatch.rows} rows and an amount of {mismatch.money}"
        )
