import random
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from ledgersift.operators import cleanse, findings, profiles, quality
from ledgersift.plans import (
    layers,
    medallion,
    medallion_sql,
    reporting,
    stages,
    stages_sql,
)
from ledgersift.plans import quality as quality_jobs
from ledgersift.sources import csv_files
from ledgersift.sources.inputs import SCHEMAS, read_input
from ledgersift.sources.layout import BRONZE, GOLD, SILVER
from ledgersift.sources.warehouse import Warehouse
from tests import sample
from tests.compare import assert_matches_sql, assert_rows, create_dataframe


def test_refresh_builds_expected_profiles(sample_warehouse):
    assert [sample_warehouse.table(name).count() for name in (BRONZE, SILVER)] == [
        13,
        8,
    ]
    assert_rows(sample_warehouse.table(GOLD), sample.PROFILES)


def test_refresh_overwrites_existing_tables_in_configured_format(
    spark, sample_csv, tmp_path
):
    warehouse = Warehouse.open(spark, "in_orc", str(tmp_path), "orc")
    for name in (BRONZE, SILVER, GOLD):
        warehouse.replace(name, spark.range(3))
    assert_rows(layers.refresh(spark, sample_csv, "in_orc", "orc"), sample.PROFILES)
    assert warehouse.table(BRONZE).count() == 13
    assert list(tmp_path.glob("gold/*/*.orc"))


def test_restarted_application_resumes_from_stored_layer(spark, sample_csv, warehouse):
    layers.store_bronze(warehouse, sample_csv)
    reopened_warehouse = Warehouse.open(
        spark, f"{warehouse.namespace}_again", warehouse.location
    )
    with pytest.raises(LookupError, match="silver has not been built"):
        layers.store_gold(reopened_warehouse)
    layers.store_silver(reopened_warehouse)
    assert_rows(layers.store_gold(reopened_warehouse), sample.PROFILES)


# These malicious names are synthetic test data.
@pytest.mark.parametrize("name", ["", "..", "a/b", "x; DROP TABLE gold"])
def test_rejects_unsafe_table_and_namespace_names(spark, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.replace(name, spark.range(1))
    with pytest.raises(ValueError):
        Warehouse.open(spark, name)


def test_silver_has_single_ingestion_timestamp_per_run(spark, awkward_data):
    started_at = datetime.now(UTC).timestamp()
    silver_df = medallion.silver_build(spark, awkward_data)
    [(ingested_at,)] = (
        silver_df.select(F.col("ingested_at").cast("double")).distinct().collect()
    )
    assert started_at <= ingested_at <= datetime.now(UTC).timestamp()
    assert_matches_sql(
        silver_df.drop("ingested_at"), awkward_data, medallion_sql.SILVER
    )


def test_extreme_amount_is_reported_without_affecting_other_profiles(spark):
    rows = [
        (1, "DEBIT", 1e300, "C1001", 1.0, 1.0, "C9"),
        (2, "DEBIT", 0.1, "C1001", 0.3, 0.2, "C9"),
    ]
    silver_df = cleanse.to_silver(
        create_dataframe(
            spark,
            [*rows, (1, "DEBIT", 0.1, "C1002", 0.3, 0.2, "C9")],
            SCHEMAS["ledger_raw"],
        )
    )
    gold_df = profiles.build_risk_profiles(silver_df)
    assert_rows(
        gold_df,
        [
            ("C1001", 2, 1e300, 5e299, 0, 1e300, None),
            ("C1002", 1, 0.1, 0.1, 0, 0.0, None),
        ],
    )
    assert (
        f"total volume 1{'0' * 300}.00"
        in min(findings.audit_reports(gold_df, silver_df).collect()).report
    )


def test_ingestion_timestamp_can_be_overridden(spark, small_data):
    result_df = stages.ingest_stamp(spark, small_data, datetime(2025, 4, 1, tzinfo=UTC))
    expected_sql = f"SELECT *, TIMESTAMPTZ '2025-04-01' AS ingested_at FROM ({stages_sql.INTEGRITY_FILTER})"
    assert_matches_sql(result_df, small_data, expected_sql)


def _shuffled_lines(spark, text):
    lines = [(7, line_no, line) for line_no, line in enumerate(text.splitlines(), 1)]
    return create_dataframe(
        spark, random.Random(1).sample(lines, len(lines)), SCHEMAS["ledger_lines"]
    )


def test_landing_files_preserve_line_content_and_order(spark, tmp_path):
    csv_files.write_landing_files(
        _shuffled_lines(spark, sample.LEDGER_CSV), str(tmp_path / "new")
    )
    assert [path.read_text() for path in tmp_path.glob("new/file_id=7/*/*.txt")] == [
        sample.LEDGER_CSV
    ]


def test_long_landing_file_is_split_without_data_loss(
    spark, sample_warehouse, tmp_path
):
    csv_files.write_landing_files(
        _shuffled_lines(spark, "\n" * 6 + sample.LEDGER_CSV),
        str(tmp_path / "new"),
        lines_per_part=4,
    )
    assert len(list(tmp_path.glob("new/file_id=7/*/*.txt"))) == 6
    assert_rows(
        csv_files.read_ledger_csv(spark, str(tmp_path)),
        sample_warehouse.table(BRONZE).collect(),
    )


def test_csv_validation_counts_lines_per_file(spark, awkward_data, warehouse):
    quality_jobs.csv_validation(spark, awkward_data, warehouse)
    line_counts_df = warehouse.table("line_counts").where("file_id < 5")
    assert_rows(
        line_counts_df,
        [(-1, 3, 9), (0, 0, 0), (1, 1, 1), (2, 0, 0), (3, 1, 1), (4, 1, 1)],
    )


def test_reconciliation_fails_on_control_total_mismatch(sample_warehouse):
    control_totals = quality.compute_control_totals(sample_warehouse.table(BRONZE))
    silver_df = sample_warehouse.table(SILVER)
    gold_df = sample_warehouse.table(GOLD)
    with pytest.raises(
        quality.ReconciliationError,
        match=r"silver \(DEBIT\) differs from bronze by -1 rows",
    ):
        quality.check_layers(control_totals, silver_df.where("amount <> 500"), gold_df)
    with pytest.raises(
        quality.ReconciliationError, match="gold .* 0 rows and an amount of 0.04"
    ):
        quality.check_layers(
            control_totals,
            silver_df,
            gold_df.withColumn(
                "total_volume_moved", gold_df["total_volume_moved"] + 0.01
            ),
        )


def test_export_partitions_by_day_and_removes_stale_partitions(
    spark, small_data, tmp_path
):
    warehouse = Warehouse.open(spark, "exports", str(tmp_path))
    warehouse.export(
        "masked_ledger",
        create_dataframe(spark, [(99, "stale")], "day int, note string"),
        partition_by="day",
    )
    days = {
        row.day
        for row in reporting.masked_ledger_export(
            spark, small_data, warehouse
        ).collect()
    }
    partition_dirs = {
        path.name for path in Path(tmp_path, "masked_ledger").glob("day=*")
    }
    assert "day=99" not in partition_dirs and len(partition_dirs) == len(days)


def test_line_with_two_million_cells_is_loaded_and_reported(spark, tmp_path):
    header = sample.LEDGER_CSV.splitlines()[0]
    row = "1,DEBIT,2.5,C1001,,,C1002,,,0,1"
    lines = [
        header,
        row + ",x" * 2_000_000,
        row.replace("DEBIT", '"A,""B"""') + ',"x"' * 2_000_000,
        "#\x00,\\",
    ]
    (tmp_path / "wide.csv").write_text("\r\n".join(lines))
    expected = [
        (1, tx_type, 2.5, "C1001", None, None, "C1002", None, None, 0, 1)
        for tx_type in ("DEBIT", 'A,"B"')
    ]
    assert_rows(
        csv_files.read_ledger_csv(spark, str(tmp_path)),
        [*expected, (None, "\\", *[None] * 9)],
    )
    lines_df = _shuffled_lines(spark, "\n".join(lines))
    invalid_lines_df = quality.offending_lines(
        lines_df, quality.summarize_files(lines_df)
    )
    assert_rows(
        invalid_lines_df.select("line_no", "reason"),
        [(line_no, "CELL_COUNT") for line_no in (2, 3, 4)],
    )


def test_failed_replace_preserves_existing_rows_for_all_readers(spark, warehouse):
    warehouse.replace("items", spark.range(3))
    with pytest.raises(SparkRuntimeException):
        warehouse.replace(
            "items",
            spark.range(100, numPartitions=4).where("assert_true(id < 90) is null"),
        )
    reopened_warehouse = Warehouse.open(
        spark, f"{warehouse.namespace}_again", warehouse.location
    )
    for df in (
        warehouse.table("items"),
        spark.table(warehouse.qualified("items")),
        reopened_warehouse.table("items"),
    ):
        assert df.count() == 3
    warehouse.replace("items", spark.range(5))
    assert reopened_warehouse.table("items").count() == 5


def test_replace_is_atomic_for_concurrent_readers(spark, warehouse):
    warehouse.replace("items", spark.range(3))
    slow_df = spark.range(200, numPartitions=2).where(
        "reflect('java.lang.Thread', 'sleep', 20L) is not null"
    )
    with ThreadPoolExecutor() as pool:
        write_future = pool.submit(warehouse.replace, "items", slow_df)
        observed_counts = set()
        while not write_future.done():
            observed_counts.add(warehouse.table("items").count())
    assert observed_counts | {write_future.result().count()} == {3, 200}


def test_low_volume_account_falls_in_at_most_two_file_ranges(
    spark, small_data, warehouse, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    layers.refresh_tables(warehouse, read_input(spark, small_data, "ledger_raw"))
    accounts = [
        row.account_id
        for row in warehouse.table(GOLD).where("total_transactions < 100").collect()
    ]
    for table, column in ((SILVER, "originator_id"), (GOLD, "account_id")):
        file_ranges = (
            warehouse.table(table)
            .groupBy("_metadata.file_path")
            .agg(F.min(column), F.max(column))
            .collect()
        )
        assert len(file_ranges) == 8
        assert (
            max(
                sum(low <= account <= high for _, low, high in file_ranges)
                for account in accounts
            )
            <= 2
        )
