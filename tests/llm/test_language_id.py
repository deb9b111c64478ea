import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgersift.llm import jobs
from ledgersift.llm.language_id import TrainingConfig, fit, identify_language
from tests.compare import create_dataframe
from tests.llm.corpus import collect_by_doc_id, column, documents


def _is_held_out(row: dict) -> bool:
    return zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(spark, medium_data):
    return fit(
        jobs.read_table(spark, medium_data, "documents").where(
            "crc32(string(doc_id)) % 3 != 1"
        )
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_data, stored_documents, tmp_path
):
    masked_lang = F.when(F.expr("crc32(string(doc_id)) % 3 = 1"), "xx").otherwise(
        F.col("lang")
    )
    docs = jobs.read_table(spark, medium_data, "documents").withColumn(
        "lang", masked_lang
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = collect_by_doc_id(jobs.languages(spark, str(tmp_path)))
    assert all(
        predictions[row["doc_id"]]["held_out"] == _is_held_out(row)
        for row in stored_documents
    )
    held_out = list(filter(_is_held_out, stored_documents))
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        >= 0.98
    )


def test_rejection_maintains_precision_on_short_texts(spark, model, stored_documents):
    held_out = list(filter(_is_held_out, stored_documents))
    predictions = identify_language(
        documents(spark, [row["text"].split()[0] for row in held_out]), model
    )
    is_correct = np.array(column(predictions, "lang_pred")) == [
        row["lang"] for row in held_out
    ]
    accepted = np.array(column(predictions, "accepted"))
    assert 0.2 < accepted.mean() < 1
    assert is_correct[accepted].mean() >= 0.95 > is_correct[~accepted].mean()


def test_texts_without_letters_are_undetermined_and_unknown_scripts_rejected(
    spark, model
):
    texts = [None, "", "12 ... 🙂 ²", "Это совсем другой язык и алфавит", "中"]
    predictions = collect_by_doc_id(identify_language(documents(spark, texts), model))
    assert [
        (predictions[n]["lang_pred"], predictions[n]["score"]) for n in range(3)
    ] == [("und", 0.0)] * 3
    assert {predictions[3]["lang_pred"], predictions[4]["lang_pred"]} <= set(
        model.languages
    )
    assert not any(row["accepted"] for row in predictions.values())


def test_prediction_uses_full_text_not_prefix(spark, model, stored_documents):
    german, french = (
        " ".join(row["text"] for row in stored_documents if row["lang"] == code)
        for code in ("de", "fr")
    )
    assert column(
        identify_language(documents(spark, [german[:30_000] + french]), model),
        "lang_pred",
    ) == ["fr"]


def test_capped_sample_retains_rare_language_regardless_of_partitioning(spark):
    rows = [(f"the house {n} and the garden", "en") for n in range(3000)] + [
        (f"дом и сад {n}", "ru") for n in range(3)
    ]
    docs = create_dataframe(spark, rows, "text string, lang string")
    config = TrainingConfig(max_rows=40, steps=300)
    models = [
        fit(docs.repartition(num_partitions), config) for num_partitions in (1, 5)
    ]
    assert np.array_equal(models[0].embeddings, models[1].embeddings)
    assert column(
        identify_language(documents(spark, ["сад", "garden"]), models[0]), "lang_pred"
    ) == ["ru", "en"]
