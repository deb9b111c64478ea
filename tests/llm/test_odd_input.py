"""Test every operator and stage with nulls, very long texts, duplicate rows, column name conflicts and empty input."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgersift.llm import (
    bpe,
    class_lm,
    decontamination,
    jobs,
    language_id,
    line_dedup,
    near_dedup,
    quality,
    sentence_dedup,
    token_counts,
)
from ledgersift.sources.scratch import materialize
from tests.compare import assert_rows, create_dataframe
from tests.llm.corpus import DOCUMENTS_SCHEMA, random_text, sentences

_TEXT = "\n".join(sentences(seed, 2) for seed in range(4))
_LONG_TEXT = "\n".join(
    f"line {chr(0x4E00 + n // 300)}{chr(0x4E00 + n % 300)} ends." for n in range(60_000)
)
_ROWS = [
    (None, _TEXT, "en", "a", None),
    (1, _TEXT, "en", "a", 1),
    (1, _TEXT, "en", "a", 1),
    (1, random_text(7, 30), "fr", "a", 1),
    (2, None, None, None, None),
    (3, "", "en", "a", 0),
    (4, _LONG_TEXT, "en", None, 0),
    (5, _LONG_TEXT, None, "b", 0),
]
_IDS = [row[0] for row in _ROWS]
_CONFLICTING_COLUMNS = "row doc digest host kept numbers spans content first items score count c0 n_tokens _key_hash a.b".split()


def _count_tokens_after_edits(docs):
    counts_df = token_counts.count_tokens(docs, jobs.read_vocabulary())
    edits = F.array(F.struct(F.lit(0), F.lit(1), F.lit(""))).cast(
        token_counts.EDITS_SCHEMA
    )
    return token_counts.apply_edits(
        counts_df.withColumn("edits", edits), jobs.read_vocabulary()
    )


def _flag_contaminated(docs):
    benchmark = create_dataframe(
        docs.sparkSession, [(1, random_text(7, 30))], "item_id bigint, text string"
    )
    return decontamination.flag_contaminated(docs, benchmark)


# Name -> (operator, predicate on its output, expected predicate value for each row in _ROWS).
_OPERATORS = {
    "token counts": (_count_tokens_after_edits, "n_tokens > 0", "11110011"),
    "sentence dedup": (
        sentence_dedup.remove_repeated_spans,
        "n_removed_chars > 0 and text = ''",
        "10000001",
    ),
    "language": (
        lambda docs: language_id.identify_language(
            docs, language_id.fit(docs, language_id.TrainingConfig(steps=50))
        ),
        "lang_pred = 'und'",
        "00001100",
    ),
    "line dedup": (
        line_dedup.remove_repeated_runs,
        "n_removed_lines > 0 and text = ''",
        "10000001",
    ),
    "quality": (quality.assess, "kept", "11110011"),
    "decontamination": (_flag_contaminated, "contaminated", "00010000"),
    "scoring": (
        lambda docs: class_lm.score(
            docs, class_lm.fit(docs, class_lm.ClusteringConfig(4, 10, 1))
        ),
        "n_tokens = 1 and score < 0",
        "00001100",
    ),
    "near dedup": (near_dedup.duplicate_classes, "is_duplicate", "10000001"),
    "bpe": (
        lambda docs: bpe.encode(docs, jobs.read_vocabulary(), ["doc_id", "n_tokens"]),
        "n_tokens > 0",
        "11110011",
    ),
}

# Document IDs from _ROWS that each stage should retain.
_EXPECTED_RETAINED_IDS = {
    "quality_rules": [None, 1, 1, 1, 4, 5],
    "line_dedup": [1, 1, 1, 2, 3, 4],
    "near_dedup": [1, 1, 2, 3, 4],
    "decontamination": _IDS,
    "bpe_encoding": _IDS,
}


@pytest.fixture(scope="module")
def odd(spark):
    return materialize(
        create_dataframe(spark, _ROWS, DOCUMENTS_SCHEMA).withColumns(
            dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("extra"))
        )
    )


@pytest.fixture(scope="module")
def empty(spark):
    return create_dataframe(spark, [], DOCUMENTS_SCHEMA)


@pytest.mark.parametrize("name", _OPERATORS)
def test_operator_handles_edge_case_rows(odd, name):
    operator, predicate, expected_flags = _OPERATORS[name]
    assert_rows(
        operator(odd).selectExpr("doc_id", predicate),
        zip(_IDS, (flag == "1" for flag in expected_flags)),
    )


@pytest.mark.parametrize("name", _OPERATORS)
def test_operator_returns_no_rows_for_empty_input(empty, name):
    assert _OPERATORS[name][0](empty).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, odd, empty, small_data, name, stage
):
    assert_rows(
        materialize(stage(spark, odd, small_data)).select("doc_id"),
        [(doc_id,) for doc_id in _EXPECTED_RETAINED_IDS[name]],
    )
    assert stage(spark, empty, small_data).collect() == []


def test_text_rewriting_operators_preserve_extra_columns(odd):
    for operator in (
        sentence_dedup.remove_repeated_spans,
        line_dedup.remove_repeated_runs,
        quality.keep_good,
    ):
        result = operator(odd.where("doc_id < 4"))
        assert result.columns[: len(odd.columns)] == odd.columns
        assert_rows(
            result.select(*(f"`{name}`" for name in _CONFLICTING_COLUMNS)).distinct(),
            [("extra",) * len(_CONFLICTING_COLUMNS)],
        )


def test_models_fitted_on_empty_input_return_defaults(odd, empty):
    docs = odd.where("doc_id = 1")
    assert {
        row.lang_pred
        for row in language_id.identify_language(docs, language_id.fit(empty)).collect()
    } == {"und"}
    scores = class_lm.score(
        docs, class_lm.fit(empty, class_lm.ClusteringConfig(rounds=1))
    )
    assert_rows(
        scores.selectExpr("n_known", "train_tokens", "base_score", "score < 0"),
        [(0, 0, 0.0, True)] * 3,
    )


def test_invalid_utf8_decodes_to_replacement_character(spark, vocabulary):
    # The text intentionally contains invalid UTF-8.
    docs = spark.range(1).selectExpr("id as doc_id", "string(x'61FF62') as text")
    assert (
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary).first().decoded.decode()
        == f"a{chr(0xFFFD)}b"
    )
