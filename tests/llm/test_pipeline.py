import numpy as np

import corpus_pipeline
from tests.compare import create_dataframe
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    perturb_text,
    random_text,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, library_encode):
    clean = [random_text(seed, 120) for seed in range(8)]
    item = random_text(50, 30)
    footer = random_text(51, 6)
    repeated_lines = "\n".join(random_text(seed, 10) for seed in range(60, 63))
    # (input text, expected output text or None if the document is dropped)
    cases = [
        *((f"{text}\n{footer}", text) for text in clean[:4]),
        ("too short", None),
        ("spam and more spam again " * 20, None),
        (f"{clean[4]}\n{repeated_lines}", f"{clean[4]}\n{repeated_lines}"),
        (f"{repeated_lines}\n{clean[5]}", clean[5]),
        (repeated_lines, None),
        (clean[0], None),
        (f"{clean[1]} with a new ending", None),
        (f"{clean[6]} {perturb_text(item, 1, 0.15)}", None),
        (clean[7], clean[7]),
    ]
    rows = [
        (doc_id, text, "en", "host", len(text))
        for doc_id, (text, _) in enumerate(cases)
    ]
    create_dataframe(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_dataframe(spark, [(1, item)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    result = collect_by_doc_id(corpus_pipeline.run(spark, str(tmp_path)))
    actual = {
        doc_id: np.frombuffer(row["token_ids"], "<u4").tolist()
        for doc_id, row in result.items()
    }
    assert actual == {
        doc_id: library_encode(expected)
        for doc_id, (_, expected) in enumerate(cases)
        if expected
    }


def test_stage_preserves_schema_and_updates_n_chars(spark, small_data):
    texts = ["a\nb\nc", "a\nb\nc\né"]
    docs = create_dataframe(
        spark,
        [(doc_id, text, None, "host", len(text)) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    result = corpus_pipeline.remove_repeated_lines(spark, docs, small_data)
    assert result.dtypes == docs.dtypes
    assert collect_by_doc_id(result)[1] == {
        "doc_id": 1,
        "text": "é",
        "lang": None,
        "source": "host",
        "n_chars": 1,
    }
