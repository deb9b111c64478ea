import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgersift.llm import jobs
from ledgersift.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    align,
    drop_contaminated,
    flag_contaminated,
)
from ledgersift.llm.ragged import Ragged
from tests.compare import create_dataframe
from tests.llm.corpus import (
    collect_by_doc_id,
    column,
    documents,
    perturb_text,
    random_han_text,
    random_text,
    words,
)


def _create_benchmark_df(spark, rows):
    return create_dataframe(spark, rows, "item_id bigint, text string")


def _best_score(item: list, passage: list) -> int:
    prev_row, best = [0] * (len(passage) + 1), 0
    for word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (MATCH if word == passage_word else MISMATCH),
                    prev_row[j + 1] + GAP,
                    row[-1] + GAP,
                )
            )
        prev_row, best = row, max(best, *row)
    return best


def test_alignment_matches_reference_smith_waterman():
    rng = random.Random(2)
    items, passages = (
        [rng.choices([1, 2, 3, 4], k=rng.randint(0, max_len)) for _ in range(400)]
        for max_len in (9, 25)
    )
    alignments = align(*(Ragged.of(pa.array(rows)) for rows in (items, passages)))
    for item, passage, (score, start, end) in zip(items, passages, alignments.T):
        assert (
            score == _best_score(item, passage) == _best_score(item, passage[start:end])
        )


def test_seeded_search_matches_brute_force_alignment(spark):
    items = [random_text(seed, 20 + 5 * seed) for seed in range(8)]
    texts = [
        f"{random_text(100 + seed, 40)} {perturb_text(items[seed % 8], seed, (0, 0.1, 0.25, 0.95)[seed // 8 % 4])} {random_text(900, 9)}"
        for seed in range(96)
    ]
    result = collect_by_doc_id(
        flag_contaminated(
            documents(spark, texts), _create_benchmark_df(spark, enumerate(items))
        )
    )
    for doc_id, text in enumerate(texts):
        item = items[doc_id % 8].split()
        score = _best_score(item, text.split())
        is_contaminated = score >= MATCH * min(len(item) / 2, 13)
        expected = (
            (doc_id % 8, score / (MATCH * len(item))) if is_contaminated else (None, 0)
        )
        assert (result[doc_id]["item_id"], result[doc_id]["similarity"]) == expected
    assert 68 <= sum(row["contaminated"] for row in result.values()) <= 72


def test_drops_frequently_copied_items_and_ignores_common_phrase(spark):
    phrase = "which of the following is true"
    items = [f"{phrase} {random_text(seed, 30)}" for seed in range(2)]
    reworded = " ".join(
        "other" if i % 4 == 3 else word for i, word in enumerate(items[1].split())
    )
    parts = [items[0]] * 300 + [reworded] * 300 + [phrase] * 300
    texts = [
        f"{random_text(10 + seed, 20)} {part} {random_text(5000 + seed, 20)}"
        for seed, part in enumerate(parts)
    ]
    clean_df = drop_contaminated(
        documents(spark, texts), _create_benchmark_df(spark, enumerate(items))
    )
    assert column(clean_df, "doc_id") == list(range(600, 900))


@pytest.mark.parametrize("verbatim_copies", [0, 1])
def test_detects_many_independently_reworded_copies(spark, verbatim_copies):
    item = words(1, 28)

    # Synthetic data: each copy replaces every fourth word with a unique one and has extra edits near the end.
    def reword_item(seed):
        copy = [f"x{seed}y{i}" if i % 4 == 3 else word for i, word in enumerate(item)]
        return " ".join(
            [
                random_text(10 + seed, 3),
                *copy[:12],
                perturb_text(" ".join(copy[12:]), seed, 0.15),
            ]
        )

    texts = [*map(reword_item, range(2000)), *[" ".join(item)] * verbatim_copies]
    scores = [_best_score(item, text.split()) for text in texts]
    expected = [
        score / (MATCH * len(item)) if score >= MATCH * 13 else 0 for score in scores
    ]
    result = flag_contaminated(
        documents(spark, texts), _create_benchmark_df(spark, [(1, " ".join(item))])
    )
    assert 0 < expected.count(0) < 500
    assert column(result, "similarity") == expected


def test_reports_match_offsets_and_handles_edge_case_items(spark):
    item = random_text(1, 20)
    short_item = random_text(2, 5)
    uppercase_item = ", ".join(words(1, 20)).upper()
    texts = [
        f"{random_text(3, 50_000)}\n{uppercase_item}! {item}",
        f"{short_item} {item}",
        " ".join(words(2, 4)),
        "two words",
    ]
    benchmark = _create_benchmark_df(
        spark,
        [
            (9, item),
            (7, item),
            (None, short_item),
            (1, None),
            (2, ""),
            (3, "two words"),
        ],
    )
    result = collect_by_doc_id(
        flag_contaminated(documents(spark, texts), benchmark).drop("text")
    )
    assert list(result[0].values()) == [0, True, 1, 7, 1.0, 50_000, 50_020]
    assert [result[doc_id]["n_items"] for doc_id in (1, 2, 3)] == [2, 0, 0]
    assert drop_contaminated(documents(spark, texts), benchmark.limit(0)).count() == 4


def test_detects_items_in_text_without_spaces(spark):
    item = random_han_text(1, 30)
    copies = [
        item,
        item[:9] + random_han_text(2, 2) + item[10:20] + item[22:],
        item[:6],
    ]
    texts = [
        random_han_text(10 + seed, 40) + copy + random_han_text(20 + seed, 40)
        for seed, copy in enumerate(copies)
    ]
    result = collect_by_doc_id(
        flag_contaminated(
            documents(spark, texts), _create_benchmark_df(spark, [(1, item)])
        ).drop("text")
    )
    assert list(result[0].values()) == [0, True, 1, 1, 1.0, 40, 70]
    assert [result[doc_id]["contaminated"] for doc_id in (1, 2)] == [True, False]


def test_job_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_data, stored_documents
):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text)
        for text in pq.read_table(f"{medium_data}/benchmark.parquet")[
            "text"
        ].to_pylist()
    ]
    texts = [normalize(row["text"]) for row in stored_documents]
    expected = [any(item in text for item in items) for text in texts]
    assert (
        any(expected)
        and column(jobs.contamination(spark, medium_data), "contaminated") == expected
    )
