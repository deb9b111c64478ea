import itertools
import random
import re

import pytest

from ledgersift.llm import jobs
from ledgersift.llm.sentence_dedup import SpanSize, remove_repeated_spans
from tests.llm.corpus import (
    collect_by_doc_id,
    column,
    documents,
    random_text,
    sentences,
    words,
)


def _spans(boundaries: list[int], size: SpanSize) -> list[tuple[int, int]]:
    """Return all sentence spans meeting the size thresholds, plus an `enough_bytes` window on each side of every boundary."""
    spans = {
        (start, end)
        for (start_index, start), (end_index, end) in itertools.combinations(
            enumerate(boundaries), 2
        )
        if end - start
        >= (
            size.min_bytes
            if end_index - start_index >= size.sentences
            else size.enough_bytes
        )
    }
    spans |= {
        (start, start + size.enough_bytes)
        for boundary in boundaries
        for start in (boundary, boundary - size.enough_bytes)
    }
    return sorted(
        (start, end) for start, end in spans if start >= 0 and end <= boundaries[-1]
    )


def _reference_sentence_dedup(
    texts: list[list[str]], size: SpanSize
) -> list[list[str]]:
    seen, result = set(), []
    for parts in texts:
        encoded_parts = ["".join(part.split()).encode() for part in parts]
        normalized, boundaries, removed_indices = (
            b"".join(encoded_parts),
            [0, *itertools.accumulate(map(len, encoded_parts))],
            set(),
        )
        for start, end in _spans(boundaries, size):
            if normalized[start:end] in seen:
                removed_indices.update(
                    i
                    for i in range(len(parts))
                    if start <= boundaries[i] and boundaries[i + 1] <= end
                )
            seen.add(normalized[start:end])
        result.append(
            [part for i, part in enumerate(parts) if i not in removed_indices]
        )
    return result


def _assert_exactly_duplicates_removed(
    texts: dict[int, str], result: dict[int, dict], passage_words: int
) -> None:
    """Assert that each removed span starts with previously seen text and each repeat of `passage_words` words overlaps a removed span."""
    corpus, seen, duplicate_count = "", set(), 0
    for doc_id, text in sorted(texts.items()):
        removed_spans = [
            (span["start"], span["end"]) for span in result[doc_id]["removed_spans"]
        ]
        assert all(
            end < start for (_, end), (start, _) in itertools.pairwise(removed_spans)
        )
        for start, end in removed_spans:
            preceding_text = "".join(text[:start].split())
            span_prefix = "".join(text[start:end].split())[: passage_words // 2]
            assert (
                span_prefix in preceding_text + span_prefix[:-1]
                or span_prefix in corpus
            )
        corpus += "".join(text.split())

        word_spans = [match.span() for match in re.finditer(r"\S+", text, re.ASCII)]
        for (start, _), (_, end) in zip(word_spans, word_spans[passage_words - 1 :]):
            if (passage_hash := hash(text[start:end])) in seen:
                duplicate_count += 1
                assert any(
                    span_start < end and start < span_end
                    for span_start, span_end in removed_spans
                )
            seen.add(passage_hash)
    assert duplicate_count


@pytest.mark.parametrize(
    "size", [SpanSize(), SpanSize(2, 1, 1000), SpanSize(4, 30, 60)]
)
def test_sentence_dedup_matches_reference(spark, size):
    rng = random.Random(5)
    endings = [".", "!", "?", '."', ".)", "。"]
    sentence_pool = [
        random_text(seed, rng.choice([1, 1, 3, 8, 30])) + rng.choice(endings)
        for seed in range(9)
    ]
    texts = [rng.choices(sentence_pool, k=rng.randint(0, 12)) for _ in range(150)]
    joined = [
        "".join(part + rng.choice([" ", "  ", "\n", " \n\n"]) for part in parts)
        for parts in texts
    ]
    joined = [rng.choice([text, text.rstrip(), f" {text}"]) for text in joined]
    actual = column(remove_repeated_spans(documents(spark, joined), size), "text")
    assert [text.split() for text in actual] == [
        " ".join(parts).split() for parts in _reference_sentence_dedup(texts, size)
    ]


def test_keeps_only_first_occurrence_of_duplicate_passage(spark):
    passage = sentences(1, 7)
    long_sentence = random_text(2, 55)
    unique = [sentences(seed, 2) for seed in range(10, 18)]
    texts = [
        f"{unique[0]} {passage}\n{long_sentence}",
        f"{unique[1]} {passage} {unique[2]}",
        f"{unique[3]} {passage}\n{unique[4]}",
        f"{unique[5]}\n{long_sentence}",
        f"Yes. No. Thanks. {unique[6]}",
        f"Yes. No. Thanks. {unique[7]}",
        passage,
    ]
    result = collect_by_doc_id(remove_repeated_spans(documents(spark, texts)))
    expected = [
        texts[0],
        f"{unique[1]} {unique[2]}",
        f"{unique[3]}\n{unique[4]}",
        unique[5],
        texts[4],
        texts[5],
        "",
    ]
    assert [result[doc_id]["text"] for doc_id in range(len(texts))] == expected
    start = len(unique[1]) + 1
    assert result[1]["removed_spans"] == [
        {"start": start, "end": start + len(passage) + 1}
    ]
    assert [result[doc_id]["n_removed_chars"] for doc_id in (0, 1)] == [
        0,
        len(passage) + 1,
    ]


def test_removes_only_complete_sentences_from_unaligned_passage(spark):
    texts, expected = [], []
    for seed, prefix_words in enumerate(range(1, 45)):
        prefix = random_text(seed, prefix_words)
        sentence = random_text(100 + seed, 6)
        suffix = random_text(200 + seed, 45 - prefix_words)
        unique = [random_text(1000 + 4 * seed + n, 12) for n in range(4)]
        texts += [
            f"{unique[0]} {prefix}. {sentence}. {suffix} {unique[1]}.",
            f"{unique[2]} {prefix}. {sentence}. {suffix} {unique[3]}.",
        ]
        expected += [texts[-2], f"{unique[2]} {prefix}. {suffix} {unique[3]}."]
    assert column(remove_repeated_spans(documents(spark, texts)), "text") == expected


def test_detects_long_duplicates_regardless_of_sentence_boundaries(spark):
    rng = random.Random(8)

    def generate_text(seed, count):
        period_rate = rng.choice([0, 0.02, 0.05, 0.3])
        return " ".join(
            word + "." * (rng.random() < period_rate) for word in words(seed, count)
        )

    passages = [generate_text(seed, rng.choice([50, 51, 90])) for seed in range(150)]
    texts = [
        f"{generate_text(1000 + seed, rng.randint(0, 70))} {passage} {generate_text(2000 + seed, rng.randint(0, 70))}"
        for seed, passage in enumerate(passages * 2)
    ]
    result = collect_by_doc_id(
        remove_repeated_spans(documents(spark, texts), SpanSize(passage_words=50))
    )
    _assert_exactly_duplicates_removed(dict(enumerate(texts)), result, 50)
    for doc_id, passage in enumerate(passages):
        duplicate_id = doc_id + len(passages)
        assert result[doc_id]["text"] == texts[doc_id]
        assert set(texts[duplicate_id].split()) - set(
            result[duplicate_id]["text"].split()
        ) <= set(passage.split())


def test_word_window_dedup_handles_duplicate_sentence_and_edge_cases(spark):
    long_sentence = random_text(1, 400)
    unique = sentences(2, 1)
    texts = [
        long_sentence,
        f"{long_sentence}\n{unique}",
        None,
        "",
        " ",
        "again " * 100_000,
        random_text(3, 49),
    ]
    result = collect_by_doc_id(
        remove_repeated_spans(documents(spark, texts), SpanSize(passage_words=50))
    )
    # The text that repeats one word retains the first occurrence and the 17 after the last window.
    expected = [long_sentence, unique, None, "", " ", "again " * 18, texts[6]]
    assert [result[doc_id]["text"] for doc_id in range(len(texts))] == expected
    assert result[1]["removed_spans"] == [{"start": 0, "end": len(long_sentence) + 1}]


def test_job_removes_long_duplicates_and_preserves_unique_text(
    spark, medium_data, stored_documents
):
    texts = {row["doc_id"]: row["text"] for row in stored_documents}
    result = collect_by_doc_id(jobs.without_repeated_passages(spark, medium_data))
    _assert_exactly_duplicates_removed(texts, result, jobs.PASSAGE_WORDS)
