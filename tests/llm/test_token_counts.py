import random

from pyspark.sql import functions as F

from ledgersift.llm.token_counts import EDITS_SCHEMA, apply_edits, count_tokens
from ledgersift.sources.scratch import materialize
from tests.compare import create_dataframe
from tests.llm.corpus import collect_by_doc_id, column, documents, random_text
from tests.llm.test_bpe import EDGE_CASE_FRAGMENTS


def _apply_edits(counts_df, edits, vocabulary):
    edits_df = create_dataframe(
        counts_df.sparkSession, enumerate(edits), f"doc_id bigint, edits {EDITS_SCHEMA}"
    )
    return materialize(apply_edits(counts_df.join(edits_df, "doc_id"), vocabulary))


def test_stored_trees_remain_consistent_after_random_edits(
    spark, vocabulary, library_encode
):
    rng = random.Random(3)

    def generate_text(max_fragments):
        return "".join(
            rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments))
        )

    texts = [generate_text(rng.choice([3, 60, 600])) for _ in range(400)]
    counts_df = materialize(count_tokens(documents(spark, texts), vocabulary))
    assert column(counts_df, "n_tokens") == [
        len(library_encode(text)) for text in texts
    ]
    for _ in range(4):
        edits = []
        for doc_id, old_text in enumerate(texts):
            starts = sorted(
                {rng.randint(0, len(old_text)) for _ in range(rng.randint(0, 12))}
            )
            max_lengths = [
                end - start for start, end in zip(starts, [*starts[1:], len(old_text)])
            ]
            lengths = [
                min(max_length, rng.choice([0, 1, 2, 90])) for max_length in max_lengths
            ]
            edits.append(
                [
                    (*edit, generate_text(rng.choice([0, 2, 2, 2, 150])))
                    for edit in zip(starts, lengths)
                ]
            )
            for start, length, replacement in reversed(edits[-1]):
                texts[doc_id] = (
                    texts[doc_id][:start]
                    + replacement
                    + texts[doc_id][start + length :]
                )
        counts_df = _apply_edits(counts_df, edits, vocabulary)
        assert column(counts_df, "text") == texts
        assert column(counts_df, "n_tokens") == [
            len(library_encode(text)) for text in texts
        ]
        for sums in (
            sums for tree in column(counts_df, "tree") for sums in tree.values()
        ):
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(sums) // 2)
            )


def test_edit_to_long_text_reencodes_only_nearby_characters(
    spark, vocabulary, library_encode
):
    counts_df = count_tokens(documents(spark, [random_text(1, 100_000)]), vocabulary)
    row = collect_by_doc_id(
        _apply_edits(counts_df, [[(400_000, 3, "change")]], vocabulary)
    )[0]
    assert row["n_tokens"] == len(library_encode(row["text"]))
    assert row["n_recoded_chars"] < 400


def test_handles_null_overlapping_and_out_of_range_edits(
    spark, vocabulary, library_encode
):
    cases = [
        (None, [(5, 2, "new")], "new"),
        ("", None, ""),
        ("abcdef", [None, (None, 2, "x")], "abcdef"),
        ("abcdef", [(2, None, "x"), (2, None, "x"), (4, 1, None)], "abxxcdf"),
        ("abcdef", [(2, 3, "Y"), (1, 3, "X")], "aXYf"),
        ("abcdef", [(-2, 3, "<"), (99, 1, ">"), (3, -5, "|")], "<bc|def>"),
        ("abcdef", [(0, 99, "")], ""),
    ]
    texts, edits, expected = map(list, zip(*cases))
    edited_df = _apply_edits(
        count_tokens(documents(spark, texts), vocabulary), edits, vocabulary
    )
    assert column(edited_df, "text") == expected
    assert column(edited_df, "n_tokens") == [
        len(library_encode(text)) for text in expected
    ]


def test_rebuilds_missing_or_stale_tree(spark, vocabulary, library_encode):
    counts_df = count_tokens(documents(spark, ["old", "old"]), vocabulary)
    stale_df = counts_df.withColumns(
        {
            "text": F.lit(random_text(2, 200)),
            "tree": F.when(F.col("doc_id") == 0, F.col("tree")),
        }
    )
    assert (
        column(_apply_edits(stale_df, [[], []], vocabulary), "n_tokens")
        == [len(library_encode(random_text(2, 200)))] * 2
    )
