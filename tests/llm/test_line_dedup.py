import itertools
import random

import pytest

from ledgersift.llm import jobs, jobs_sql
from ledgersift.llm.line_dedup import remove_repeated_runs
from tests.compare import assert_rows
from tests.llm.corpus import column, documents, random_han_text, random_text


def _brute_force_line_dedup(texts: list[str], min_run: int) -> list[str]:
    """Deduplicate lines by comparing every window of lines against all earlier windows."""
    seen, result = set(), []
    for lines in (text.split("\n") for text in texts):
        nonblank_indices, removed_indices = [
            i for i, line in enumerate(lines) if line.strip()
        ], set()
        for start, end in itertools.combinations(range(len(nonblank_indices) + 1), 2):
            run_indices = nonblank_indices[start:end]
            run = tuple(lines[i].strip() for i in run_indices)
            if len(run) >= min_run or len(" ".join(run).split()) >= 50:
                removed_indices.update(run_indices if run in seen else ())
                seen.add(run)
        result.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return result


@pytest.mark.parametrize(
    ("min_run", "gram_lines", "kinds"), [(3, 2, 9), (1, 1, 900), (6, 2, 3), (5, 1, 4)]
)
def test_winnowing_matches_brute_force(spark, min_run, gram_lines, kinds):
    rng = random.Random(min_run)

    def generate_line():
        return rng.choice(["{}", "{}", "{}", " {}\r", "", " "]).format(
            f"line {rng.randrange(kinds)}"
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(0, 25)))
        for _ in range(120)
    ]
    result = remove_repeated_runs(documents(spark, texts), min_run, gram_lines)
    assert column(result, "text") == _brute_force_line_dedup(texts, min_run) != texts


def test_detects_run_whose_fingerprint_first_occurs_in_different_context(spark):
    texts = ["x\na\nb\ny\nb\nc\nz", "a\nb\nc", "new\na\n\nb\nc\nend"]
    result = remove_repeated_runs(documents(spark, texts))
    assert_rows(
        result,
        [(0, texts[0], [], 0), (1, texts[1], [], 0), (2, "new\n\nend", [1, 3, 4], 3)],
    )


def test_removes_one_or_two_line_duplicates_with_at_least_fifty_words(spark):
    long_line = random_text(1, 50)
    short_line = random_text(2, 49).replace(" ", " \t")
    han_line = random_han_text(3, 50)
    long_pair = f"{random_text(4, 25)}\n\n{random_text(5, 25)}"
    short_pair = f"{random_text(6, 25)}\n{random_text(7, 24)}"
    cases = [
        *(
            (text, [])
            for text in (long_line, short_line, han_line, long_pair, short_pair)
        ),
        (long_line, [0]),
        (f"new\n {long_line}\r\nend", [1]),
        (short_line, []),
        (han_line, [0]),
        (long_pair, [0, 2]),
        (short_pair, []),
        (f"{random_text(8, 2000)}\n{random_text(8, 2000)}", [1]),
    ]
    result = remove_repeated_runs(documents(spark, [text for text, _ in cases]))
    assert column(result, "removed_lines") == [removed for _, removed in cases]


@pytest.mark.parametrize("min_run", [3, 5])
def test_matches_brute_force_with_mixed_line_lengths(spark, min_run):
    rng = random.Random(min_run)
    lines = [
        "",
        *(
            random_text(seed, count)
            for seed, count in enumerate((1, 2, 12, 16, 24, 25, 26, 49, 50, 120))
        ),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 8))) for _ in range(200)]
    assert column(
        remove_repeated_runs(documents(spark, texts), min_run), "text"
    ) == _brute_force_line_dedup(texts, min_run)


def test_job_matches_reference_sql(spark, medium_data, run_sql):
    assert_rows(
        jobs.without_repeated_lines(spark, medium_data),
        run_sql(jobs_sql.LINE_DEDUP_SQL),
    )
