"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.compare import create_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def words(seed: int, count: int) -> list[str]:
    """Generate random words. In practice, different seeds share no word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def sentences(seed: int, count: int) -> str:
    return " ".join(f"{random_text(1000 * seed + n, 8)}." for n in range(count))


def random_han_text(seed: int, count: int) -> str:
    """Generate a string of random Han characters without spaces."""
    return "".join(
        chr(0x4E00 + offset)
        for offset in random.Random(seed).choices(range(3000), k=count)
    )


def perturb_text(text: str, seed: int, edit_rate: float) -> str:
    """Apply a random substitution, deletion or insertion at each word with probability `edit_rate`."""
    rng, result = random.Random(seed), []
    for word in text.split(" "):
        new_word = f"x{rng.getrandbits(40)}"
        result += (
            rng.choice([[new_word], [new_word], [], [word, new_word]])
            if rng.random() < edit_rate
            else [word]
        )
    return " ".join(result)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts with sequential `doc_id` values starting at 0."""
    return create_dataframe(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def collect_by_doc_id(df: DataFrame) -> dict[int | None, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, ordered by `doc_id`."""
    return df.toArrow().sort_by("doc_id")[name].to_pylist()
