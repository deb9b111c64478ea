import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgersift.functions import key_filter
from ledgersift.llm.kernels import map_slices
from ledgersift.llm.ragged import Ragged
from ledgersift.llm.texts import hash_spans, hash_windows, split_words
from tests.llm.corpus import column, documents


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\0é中 \t\n", max_size=60)), st.integers(1, 4))
def test_window_hashes_are_equal_iff_words_are_equal(texts, width):
    data = Ragged.of(pa.array(["cut off", *texts], pa.string())[1:])
    hashes = hash_windows(hash_spans(data.values, split_words(data)), width)
    tokenized = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    windows = [
        [tuple(words[n : n + width]) for n in range(len(words) - width + 1)]
        for words in tokenized
    ]
    assert hashes.sizes().tolist() == list(map(len, windows))
    flat_windows = [window for row in windows for window in row]
    assert (
        len(set(zip(flat_windows, hashes.values)))
        == len(set(flat_windows))
        == len(set(hashes.values))
    )


def test_map_slices_limits_kernel_input_size(spark):
    def kernel(texts):
        return {"held": [len(Ragged.of(texts).values)] * len(texts)}

    result = map_slices(
        documents(spark, ["x" * 30] * 90),
        kernel,
        ["text"],
        "held int",
        ["doc_id"],
        size=100,
    )
    slice_sizes = column(result, "held")
    assert len(slice_sizes) == 90 and max(slice_sizes) <= 130


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(50_000).select("id", F.xxhash64("id").alias("key"))
    filter_words = key_filter.build(keys.where("id < 5000"), F.col("key"))
    matched_ids = set(
        key_filter.filter_possible_matches(keys, F.col("key"), filter_words)
        .toArrow()["id"]
        .to_pylist()
    )
    assert set(range(5000)) <= matched_ids and len(matched_ids) < 5050
    kernel_mask = key_filter.might_contain(
        key_filter.collect_filter(filter_words),
        keys.toArrow().sort_by("id")["key"].to_numpy(),
    )
    assert set(np.flatnonzero(kernel_mask)) == matched_ids
