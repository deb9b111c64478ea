"""Language identification with averaged embeddings of hashed subwords (after Joulin et al., 2016).

Each text is represented by the mean embedding of its words' byte n-grams and classified with a linear
softmax layer. Probabilities are calibrated on held-out rows, and predictions below a confidence
threshold are rejected.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.documents import valid_text
from ledgersift.llm.kernels import SOURCE_ROWS, Columns, map_slices
from ledgersift.llm.ragged import Ragged, sizes_to_offsets
from ledgersift.llm.texts import (
    GOLDEN_GAMMA,
    LETTER,
    bytes_at,
    char_kinds,
    to_lowercase,
)
from ledgersift.operators.skew import skew_join
from ledgersift.sources.scratch import snapshot

UNDETERMINED = "und"

_NGRAM_BYTES = np.array([2, 3, 4])
_SLICE_BYTES = 2 << 20
# One in five sampled texts is held out for calibration.
_NUM_FOLDS = 5
_BATCH_ROWS = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, training and calibration settings for the language model.

    At most `max_rows` distinct labelled texts are sampled by hash, balanced across languages. Each
    contributes `subwords_per_row` subwords spread over its full length, which bounds training memory.
    The acceptance threshold is the probability at which the calibration set reaches
    `target_precision`, with `min_confidence` as a lower bound.
    """

    max_rows: int = 20_000
    subwords_per_row: int = 256
    bucket_bits: int = 17
    dimensions: int = 16
    steps: int = 3_000
    learning_rate: float = 1.0
    target_precision: float = 0.95
    min_confidence: float = 0.7
    seed: int = 0


class _Subwords:
    """Subword features for a batch: the word indices of each text and the hashed n-grams of each distinct word."""

    def __init__(self, column: pa.Array, bucket_bits: int):
        texts = to_lowercase(column)
        is_letter = char_kinds(texts.values) == LETTER
        spans = texts.runs(is_letter)
        encoded = (
            Ragged(texts.values[is_letter], sizes_to_offsets(spans.ends - spans.starts))
            .as_bytes()
            .dictionary_encode()
        )
        self.words = Ragged(encoded.indices.to_numpy().astype(np.intp), spans.offsets)

        padded = Ragged.of(
            pc.binary_join_element_wise(
                b"<", encoded.dictionary.cast(pa.binary()), b">", b""
            )
        )
        starts = np.arange(len(padded.values))
        remaining_bytes = np.repeat(padded.offsets[1:], padded.sizes()) - starts
        ngrams = bytes_at(padded.values, starts[:, None], _NGRAM_BYTES)[
            remaining_bytes[:, None] >= _NGRAM_BYTES
        ]
        buckets = ((ngrams * GOLDEN_GAMMA) >> (64 - bucket_bits)) & (
            (1 << bucket_bits) - 1
        )
        self.grams = Ragged(
            buckets,
            sizes_to_offsets(
                np.maximum(padded.sizes()[:, None] - _NGRAM_BYTES + 1, 0).sum(axis=1)
            ),
        )

    def counts(self) -> np.ndarray:
        """Return the number of subwords in each text."""
        return self.words.sums(self.grams.sizes()[self.words.values])

    def totals(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum `bucket_values` over the subwords of each text."""
        word_totals = self.grams.sums(bucket_values[self.grams.values])
        return self.words.sums(word_totals.astype(np.float64)[self.words.values])

    def draw(self, rows: np.ndarray, num_samples: int) -> np.ndarray:
        """Sample `num_samples` subwords from each text in `rows`, spread evenly over its full length."""
        word_offsets = sizes_to_offsets(self.grams.sizes()[self.words.values])
        fractions = np.arange(num_samples) * (5**0.5 - 1) / 2 % 1
        positions = word_offsets[self.words.offsets[rows], None] + (
            self.counts()[rows, None] * fractions
        ).astype(np.int64)
        word_indices = np.searchsorted(word_offsets, positions, "right") - 1
        return self.grams.values[
            self.grams.offsets[self.words.values[word_indices]]
            + positions
            - word_offsets[word_indices]
        ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size is set by `TrainingConfig`, regardless of corpus size.

    Calibration multiplies the logits of a text with `n` subwords by `sharpness * n / (n + doubt)`,
    since a mean over few subwords is weaker evidence than the same mean over many.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    doubt: float = 0.0
    threshold: float = 1.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and subword count of each text."""
        subwords = _Subwords(texts, len(self.embeddings).bit_length() - 1)
        # The model is linear, so with few languages it is cheaper to apply the output layer first.
        output_first = len(self.languages) < len(self.output)
        tables = (
            self.output.T @ self.embeddings.T if output_first else self.embeddings.T
        )
        counts = subwords.counts()
        means = (
            np.column_stack([subwords.totals(table) for table in tables])
            / np.maximum(counts, 1)[:, None]
        )
        return means if output_first else means @ self.output, counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * counts / np.maximum(counts + self.doubt, 1))[:, None]
        )


def _stratified_sample(docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample about `max_rows` distinct labelled texts, balanced by `lot`, a pseudo-random rank within each language."""
    labelled = docs.select(
        valid_text().alias("text"), F.col("lang").cast("string")
    ).where("lang is not null")
    lang_counts = snapshot(labelled.groupBy("lang").count(), languages=F.count("*"))
    uniform = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    return (
        skew_join(labelled.where("text is not null"), lang_counts.rows, ["lang"])
        .select("text", "lang", (uniform * F.col("count")).alias("lot"))
        .where(F.col("lot") * lang_counts.metrics["languages"] < max_rows)
        .distinct()
    )


def _fit_sgd(
    subwords: np.ndarray, labels: np.ndarray, num_languages: int, config: TrainingConfig
) -> tuple[np.ndarray, ...]:
    """Fit the embeddings and output weights with mini-batch SGD and linear learning rate decay."""
    rng = np.random.default_rng(config.seed)
    # Subwords unseen in training keep a zero embedding, so they do not favour any language.
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    output_weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, num_languages)
    ).astype(np.float32)
    for step in range(config.steps if len(labels) else 0):
        learning_rate = config.learning_rate * (1 - step / config.steps)
        rows = rng.integers(len(labels), size=_BATCH_ROWS)
        # Sample only a few subwords per step so the model also generalises to short texts.
        batch = subwords[
            rows[:, None], rng.integers(subwords.shape[1], size=1 << rng.integers(3, 8))
        ]
        means = embeddings[batch].mean(axis=1)
        errors = _softmax(means @ output_weights)
        errors[np.arange(_BATCH_ROWS), labels[rows]] -= 1
        updates = np.repeat(
            errors @ output_weights.T * (learning_rate / batch.shape[1]),
            batch.shape[1],
            axis=0,
        )
        flat_indices = batch.reshape(-1, 1) * config.dimensions + np.arange(
            config.dimensions
        )
        np.subtract.at(embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
        output_weights -= means.T @ errors * (learning_rate / _BATCH_ROWS)
    return embeddings, output_weights


def _calibrate(
    model: LanguageModel, holdout: pa.Table, config: TrainingConfig
) -> LanguageModel:
    """Fit the logit scaling by maximum likelihood, then choose the threshold for the target precision."""
    if not len(holdout):
        return replace(model, threshold=config.min_confidence)
    logits = Ragged.of(holdout["logits"].combine_chunks()).values.reshape(
        len(holdout), -1
    )
    counts = holdout["count"].to_numpy()
    one_hot = holdout["lang"].to_numpy()[:, None] == np.array(model.languages, object)
    # As in Platt scaling, label smoothing prevents overconfidence when the sample has no errors.
    targets = (one_hot * len(holdout) + 1) / (len(holdout) + len(model.languages))

    def loss(candidate: LanguageModel) -> float:
        return -(
            targets * np.log(candidate.probabilities(logits, counts) + 1e-300)
        ).sum()

    grid = itertools.product(np.geomspace(0.125, 16, 15), (0, 2, 4, 8, 16, 32, 64, 128))
    model = min(
        (
            replace(model, sharpness=scale, doubt=pseudocount)
            for scale, pseudocount in grid
        ),
        key=loss,
    )

    probabilities = model.probabilities(logits, counts)
    scores = probabilities.max(axis=1)
    order = np.argsort(-scores, kind="stable")
    is_correct = one_hot[order, probabilities.argmax(axis=1)[order]]
    valid_cutoffs = np.flatnonzero(
        np.cumsum(is_correct)
        >= config.target_precision * np.arange(1, len(holdout) + 1)
    )
    num_accepted = valid_cutoffs[-1] + 1 if len(valid_cutoffs) else 0
    threshold = (
        np.nextafter(scores[order[num_accepted]], 2)
        if num_accepted < len(holdout)
        else 0
    )
    return replace(model, threshold=max(float(threshold), config.min_confidence))


def fit(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> LanguageModel:
    """Train a model on `text` and `lang`. Executors extract features; SGD runs only on the bounded sample.

    Rows with no language label or no letters are ignored, and duplicate texts count once. If there are
    no usable rows, the model only predicts `und`.
    """

    def sample_subwords(texts: pa.Array) -> Columns:
        subwords = _Subwords(texts, config.bucket_bits)
        rows = np.flatnonzero(subwords.counts())
        sampled = subwords.draw(rows, config.subwords_per_row)
        offsets = np.arange(len(rows) + 1) * config.subwords_per_row
        return {
            SOURCE_ROWS: rows,
            "subwords": Ragged(sampled.ravel(), offsets).as_lists(),
        }

    def collect_sample(df: DataFrame, limit: int) -> pa.Table:
        return df.orderBy("lot", *df.drop("lot").columns).limit(limit).toArrow()

    sample = snapshot(_stratified_sample(docs, config.max_rows))
    # The first few ranks of each language always go to training, so rare languages are still learned.
    is_holdout = (F.pmod(F.hash("text"), F.lit(_NUM_FOLDS)) == 0) & (
        F.col("lot") >= _NUM_FOLDS
    )
    passthrough_cols = ("lang", "lot")
    holdout_size = config.max_rows // _NUM_FOLDS
    examples = map_slices(
        sample.rows.where(~is_holdout),
        sample_subwords,
        ["text"],
        "subwords array<int>",
        passthrough_cols,
    )
    examples = collect_sample(examples, config.max_rows - holdout_size)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    languages = tuple(languages) or (UNDETERMINED,)
    subwords = Ragged.of(examples["subwords"].combine_chunks()).values.reshape(
        -1, config.subwords_per_row
    )
    model = LanguageModel(
        languages, *_fit_sgd(subwords, labels, len(languages), config)
    )

    def compute_logits(texts: pa.Array) -> Columns:
        logits, counts = model.logits(texts)
        return {"logits": list(logits), "count": counts}

    # Full texts are rarely ambiguous, so add a short excerpt of each to calibrate on short inputs too.
    excerpt = F.substring(
        "text",
        (F.length("text") / 2).cast("int"),
        3 + F.pmod(F.length("text"), F.lit(24)),
    )
    holdout = sample.rows.where(is_holdout).withColumn(
        "text", F.explode(F.array("text", excerpt))
    )
    holdout = map_slices(
        holdout,
        compute_logits,
        ["text"],
        "logits array<double>, count bigint",
        passthrough_cols,
    )
    holdout = collect_sample(holdout.where("count > 0"), 2 * holdout_size)
    sample.discard()
    return _calibrate(model, holdout, config)


def identify_language(
    docs: DataFrame, model: LanguageModel, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `passthrough_cols` with the predicted language and confidence for each full `text`.

    `score` is the calibrated probability of `lang_pred`, and `accepted` is true when it meets the
    model's threshold. Ties are broken by language name. Null texts and texts with no letters get `und`
    with score 0. Returns one row per input row, including duplicates. Other input columns are not
    read.
    """

    def predict_batch(texts: pa.Array) -> Columns:
        logits, counts = model.logits(texts)
        probabilities = model.probabilities(logits, counts)
        predictions = np.where(
            counts > 0,
            np.array(model.languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = np.where(predictions == UNDETERMINED, 0.0, probabilities.max(axis=1))
        return {
            "lang_pred": predictions,
            "score": scores,
            "accepted": scores >= model.threshold,
        }

    schema = "lang_pred string, score double, accepted boolean"
    return map_slices(
        docs, predict_batch, [valid_text()], schema, passthrough_cols, _SLICE_BYTES
    )
