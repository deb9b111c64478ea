import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgersift.llm import jobs
from ledgersift.llm.class_lm import ClusteringConfig, get_word_classes, fit, score
from ledgersift.llm.word_classes import exchange_gains, class_log_likelihood
from tests.llm.corpus import collect_by_doc_id, column, documents, words

_END = b""
_WORD_CLASSES = [words(seed, 12) for seed in range(3)]


def _tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), _END]


def _generate_grammatical_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(class_words)
        for _ in range(rng.randint(1, 6))
        for class_words in _WORD_CLASSES
    )


@pytest.fixture(scope="module")
def grammar_model(spark):
    return fit(
        documents(spark, list(map(_generate_grammatical_text, range(300)))),
        ClusteringConfig(classes=6),
    )


def test_exchange_gains_match_log_likelihood_deltas():
    rng = np.random.default_rng(1)
    tokens = rng.integers(12, size=500)
    classes = rng.integers(4, size=12)
    next_tokens = np.roll(tokens, -1)

    def count_transitions(assignments):
        return np.bincount(
            assignments[tokens] * 4 + assignments[next_tokens], minlength=16
        ).reshape(4, 4)

    predecessor_counts = np.bincount(
        classes[tokens[(next_tokens == 5) & (tokens != 5)]], minlength=4
    )
    successor_counts = np.bincount(
        classes[next_tokens[(tokens == 5) & (next_tokens != 5)]], minlength=4
    )
    gains = exchange_gains(
        count_transitions(classes),
        classes[5],
        predecessor_counts,
        successor_counts,
        np.sum((tokens == 5) & (next_tokens == 5)),
    )
    log_likelihoods = np.array(
        [
            class_log_likelihood(
                count_transitions(np.where(np.arange(12) == 5, k, classes))
            )
            for k in range(4)
        ]
    )
    assert gains - gains[0] == pytest.approx(log_likelihoods - log_likelihoods[0])


def test_clustering_separates_words_by_grammatical_role(spark, grammar_model):
    learned_classes = [
        set(get_word_classes(class_words, grammar_model))
        for class_words in _WORD_CLASSES
    ]
    assert all(a.isdisjoint(b) for a, b in itertools.combinations(learned_classes, 2))
    text = " ".join(map(_generate_grammatical_text, range(1000, 1005)))
    original_perplexity, reversed_perplexity = column(
        score(documents(spark, [text, " ".join(text.split()[::-1])]), grammar_model),
        "perplexity",
    )
    assert original_perplexity < 16 and reversed_perplexity > 500


def test_scores_combine_class_transitions_and_smoothed_emissions(spark, grammar_model):
    vocabulary = [word for class_words in _WORD_CLASSES for word in class_words]
    token_to_class = dict(
        zip(
            map(str.encode, [*vocabulary, "unseen"]),
            get_word_classes([*vocabulary, "unseen"], grammar_model),
        )
    )
    token_to_class[_END] = 0
    train_tokens = [
        _END,
        *(
            token
            for seed in range(300)
            for token in _tokens(_generate_grammatical_text(seed))
        ),
    ]
    token_counts = Counter(train_tokens[1:])
    class_counts = Counter(map(token_to_class.get, train_tokens[1:]))
    transition_counts = Counter(
        itertools.pairwise(map(token_to_class.get, train_tokens))
    )
    class_vocab_sizes = Counter(map(token_to_class.get, token_counts))

    def bigram_probability(previous_token, token):
        a = token_to_class[previous_token]
        b = token_to_class[token]
        emission = (
            1
            if token == _END
            else (token_counts[token] + 1)
            / (class_counts[b] + class_vocab_sizes[b] + 1)
        )
        return (transition_counts[a, b] + 0.5) / (class_counts[a] + 0.5 * 7) * emission

    texts = [
        None,
        "",
        _generate_grammatical_text(999),
        f"UNSEEN {_generate_grammatical_text(998)} unseen",
    ]
    expected = [
        sum(
            math.log10(bigram_probability(*bigram))
            for bigram in itertools.pairwise([_END, *_tokens(t)])
        )
        for t in texts
    ]
    assert column(
        score(documents(spark, texts), grammar_model), "score"
    ) == pytest.approx(expected)


def test_join_and_broadcast_of_rare_words_give_same_scores(spark, small_data):
    docs_df = jobs.read_table(spark, small_data, "documents")
    models = [
        fit(docs_df.repartition(n), ClusteringConfig(8, 50, 1, limit))
        for n, limit in ((1, 200), (4, 1 << 20))
    ]
    assert len(models[0].frequent.value) <= 200 < len(models[1].frequent.value)
    join_scores, broadcast_scores = (
        collect_by_doc_id(score(docs_df, model)) for model in models
    )
    assert all(
        row == pytest.approx(broadcast_scores[doc_id])
        for doc_id, row in join_scores.items()
    )


def test_fluency_scores_have_exact_counts_and_beat_unigram_baseline_on_held_out_docs(
    spark, medium_data, stored_documents
):
    held_out_ids = {
        row["doc_id"]
        for row in stored_documents
        if zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2
    }
    token_counts = Counter(
        t
        for row in stored_documents
        if row["doc_id"] not in held_out_ids
        for t in _tokens(row["text"])
    )
    total_tokens = token_counts.total()
    result = collect_by_doc_id(jobs.fluency_scores(spark, medium_data))
    for row in stored_documents:
        tokens, doc_id = _tokens(row["text"]), row["doc_id"]
        unigram_score = sum(
            math.log10(
                (token_counts[token] + 1) / (total_tokens + len(token_counts) + 1)
            )
            for token in tokens
        )
        expected = [
            doc_id,
            doc_id in held_out_ids,
            len(tokens),
            sum(token in token_counts for token in tokens),
            total_tokens,
        ]
        assert list(result[doc_id].values())[:6] == [
            *expected,
            pytest.approx(unigram_score, rel=1e-12),
        ]
    log_likelihood_gain = sum(
        result[doc_id]["score"] - result[doc_id]["base_score"]
        for doc_id in held_out_ids
    )
    assert (
        log_likelihood_gain / sum(result[doc_id]["n_tokens"] for doc_id in held_out_ids)
        > 0.2
    )
