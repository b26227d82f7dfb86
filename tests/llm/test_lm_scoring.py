"""Test language model scores against reference PPM and unigram implementations."""

import math
from collections import Counter, defaultdict

import pytest

from chainwright.llm.lm_scoring import score_documents, train_ppm, train_word_model
from tests.llm.corpus import (
    documents,
    ascii_lower,
    prose,
    add_colliding_columns,
    check_and_drop_colliding_columns,
    words_of,
)

END_SYMBOL = 256
TRAINING_TEXTS = [*(prose(n, 80).title() for n in range(20)), "", None] * 2


class ReferencePpm:
    """Reference PPM model (method C with symbol exclusion) that scores one symbol at a time."""

    def __init__(self, texts, order):
        self.order = order
        self.seen = defaultdict(Counter)
        self.chances = {}
        for context, symbol in (ngram for text in texts for ngram in self.steps(text)):
            for start in range(order + 1):
                self.seen[context[start:]][symbol] += 1

    def steps(self, text):
        symbols = (
            (END_SYMBOL,) * self.order
            + tuple(ascii_lower(text).encode())
            + (END_SYMBOL,)
        )
        return [
            (symbols[n - self.order : n], symbols[n])
            for n in range(self.order, len(symbols))
        ]

    def chance(self, context, symbol):
        prob, excluded = 1.0, set()
        for counts in filter(
            None, (self.seen[context[n:]] for n in range(self.order + 1))
        ):
            total = sum(
                n for other, n in counts.items() if other not in excluded
            ) + len(counts)
            if symbol in counts:
                return prob * counts[symbol] / total
            prob, excluded = prob * len(counts) / total, excluded | counts.keys()
        return prob / (257 - len(excluded))

    def score(self, text):
        return sum(
            n * math.log10(self.chance(*ngram))
            for ngram, n in Counter(self.steps(text)).items()
        )


def test_reference_ppm_probabilities_sum_to_one():
    reference = ReferencePpm([prose(0, 300)], 3)
    for context in (tuple(b"ban"), tuple(b"zzn"), tuple(b"???")):
        assert sum(
            reference.chance(context, symbol) for symbol in range(257)
        ) == pytest.approx(1)


@pytest.mark.parametrize("training", [TRAINING_TEXTS, []])
def test_scores_match_reference_when_most_keys_are_joined(spark, training):
    train_df = documents(spark, training, odd=False)
    docs = add_colliding_columns(
        documents(spark, [*training[:3], prose(99, 50), "zebra " * 9]), "score"
    )
    models = train_ppm(train_df, order=3), train_word_model(train_df)
    rows = check_and_drop_colliding_columns(
        score_documents(docs, *models, head_keys=60)
    )

    reference = ReferencePpm(training, 3)
    counts = Counter(
        token for text in training for token in [*words_of(ascii_lower(text)), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert len(rows) == docs.count() and models[1].train_tokens == counts.total()
    for row in rows:
        token_counts = [
            counts[token] for token in [*words_of(ascii_lower(row["text"])), None]
        ]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in token_counts)
        )
        assert row["score"] == pytest.approx(reference.score(row["text"]))
