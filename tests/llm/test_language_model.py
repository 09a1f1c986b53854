import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickloom.llm import language_model, queries, word_blocks
from clickloom.llm.language_model import LanguageModel, score, train
from clickloom.llm.ngram_trie import CODE_TO_PROBABILITY, quantise
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    sql_result,
    table,
    drop_null_ids,
    split_words,
)
from tests.rows import values

END_TOKEN = ""
TRAINING_ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + seed, generate_text(seed, 60, vocabulary=30)) for seed in range(40)),
]
SCORING_ROWS = [
    *TRAINING_ROWS[::2],
    (200, "unseen w1 w2 words"),
    *((300 + seed, generate_text(seed, 60, 40)) for seed in range(50, 60)),
]


class ReferenceModel:
    """Naive reference implementation of an n-gram model with interpolated absolute discounting."""

    def __init__(
        self,
        texts,
        order,
        rounded=lambda prob: CODE_TO_PROBABILITY[quantise(np.float64(prob))],
    ):
        self.order = order
        self.rounded = rounded
        self.after = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][token] += 1
        self.totals = {
            context: token_counts.total()
            for context, token_counts in self.after.items()
        }

    def events(self, text):
        tokens = [END_TOKEN, *split_words(text), END_TOKEN]
        return [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, context, token):
        token_counts = self.after[context]
        discount = language_model.DISCOUNT
        if not context:
            return (token_counts[token] + 0.5) / (
                self.totals[()] + 0.5 * (len(token_counts) + 1)
            )
        if not token_counts:
            return self.chance(context[1:], token)
        prob = (
            self.rounded((token_counts[token] - discount) / self.totals[context])
            if token_counts[token]
            else 0
        )
        return prob + self.rounded(
            discount * len(token_counts) / self.totals[context]
        ) * self.chance(context[1:], token)

    def row(self, doc_id, text):
        ngrams = self.events(text)
        known_count = sum(self.after[()][token] > 0 for _, token in ngrams)
        base_score = sum(math.log10(self.chance((), token)) for _, token in ngrams)
        return (
            doc_id,
            len(ngrams),
            known_count,
            base_score,
            sum(math.log10(min(self.chance(*ngram), 1)) for ngram in ngrams),
        )


@pytest.mark.parametrize(("order", "tokens_per_trie"), [(2, 10**6), (4, 2_000)])
def test_saved_model_scores_match_reference(
    spark, tmp_path, monkeypatch, order, tokens_per_trie
):
    monkeypatch.setattr(word_blocks, "MAX_SHARD_TASKS", 4)
    train(
        table(spark, TRAINING_ROWS),
        str(tmp_path),
        order,
        tokens_per_trie=tokens_per_trie,
    )
    reference = ReferenceModel(
        [text for _, text in drop_null_ids(TRAINING_ROWS)], order
    )
    scores_df = score(
        table(spark, SCORING_ROWS), LanguageModel.load(spark, str(tmp_path))
    )
    assert_same_rows(
        values(scores_df), [reference.row(*row) for row in drop_null_ids(SCORING_ROWS)]
    )
    with pytest.raises(ValueError, match="already holds files"):
        train(table(spark, TRAINING_ROWS), str(tmp_path))


@pytest.mark.parametrize(
    "context", [(END_TOKEN,), ("w1", "w2"), ("unseen", "w1"), ("w1", "unseen")]
)
def test_reference_probabilities_sum_to_one_within_quantisation_error(context):
    texts = [generate_text(seed, 60, vocabulary=30) for seed in range(40)]
    for reference, tolerance in (
        (ReferenceModel(texts, 3, rounded=float), 1e-12),
        (ReferenceModel(texts, 3), 0.03),
    ):
        total = sum(
            reference.chance(context, token)
            for token in [*reference.after[()], "unseen"]
        )
        assert total == pytest.approx(1, abs=tolerance)


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark):
    model = train(table(spark, []))
    assert values(score(table(spark, [(1, "two words"), (2, None)]), model)) == [
        (1, 3, 0, 0, 0),
        (2, 1, 0, 0, 0),
    ]
    assert values(score(table(spark, []), model)) == []


def test_query_matches_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium_data
):
    scores_df = queries.language_model_scores(spark, medium_data)
    assert_same_rows(
        values(scores_df.drop("score")),
        sql_result(medium_data, queries.UNIGRAM_SCORES_SQL),
    )
    model_score, base_score = (
        scores_df.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert model_score > 0.9 * base_score
