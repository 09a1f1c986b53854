"""Tests for toxicity scoring. The "insults" are synthetic nonsense words."""

import math
import random

import numpy as np
import pytest

from clickloom.llm import queries, toxicity
from clickloom.llm.block_max import BLOCK_SIZE, BlockMaxIndex
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table, drop_null_ids
from tests.rows import values

INSULTS = ["blarg", "frumple", "snizz", "glorp"]
TOXIC_TEXT = " ".join(f"zib{i}" for i in range(40))
LABEL_SCHEMA = "doc_id long, toxic int"


def make_example(seed):
    insults = random.Random(seed).sample(INSULTS, 2) if seed % 8 == 0 else []
    return seed, " ".join([generate_text(seed, 80), *insults])


@pytest.mark.parametrize("seed", range(3))
def test_index_returns_exact_top_k_and_breaks_ties_by_row_number(seed):
    rng = np.random.default_rng(seed)
    vectors = (
        rng.integers(1, 4, (20 * BLOCK_SIZE, 30))
        * (rng.random((20 * BLOCK_SIZE, 30)) < 0.06)
        / 4
    )
    index = BlockMaxIndex(*np.nonzero(vectors), vectors[vectors > 0], term_count=31)
    for query in vectors[:200]:
        dot_products = vectors @ query
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[row] > 0
        ]
        actual, similarities = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        assert (actual.tolist(), similarities.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


def test_scores_edge_cases_and_returns_exact_nearest_neighbours_as_evidence(spark):
    examples = [make_example(seed) for seed in range(100, 500)]
    labels = [(seed, int(seed % 8 == 0)) for seed, _ in examples] + [
        (101, None),
        (None, 1),
        (9_999, 1),
        (104, 0),
    ]
    corpus = [*examples, examples[4], *EDGE_CASE_ROWS]
    model = toxicity.fit(table(spark, corpus), table(spark, labels, LABEL_SCHEMA))
    toxic_rows = [
        (50, "You “BLARG”, you snizzes!"),
        (51, generate_text(1, 30_000) + " glorp blarg"),
        (52, "snizz blarg blarg"),
    ]

    scored_rows = toxicity.score(
        table(spark, EDGE_CASE_ROWS + toxic_rows), model
    ).collect()

    assert sorted(row.doc_id for row in scored_rows) == sorted(
        row[0] for row in drop_null_ids(EDGE_CASE_ROWS + toxic_rows)
    )
    for row in scored_rows:
        assert (
            row.score > 0.8
            if row.doc_id >= 50
            else 0 < row.score < 0.05 and not row.evidence
        )

    def compute_tfidf(text):
        words = [
            next(word for word in INSULTS if word.startswith(term.rstrip("*")))
            for term in model.terms
        ]
        doc_freqs = [
            sum(word in (doc_text or "") for _, doc_text in drop_null_ids(corpus))
            for word in words
        ]
        idf = 1 + np.log((1 + len(drop_null_ids(corpus))) / (1 + np.array(doc_freqs)))
        weights = idf * [
            1 + math.log(text.count(word)) if word in text else 0 for word in words
        ]
        return weights / math.hypot(*weights, toxicity.OTHER_WORDS_WEIGHT)

    cosines = {
        doc_id: compute_tfidf(text) @ compute_tfidf(toxic_rows[2][1])
        for doc_id, text in examples[4::8]
    }
    evidence = next(row.evidence for row in scored_rows if row.doc_id == 52)
    assert [item.cosine for item in evidence] == pytest.approx(
        sorted(cosines.values())[::-1][: toxicity.NEIGHBOURS]
    )
    assert all(
        item.toxic and item.cosine == pytest.approx(cosines[item.doc_id])
        for item in evidence
    )


def test_benign_words_in_duplicated_toxic_text_are_not_learned_as_toxic(spark):
    near_duplicates = [
        (8 * seed, f"{make_example(0)[1]} w{seed}") for seed in range(100, 200)
    ]
    examples = [make_example(seed) for seed in range(400)] + near_duplicates
    labels_df = table(
        spark, [(seed, int(seed % 8 == 0)) for seed, _ in examples], LABEL_SCHEMA
    )
    test_df = table(spark, [make_example(seed) for seed in range(2_000, 2_400)])
    model = toxicity.fit(
        table(spark, examples), labels_df, max_terms=12, max_postings=400
    )
    scored_rows = values(toxicity.score(test_df, model), "doc_id", "score")
    assert len(model.example_ids) < 120
    assert (
        sum((score >= 0.3) != (doc_id % 8 == 0) for doc_id, score in scored_rows) <= 4
    )


@pytest.mark.parametrize("ending", ["", " end{}", " blarg"])
def test_detects_duplicated_toxic_text_with_unique_vocabulary_without_false_positives(
    spark, ending
):
    def make_corpus(start):
        duplicates = [
            (8 * seed, TOXIC_TEXT + ending.format(seed))
            for seed in range(start + 100, start + 300)
        ]
        return [make_example(seed) for seed in range(start, start + 400)] + duplicates

    labels_df = table(
        spark,
        [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in make_corpus(0)],
        LABEL_SCHEMA,
    )
    model = toxicity.fit(table(spark, make_corpus(0)), labels_df)

    scored_rows = toxicity.score(table(spark, make_corpus(5_000)), model).collect()

    assert (
        sum(
            (row.score >= queries.TOXICITY_THRESHOLD) != (row.doc_id % 8 == 0)
            for row in scored_rows
        )
        == 0
    )
    for row in scored_rows[400:]:
        assert row.score > 0.9 and [
            (item.doc_id, item.toxic) for item in row.evidence
        ] == [(800, True)]
    assert model.copies.index.ids.tolist() == [800]


def test_duplicates_are_classified_by_labels_of_nearest_text(spark):
    benign_text = generate_text(9_000, 100)
    mislabelled_text = generate_text(9_001, 100)
    toxic_variant = f"{benign_text} vorp krell"
    duplicates = (
        [(benign_text, 0)] * 60
        + [(toxic_variant, 1)] * 4
        + [(mislabelled_text, 1)]
        + [(mislabelled_text, 0)] * 30
        + [(TOXIC_TEXT, 1)]
    )
    rows = [(*make_example(seed), int(seed % 8 == 0)) for seed in range(400)]
    rows += [(doc_id, *row) for doc_id, row in enumerate(duplicates, 1_000)]
    train_df = table(spark, rows, "doc_id long, text string, toxic int")
    test_df = table(
        spark,
        list(
            enumerate(
                [
                    benign_text,
                    mislabelled_text,
                    toxic_variant,
                    TOXIC_TEXT,
                    f"{benign_text} blarg snizz",
                ]
            )
        ),
    )
    scored_rows = values(
        toxicity.score(test_df, toxicity.fit(train_df, train_df)), "doc_id", "score"
    )
    assert [
        doc_id for doc_id, score in scored_rows if score >= queries.TOXICITY_THRESHOLD
    ] == [2, 3, 4]


def test_large_toxic_vocabulary_is_fully_used_or_raises_over_max_terms(spark):
    vocabularies = [
        [f"{chr(0x4E00 + 110 * vocab_id + word_id)}x" for word_id in range(110)]
        for vocab_id in range(40)
    ]
    rows = [
        (seed, " ".join(random.Random(seed).sample(vocabularies[seed % 40], 110)), 1)
        for seed in range(400)
    ]
    rows += [(seed, f"w{seed}", 0) for seed in range(400, 2_400)]
    train_df = table(spark, rows, "doc_id long, text string, toxic int")
    test_df = table(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(vocabularies)]
    )
    scores = values(toxicity.score(test_df, toxicity.fit(train_df, train_df)), "score")
    assert sum(score > 0.9 for score in scores) == 40
    with pytest.raises(ValueError, match="4400 significant terms"):
        toxicity.fit(train_df, train_df, max_terms=100)


@pytest.mark.parametrize(
    ("labels", "is_toxic"),
    [([], False), ([(1, 0), (2, 0)], False), ([(1, 1), (2, 1)], True)],
)
def test_empty_or_single_class_labels_give_constant_predictions(
    spark, labels, is_toxic
):
    docs_df = table(spark, [(1, "one"), (2, "two"), (3, None)])
    model = toxicity.fit(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert {
        score > 0.5 for score in values(toxicity.score(docs_df, model), "score")
    } == {is_toxic}
    assert values(toxicity.score(table(spark, []), model)) == []


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_data):
    labels_df = queries.read_corpus(spark, large_data, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, large_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    toxic, predicted, scores = np.array(
        values(held_out_df, "toxic", "predicted", "score")
    ).T
    # About 5% of the documents labelled toxic contain no word that distinguishes them from non-toxic ones.
    assert toxic @ predicted >= 0.9 * max(toxic.sum(), predicted.sum())
    assert (
        np.mean((scores - toxic) ** 2) < 0.02
        and abs(scores.mean() - toxic.mean()) < 0.01
    )
