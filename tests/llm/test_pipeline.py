import os
from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from clickloom.llm import queries, selection
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, table
from tests.llm.test_jaccard_join import reference_components
from tests.llm.test_packing import reference_chunks, sequence_lengths
from tests.llm.test_toxicity import TOXIC_TEXT, make_example
from tests.rows import values

COLUMNS = "doc_id long, text string, source string"


def test_each_stage_receives_previous_stage_output(spark, medium_data, monkeypatch):
    stage_inputs = []

    def spy_on_stage(stage):
        def wrapper(session, docs_df, sf_dir):
            assert docs_df.dtypes == queries.read_corpus(spark, sf_dir).dtypes
            stage_inputs.append(values(docs_df, "doc_id", "text"))
            return stage(session, docs_df, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, medium_data)

    all_docs, non_toxic, exact_deduped, near_deduped, mixed = stage_inputs
    labels = dict(
        values(queries.read_corpus(spark, medium_data, "labels"), "doc_id", "toxic")
    )
    dropped_by_label = Counter(
        labels.get(doc_id) for doc_id, _ in set(all_docs) - set(non_toxic)
    )
    # With so few labels, the model only learns the toxic terms of the most common language.
    assert (
        dropped_by_label[1] >= 0.6 * sum(labels.values()) and dropped_by_label[0] <= 2
    )
    assert [doc_id for doc_id, _ in exact_deduped] == sorted(
        {ascii_lower(text): doc_id for doc_id, text in non_toxic}.values()
    )
    assert [doc_id for doc_id, _ in near_deduped] == sorted(
        {row[2] for row in reference_components(exact_deduped, 5, 0.8)}
    )
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    assert values(packed_df, "doc_id", "piece") == sorted(
        piece[:2] for piece in reference_chunks(mixed, 4096)
    )
    assert max(sequence_lengths(packed_df)) <= 4096


def test_each_task_uses_at_most_one_python_worker(spark, tmp_path, monkeypatch):
    # Texts and labels are synthetic. No model term matches TOXIC_TEXT, so it goes into the near-duplicate index.
    rows = [(*make_example(seed), "web", int(seed % 8 == 0)) for seed in range(400)]
    rows += [
        (doc_id, TOXIC_TEXT, "web", int(doc_id > 400)) for doc_id in range(400, 410)
    ]
    input_df = table(spark, rows, f"{COLUMNS}, toxic int")
    input_df.select("doc_id", "text", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    input_df.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    original_map_in_arrow = type(input_df).mapInArrow

    def map_in_arrow_spy(df, func, schema):
        def wrapper(batches):
            (
                tmp_path / f"{TaskContext.get().taskAttemptId()}-{os.getpid()}.worker"
            ).touch()
            return func(batches)

        return original_map_in_arrow(df, wrapper, schema)

    monkeypatch.setattr(type(input_df), "mapInArrow", map_in_arrow_spy)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    assert values(packed_df, "doc_id") == [seed for seed in range(400) if seed % 8]
    workers_by_task = Counter(
        marker.name.partition("-")[0] for marker in tmp_path.glob("*.worker")
    )
    assert set(workers_by_task.values()) == {1}


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [0, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 10, 11]),
        ("exact_dedup", [1, 2, 4, 5, 6, 7, 8, 9, 10, 11]),
        ("near_dedup", [0, 1, 2, 3, 5, 6, 7, 8, 9, 10, 11]),
        ("mixing", [3, 4, 5, 5, 6, 7, 8, 9, 10, 11]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, small_data, name, kept):
    for rows, expected_ids in (
        ([(*row, None) for row in EDGE_CASE_ROWS], kept),
        ([], []),
    ):
        docs_df = table(spark, rows, COLUMNS)
        result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_data)
        assert (result_df.dtypes, values(result_df, "doc_id")) == (
            docs_df.dtypes,
            expected_ids,
        )


def test_falls_back_to_join_when_rejected_ids_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(selection, "BROADCAST_IDS", 0)
    docs_df = table(spark, [(1, "a"), (2, "b"), (2, "c"), (3, None)])
    decisions_df = table(
        spark,
        [(1, False), (2, True), (2, False), (3, True)],
        "doc_id long, kept boolean",
    )
    assert values(
        selection.select_kept_documents(docs_df, decisions_df), "doc_id", "text"
    ) == [(2, "c"), (3, None)]
