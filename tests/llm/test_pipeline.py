"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from cardsieve.scratch import materialize
from tests.llm.conftest import CONFLICTING_COLUMNS
from tests.llm.corpus import documents, apply_random_edits, junk, prose


def write_input_dataset(input_dir, docs, labels: list[tuple[int, int]]) -> str:
    docs.write.parquet(str(input_dir / "documents.parquet"))
    docs.sparkSession.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(input_dir / "labels.parquet")
    )
    return str(input_dir)


def test_each_stage_produces_expected_output(spark, tmp_path, library_ids):
    spam = [prose(seed).replace(" ", " casino ", 60) for seed in range(60, 100)]
    texts = [
        *map(prose, range(60)),
        *spam,
        *map(junk, range(100, 110)),
        None,
        "",
        prose(0),
        apply_random_edits(prose(1), 2, 0),
    ]
    texts[2] += " Write to a.b@example.com today."
    docs = documents(spark, [*texts, texts[3]], [*range(len(texts)), 3]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit(7))
    )
    input_dir = write_input_dataset(
        tmp_path, docs, [(doc_id, int(doc_id < 60)) for doc_id in range(110)]
    )

    ids_by_stage, results = [], []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, input_dir), name)
        )
        ids_by_stage.append(sorted(row.doc_id for row in results[-1].collect()))
    duplicate_ids = [3, 112, 113]
    assert ids_by_stage == [
        sorted([*duplicate_ids, *range(100)]),
        sorted([*duplicate_ids, *range(60)]),
        *[list(range(60))] * 3,
    ]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    redacted_by_id = {row.doc_id: row for row in results[-2].collect()}
    assert {doc_id: row.text for doc_id, row in redacted_by_id.items()} == {
        doc_id: text.replace("a.b@example.com", "[EMAIL]")
        for doc_id, text in enumerate(texts[:60])
    }
    assert all(row.n_chars == len(row.text) for row in redacted_by_id.values())
    assert all(
        row.n_tokens == len(library_ids(redacted_by_id[row.doc_id].text)) + 1
        for row in results[-1].collect()
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path, no_docs):
    assert (
        corpus_pipeline.run(spark, write_input_dataset(tmp_path, no_docs, [])).collect()
        == []
    )
