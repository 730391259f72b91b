"""Test the corpus pipeline end to end, and that the built-in queries score every document."""

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docktide.llm import queries
from docktide.llm.tokenization import Tokenizer
from docktide.session import materialize
from tests import builders
from tests.llm import prose


def write_corpus_inputs(spark, data_dir, documents, trusted_ids, benchmark_items):
    tables = {
        "documents": prose.documents(spark, documents).withColumn(
            "n_chars", F.length("text")
        ),
        "labels": builders.table(
            spark, "doc_id bigint, quality int", [(n, 1) for n in trusted_ids]
        ),
        "benchmark": builders.table(
            spark, "item_id bigint, text string", list(enumerate(benchmark_items))
        ),
    }
    for name, df in tables.items():
        prose.with_conflicting_columns(df).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_each_stage_removes_its_target_defect(spark, tmp_path):
    clean_docs = {n: prose.text(n, 100 + n % 90) for n in range(400)}
    benchmark_item = prose.text(1000, 25)
    unique_text = prose.text(1001, 120)
    dirty_docs = {400 + n: prose.generate_low_quality_text(n) for n in range(90)} | {
        490: None,
        491: "",
    }
    dirty_docs |= {
        500: clean_docs[1],
        501: f"{clean_docs[89]} Ka ne.",
        None: clean_docs[3],
    }
    dirty_docs |= {
        502: f"{unique_text} {clean_docs[2]}",
        503: f"{prose.text(1002, 90)} {benchmark_item}",
    }
    rows = [*clean_docs.items(), *dirty_docs.items(), (4, clean_docs[4])]
    data_dir = write_corpus_inputs(
        spark, tmp_path, rows, range(0, 400, 2), [benchmark_item]
    )

    docs_df = source_df = queries.read(spark, data_dir, "documents")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == source_df.dtypes
        counts.append(docs_df.count())
    assert counts == [406, 402, 402, 401]
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    encoded_df = corpus_pipeline.encode(spark, docs_df, data_dir)
    decoded_df = encoded_df.select("doc_id", Tokenizer.load().decode("token_ids"))
    assert dict(decoded_df.collect()) == clean_docs | {502: unique_text}


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_corpus_inputs(spark, tmp_path, [], [], [])
    )
    assert result_df.columns == ["doc_id", "token_ids", "n_tokens", "round_trip"]
    assert result_df.isEmpty()


@pytest.mark.parametrize(
    "query, folds, fold, table, agreement",
    [
        (queries.quality_scores, 4, 2, "labels", "predicted = quality"),
        (queries.toxicity_scores, 5, 0, "labels", "predicted = toxic"),
        (queries.languages, 4, 2, "documents", "lang_pred = lang"),
    ],
)
def test_held_out_accuracy_exceeds_threshold(
    spark, sample_data, query, folds, fold, table, agreement
):
    data_dir = sample_data.replace("sf0.001", "sf0.01")
    result_df = materialize(query(spark, data_dir))
    doc_ids = [
        row.doc_id
        for row in queries.read(spark, data_dir, "documents").select("doc_id").collect()
    ]
    assert sorted(
        result_df.filter("score BETWEEN 0 AND 1").select("doc_id", "held_out").collect()
    ) == [(n, zlib.crc32(str(n).encode()) % folds == fold) for n in sorted(doc_ids)]
    held_out_df = result_df.filter("held_out").join(
        queries.read(spark, data_dir, table), "doc_id"
    )
    assert held_out_df.selectExpr(f"avg(int({agreement}))").first()[0] > 0.9
