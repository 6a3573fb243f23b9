import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bargain_radar.llm import queries
from bargain_radar.llm.__main__ import main
from tests.comparison import values
from tests.llm.corpus import collect_by_doc_id, make_documents_df, random_text


@pytest.fixture(scope="module")
def folder(data_folder) -> str:
    return str(data_folder / "sf0.01")


def test_each_stage_filters_or_transforms_documents(spark, folder):
    rng = random.Random(17)
    passage = random_text(rng, 60)
    original = random_text(rng, 300)
    question = queries.read_table(spark, folder, "benchmark").first().text
    texts = [
        original,
        # Synthetic toxic text.
        "The thble is a worthless idiot and a moron.",
        original.replace(" ", "\n"),
        f"{random_text(rng, 200)} {passage}",
        f"Its own words {passage} and more",
        f"{random_text(rng, 50)} {question}",
        None,
        "",
        original,
    ]
    docs_df = make_documents_df(spark, texts, [*range(8), 0]).withColumn(
        "n_chars", F.length("text")
    )
    input_columns = docs_df.columns
    doc_ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = spark.createDataFrame(
            stage(spark, docs_df, folder).collect(), docs_df.schema
        )
        assert docs_df.columns == input_columns
        doc_ids_per_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_per_stage == [
        [0, 0, 2, 3, 4, 5, 6, 7],
        [0, 3, 4, 5, 6],
        [0, 3, 4, 5, 6],
        [0, 3, 4, 6],
    ]
    assert (
        collect_by_doc_id(docs_df, "text")[4],
        collect_by_doc_id(docs_df, "n_chars")[4],
    ) == ("Its own words  and more", 23)
    assert (
        collect_by_doc_id(corpus_pipeline.pack(spark, docs_df, folder), "doc_tokens")[6]
        == 1
    )


def test_end_to_end_pipeline_packs_most_documents(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    doc_totals = (
        packed_df.groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("packed"))
        .collect()
    )
    assert (
        0.6
        < len(doc_totals) / queries.read_table(spark, folder, "documents").count()
        < 0.9
    )
    assert all(row.packed == row.doc_tokens for row in doc_totals)


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifier_accuracy_on_held_out_labels(spark, folder, query, label):
    predictions_df = query(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    is_correct = (F.col("predicted") == F.col(label)).cast("double")
    assert predictions_df.filter("held_out").agg(F.avg(is_correct)).first()[0] >= 0.95


@pytest.mark.parametrize(
    "query",
    [
        queries.token_file_round_trip,
        queries.simhash_groups,
        queries.license_matches,
        queries.benchmark_leaks,
        queries.texts_without_repeats,
        queries.document_shards,
    ],
)
def test_reports_have_one_row_per_document(spark, folder, query):
    docs_df = queries.read_table(spark, folder, "documents")
    actual_ids = sorted(row.doc_id for row in query(spark, folder).collect())
    assert actual_ids == values(docs_df, "doc_id")


def test_cli_writes_twenty_neighbours_per_query(spark, folder, tmp_path):
    main(["nearest_neighbours", "--tables", folder, "--output", f"{tmp_path}/found"])
    vectors_df = queries.read_table(spark, folder, "embeddings")
    query_ids = values(vectors_df.filter("vec_id % 20 = 0"), "vec_id")
    actual = values(spark.read.parquet(f"{tmp_path}/found"), "query_id", "rank")
    assert actual == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 21)
    ]
