"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables, and
processes the full output of the previous stage. All stages but the last preserve the input columns.

Null or empty texts are never flagged for toxicity, repeated passages or contamination. They count
as near-duplicates of one another, so one is kept and packed as just the end-of-document token.
Duplicate rows are removed by the second stage. A row without a `doc_id` is evaluated on its text,
but never counts as a duplicate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar.llm import (
    decontamination,
    packing,
    queries,
    repeats,
    simhash,
    toxicity,
)
from bargain_radar.sources.scratch import ScratchFolder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in `sf_dir`."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages duplicated from earlier documents, and update `n_chars` if present."""
    deduped = repeats.deduplicate_text(docs)
    if "n_chars" not in docs.columns:
        return deduped
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per segment with its position and token IDs."""
    return queries.list_pieces(packing.pack_documents(docs), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to scratch space.

    Losing an executor therefore recomputes only part of one stage. At most two stage outputs are
    stored at a time.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = ScratchFolder(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(folder.path)
        if previous_folder is not None:
            previous_folder.free()
        docs = spark.read.schema(result.schema).parquet(folder.path)
        previous_folder = folder
    return docs
