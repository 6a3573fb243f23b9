"""Predefined queries that run the training-data operators on a folder of `<table>.parquet` inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar.llm import (
    decontamination,
    licenses,
    neighbours,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from bargain_radar.llm.labels import is_held_out
from bargain_radar.llm.tokens import ID_TYPE
from bargain_radar.sources.scratch import create_scratch_folder

QUERY_SAMPLE_INTERVAL = 20
SHARD_BYTES = 16 * 1024 * 1024

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training labels, excluding the 20% holdout set."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    docs = read_table(spark, folder, "documents")
    return toxicity.train_toxicity(docs, read_training_labels(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = read_table(spark, folder, "documents")
    scores = toxicity.score_toxicity(docs, train_toxicity_model(spark, folder))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return list_pieces(packing.pack_documents(read_table(spark, folder, "documents")))


def list_pieces(windows: DataFrame, with_ids: bool = False) -> DataFrame:
    """Explode packed windows into one row per piece, with the CRC-32 of its stored token ids."""
    bytes_per_id = ID_TYPE.itemsize
    start_byte = F.col("offset") * bytes_per_id + 1
    byte_length = F.col("length") * bytes_per_id
    piece_ids = F.col("token_ids").substr(
        start_byte.cast("int"), byte_length.cast("int")
    )
    return windows.select("sequence_id", "token_ids", F.inline("pieces")).select(
        *("doc_id", "start", "length", F.crc32(piece_ids).alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset"),
        *([piece_ids.alias("token_ids")] if with_ids else []),
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files, read them back, and return each document's position and checksum."""
    path = f"{create_scratch_folder(spark, 'tokens')}/corpus"
    token_files.write_token_files(read_table(spark, folder, "documents"), path)
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest `doc_id` in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses, with the coverage and span of each match."""
    scanned = licenses.scan_licenses(read_table(spark, folder, "documents"))
    license_names = F.array_sort(F.array_distinct("matches.license"))
    return scanned.select("doc_id", license_names.alias("licenses"), "matches")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents contaminated with benchmark text, and list the matched items and positions."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    leaks = decontamination.find_leaks(docs, benchmark)
    return leaks.select("doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's per-view and joint quality scores, and its holdout flag."""
    views = quality.build_document_views(read_table(spark, folder, "documents"))
    model = quality.co_train(views, read_training_labels(spark, folder))
    return quality.score_quality(views, model).withColumn("held_out", is_held_out())


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is a multiple of 20."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.search(neighbours.build_index(vectors), queries)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans that duplicate earlier documents, and return each text and its removed spans."""
    deduped = repeats.remove_duplicate_spans(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    removed_chars = F.aggregate(
        "spans", F.lit(0), lambda total, span: total + span.end - span.start
    )
    return deduped.select(
        "doc_id",
        (F.size("spans") > 0).alias("has_repeats"),
        removed_chars.alias("removed_chars"),
        F.col("spans").alias("removed_spans"),
        "text",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write shards, read them back, and return each document's shard, size and checksum."""
    path = f"{create_scratch_folder(spark, 'shards')}/corpus"
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    docs = read_table(spark, folder, "documents")
    schema = sharding.write_shards(docs, path, ["doc_id"], text_bytes, SHARD_BYTES)
    return sharding.read_shards(spark, path, schema).select(
        "doc_id",
        sharding.SHARD_COLUMN,
        (F.length(sharding.SHARD_COLUMN) - 1).alias("depth"),
        text_bytes.alias("n_bytes"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
