import random
from collections import Counter

from pyspark.sql import functions as F

from bargain_radar.llm import sharding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
)


def assign_shards_by_bytes(docs, max_bytes: int, keys=("doc_id",)):
    return sharding.assign_shards(docs, keys, F.octet_length("text"), max_bytes)


def assert_only_oversized_buckets_were_split(rows, max_bytes: int) -> None:
    bytes_by_prefix = Counter()
    for row in rows:
        for depth in range(len(row.shard) + 1):
            bytes_by_prefix[row.shard[:depth]] += len((row.text or "").encode())
    shards = {row.shard for row in rows}
    for shard in shards:
        assert not any(shard[:depth] in shards for depth in range(len(shard)))
        assert shard == "s" or bytes_by_prefix[shard[:-1]] > max_bytes
        assert (
            bytes_by_prefix[shard] <= max_bytes
            or len({row for row in rows if row.shard == shard}) == 1
        )


def make_corpus(count: int) -> list[str]:
    rng = random.Random(16)
    return [random_text(rng, rng.randint(1, 30)) for _ in range(count)]


def test_shards_respect_size_limit_without_unnecessary_splits(spark):
    texts = [*make_corpus(1500), *EDGE_CASE_TEXTS, "x" * 5000]
    sharded_df = assign_shards_by_bytes(make_documents_df(spark, texts), 600)
    rows = sharded_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    assert max(len(row.shard) for row in rows) > 9
    assert_only_oversized_buckets_were_split(rows, 600)
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()


def test_only_oversized_keys_span_multiple_shards(spark):
    doc_ids = [None if i % 3 == 0 else i % 50 for i in range(300)]
    rows = assign_shards_by_bytes(
        make_documents_df(spark, make_corpus(300), doc_ids), 3000
    ).collect()
    assert_only_oversized_buckets_were_split(rows, 3000)
    shard_count_by_key = Counter(
        doc_id for doc_id, _ in {(row.doc_id, row.shard) for row in rows}
    )
    assert shard_count_by_key.pop(None) > 3
    assert set(shard_count_by_key.values()) == {1}


def test_adding_documents_only_splits_existing_shards(spark):
    before, after = (
        collect_by_doc_id(
            assign_shards_by_bytes(make_documents_df(spark, make_corpus(n)), 5000),
            "shard",
        )
        for n in (200, 300)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())


def test_each_shard_is_one_file_with_all_columns(spark, tmp_path):
    for name, docs in (
        ("some", make_documents_df(spark, make_corpus(200))),
        ("none", make_documents_df(spark, [])),
    ):
        path = str(tmp_path / name)
        schema = sharding.write_shards(
            docs, path, ["doc_id"], F.octet_length("text"), 5000
        )
        stored_df = sharding.read_shards(spark, path, schema)
        assert sorted(stored_df.drop("shard_").collect()) == sorted(docs.collect())
        assert (
            len(stored_df.inputFiles()) == stored_df.select("shard_").distinct().count()
        )
