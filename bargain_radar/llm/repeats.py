"""Cross-document paragraph deduplication using MinHash LSH banding.

1. Sketch all `paragraphs` in one pass, and collapse identical documents and identical lines.
2. Join paragraphs that collide in a band back to their texts and verify them: lines by exact
   Jaccard similarity, floating paragraphs by equality.
3. Cluster verified paragraphs with connected components. Each cluster's paragraphs are kept in the
   document with the lowest `doc_id` and removed from all others.

Only hashes and positions are grouped, and any group that a frequent paragraph could skew is split
or salted. Words are compared by their 64-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargain_radar.llm import arrays, banding, paragraphs
from bargain_radar.llm.batches import (
    get_quoted_columns,
    doc_id,
    apply_text_udf,
    join_by_id,
    map_groups,
    repartition_small_corpus,
    make_unique_column_name,
    sanitize_text,
)
from bargain_radar.llm.paragraphs import DedupRule
from bargain_radar.operators.graph import connected_components
from bargain_radar.operators.hot_keys import lookup_join
from bargain_radar.operators.ordered import max_before, scan
from bargain_radar.session import temporary_settings
from bargain_radar.sources.scratch import materialize, materialize_steps

_SPANS_SCHEMA = "doc_id bigint, spans array<struct<start: int, end: int>>"

# Every step materializes its output, so its shuffle files can be cleaned up afterwards.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_duplicate_spans(docs: DataFrame, rule: DedupRule = DedupRule()) -> DataFrame:
    """Return `doc_id` and sorted, disjoint `spans` for documents that duplicate earlier content.

    A span is the character range [`start`, `end`). Duplicates within a single document are ignored,
    as are texts that are null or shorter than a paragraph. Rows with a null `doc_id` are skipped,
    and rows that share a `doc_id` are assumed to have the same text.
    """
    spark = docs.sparkSession
    texts = repartition_small_corpus(
        docs.select(doc_id(), "text").dropna(subset="doc_id")
    )

    def compute_spans() -> DataFrame:
        sketch = apply_text_udf(
            spark, partial(paragraphs.sketch, rule), paragraphs.SKETCH_SCHEMA
        )
        sketches = materialize(
            texts.select("doc_id", sketch.alias("of")).select("doc_id", "of.*")
        )
        duplicate_docs = materialize(
            _find_exact_duplicates(_explode_structs(sketches, "whole"))
        )
        unique_docs = join_by_id(sketches, duplicate_docs.select("doc_id"), "left_anti")
        lines = _explode_structs(unique_docs, "lines")
        distinct_lines = materialize(_deduplicate_lines(lines))
        band_keys = distinct_lines.select(
            "item", "copies", F.explode("keys").alias("key")
        )
        members = materialize_steps(spark, partial(banding.collisions, band_keys))
        candidates = materialize_steps(
            spark, partial(_find_candidates, unique_docs, distinct_lines, members)
        )
        evidence = materialize(_gather_evidence(texts, candidates, rule))

        def compute_duplicate_lines() -> DataFrame:
            line_sets = _explode_structs(evidence, "lines").drop("doc_id")
            edges = banding.find_verified_edges(members, line_sets, rule.similarity)
            return _find_duplicate_lines(
                lines, distinct_lines, connected_components(edges)
            )

        line_spans = materialize_steps(spark, compute_duplicate_lines)
        floating_spans = _find_exact_duplicates(_explode_structs(evidence, "floating"))
        return map_groups(
            duplicate_docs.union(line_spans).union(floating_spans),
            "doc_id",
            _merge_spans,
            _SPANS_SCHEMA,
        )

    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize_steps(spark, compute_spans)


def remove_duplicate_spans(
    docs: DataFrame, rule: DedupRule = DedupRule(), spans_col: str = "spans"
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from `text` and list them in `spans_col`.

    All rows are returned, and whitespace around a span is preserved. Texts without duplicates,
    including nulls, are unchanged.
    """
    duplicate_spans = find_duplicate_spans(docs, rule).withColumnRenamed(
        "spans", spans_col
    )
    docs = docs.drop(spans_col)
    docs_with_spans = join_by_id(docs, duplicate_spans, "left")
    deduped_text = _remove_spans(sanitize_text(), F.col(spans_col))
    text = F.when(F.col(spans_col).isNull(), F.col("text")).otherwise(deduped_text)
    return docs_with_spans.withColumn("text", text).select(
        *get_quoted_columns(docs), F.coalesce(spans_col, F.array()).alias(spans_col)
    )


def deduplicate_text(docs: DataFrame, rule: DedupRule = DedupRule()) -> DataFrame:
    """Remove duplicate spans and drop rows left blank as a result, keeping the input columns."""
    spans_col = make_unique_column_name(docs, "spans")
    should_keep = (F.size(spans_col) == 0) | F.col("text").rlike(r"(?U)\S")
    return (
        remove_duplicate_spans(docs, rule, spans_col)
        .filter(should_keep)
        .drop(spans_col)
    )


def _explode_structs(df: DataFrame, column: str) -> DataFrame:
    return df.select("doc_id", F.inline(column))


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return each distinct line with its count (`copies`) and lowest `doc_id` (`keeper`)."""
    per_line = lines.groupBy("item", "keys")
    return per_line.agg(F.min("doc_id").alias("keeper"), F.count("*").alias("copies"))


def _find_exact_duplicates(occurrences: DataFrame) -> DataFrame:
    """Return the spans whose `item` also occurs in a document with a lower `doc_id`."""
    inverted_id = F.bitwise_not("doc_id")
    with_earliest = scan(
        occurrences,
        ["item"],
        ["doc_id", "start"],
        {"earliest": max_before(inverted_id)},
    )
    return with_earliest.filter(F.col("earliest") > inverted_id).select(
        "doc_id", "start", "end"
    )


def _find_duplicate_lines(
    lines: DataFrame, distinct: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the spans of lines whose duplicate cluster first occurs in an earlier document."""
    clustered = materialize(
        distinct.join(clusters.withColumnRenamed("node", "item"), "item", "left")
        .filter("copies > 1 or label is not null")
        .select("item", "keeper", F.coalesce("label", "item").alias("label"))
    )
    per_cluster = materialize(
        clustered.groupBy("label").agg(F.min("keeper").alias("keeper"))
    )
    canonical_docs = lookup_join(
        clustered.drop("keeper"), per_cluster, ["label"], ["item"]
    ).drop("label")
    with_canonical = lookup_join(
        lines.drop("keys"), materialize(canonical_docs), ["item"], ["doc_id"]
    )
    return with_canonical.filter("doc_id > keeper").select("doc_id", "start", "end")


def _find_candidates(
    sketches: DataFrame, distinct: DataFrame, members: DataFrame
) -> DataFrame:
    """Collect each document's colliding lines (`items`) and colliding floating runs (`firsts`)."""
    floating = banding.filter_colliding_keys(
        _explode_structs(sketches, "floating"), ["doc_id", "first"]
    ).drop("key")
    lines = distinct.join(members, "item", "left_semi").selectExpr(
        "keeper as doc_id", "item"
    )
    return (
        floating.unionByName(lines, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.collect_set("item").alias("items"), F.collect_set("first").alias("firsts")
        )
    )


def _gather_evidence(
    texts: DataFrame, candidates: DataFrame, rule: DedupRule
) -> DataFrame:
    evidence_fn = partial(paragraphs.evidence, rule)
    candidate_cols = F.col("items"), F.col("firsts")
    evidence = apply_text_udf(
        texts.sparkSession, evidence_fn, paragraphs.EVIDENCE_SCHEMA, *candidate_cols
    ).alias("of")
    return (
        join_by_id(texts, candidates, "inner")
        .select("doc_id", evidence)
        .select("doc_id", "of.*")
    )


def _merge_spans(removals: pa.RecordBatch) -> pa.RecordBatch:
    doc_ids = removals["doc_id"].to_numpy()
    is_first = arrays.mark_run_starts(doc_ids)
    doc_offsets = (is_first.cumsum() - 1) << 32
    starts, ends = (
        np.sort(doc_offsets + removals[bound].to_numpy()) for bound in ("start", "end")
    )
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = starts[np.append(0, gaps + 1)]
    ends = ends[np.append(gaps, -1)]
    spans = arrays.build_struct_array(
        start=starts.astype(np.int32), end=ends.astype(np.int32)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[is_first],
            "spans": arrays.build_list_array(is_first.sum(), starts >> 32, spans),
        }
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    return F.concat_ws(
        "",
        F.zip_with(
            starts, ends, lambda start, end: text.substr(start + 1, end - start)
        ),
    )
