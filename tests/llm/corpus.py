"""Helpers for building small test corpora. All words are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ke lu mo ni pa ré so tü vi zo ga he jo fa du wi ñe".split()

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "score",
    "spans",
    "shard",
    "item",
    "start",
    "label",
    "row",
    "address",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Two WORDS",
    "\x00 😀 中文 İ́",
    "<|endoftext|>x.",
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(rng: random.Random, num_words: int) -> str:
    punctuation = rng.choices(["", ",", "."], [8, 1, 1], k=num_words)
    return " ".join(
        word + mark for word, mark in zip(words(rng, num_words), punctuation)
    )


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), count):
        tokens[i] = words(rng, 1)[0]
    return " ".join(tokens)


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build documents with extra, clashing column names. IDs start at 0 unless `ids` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    return docs_df.withColumns(
        dict.fromkeys(("lang", "source", *CLASHING_COLUMNS), F.lit("kept"))
    )


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return {row.doc_id: row[column] for row in df.collect()}


def edit_distances(pattern, text) -> list[int]:
    """Return the minimum edit distance from `pattern` to a substring ending at each text offset."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def find_component_minimums(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    labels = {}
    for root in sorted(nodes):
        queue = [] if root in labels else [root]
        labels.setdefault(root, root)
        for node in queue:
            unvisited = [
                other
                for other in nodes
                if other not in labels and has_edge(node, other)
            ]
            labels.update(dict.fromkeys(unvisited, root))
            queue += unvisited
    return labels
