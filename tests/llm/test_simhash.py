import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from bargain_radar.llm import simhash
from bargain_radar.llm.bit_slices import find_pairs_within_radius
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    find_component_minimums,
    replace_random_words,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


@pytest.mark.parametrize("radius", range(5))
def test_bit_slices_find_exact_pairs_within_hamming_radius_per_group(radius):
    rng = random.Random(radius)
    base_fingerprint = rng.getrandbits(64)
    bits = rng.sample(range(64), 10) + [0, 63]
    fingerprints = [
        base_fingerprint ^ sum(1 << bit for bit in bits if rng.random() < 0.2)
        for _ in range(300)
    ]
    offsets = [0, 1, 3, 64, 65, 200, 300]
    pair_batches = find_pairs_within_radius(
        np.array([fingerprint % 2**64 for fingerprint in fingerprints], np.uint64),
        np.array(offsets),
        radius,
    )
    assert sorted(pair for batch in pair_batches for pair in zip(*batch)) == [
        (left, right)
        for start, end in zip(offsets, offsets[1:])
        for left, right in combinations(range(start, end), 2)
        if ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("bucket_rows", [8192, 40])
def test_near_duplicate_groups_match_brute_force(spark, bucket_rows):
    rng = random.Random(3)
    base_text = random_text(rng, 300)
    long_text = random_text(rng, 70_000)
    near_duplicates = [
        replace_random_words(rng, base_text, rng.randint(0, 4)) for _ in range(250)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        base_text.upper(),
        long_text,
        *(random_text(rng, 4) for _ in range(30)),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    labels = find_component_minimums(
        range(len(texts)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2,
    )

    rows = simhash.near_duplicate_groups(
        make_documents_df(spark, texts), bucket_rows=bucket_rows
    ).collect()
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == [
        (doc_id, fingerprint, labels[doc_id])
        for doc_id, fingerprint in enumerate(fingerprints)
    ]


def test_deduplication_keeps_one_document_per_group(spark):
    docs = make_documents_df(
        spark,
        ["a b c", "A  b\nc", "x y", "x y", None, "", "a b c"],
        [5, 3, 8, 8, 1, 2, None],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        3,
        8,
        None,
    ]


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).count() == 0
