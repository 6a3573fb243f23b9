import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bargain_radar.llm import packing, range_coder, token_files
from bargain_radar.llm.queries import list_pieces
from bargain_radar.llm.tokens import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text

TRICKY_PIECES = [*"aZé'sßİ.,!$)<|> \n\t́̌  \x1c7中", "<|endoftext|>", "'ll"]


def read_tokenizer_definition(filename: str = "word_bpe_49k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    typical_texts = [random_text(rng, rng.randint(1, 150)) for _ in range(300)]
    return [*EDGE_CASE_TEXTS, random_text(rng, 9000), *typical_texts, typical_texts[0]]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = Encoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))

    @settings(max_examples=200, deadline=None, database=None)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(TRICKY_PIECES)).map("".join),
            min_size=1,
        )
    )
    def assert_token_ids_match(batch):
        token_ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_token_ids_match()


def test_largest_differencing_matches_textbook_examples():
    def get_partition_loads(num_partitions):
        return sorted(
            load
            for load, _ in packing.partition_balanced([8, 7, 6, 5, 4], num_partitions)
        )

    assert get_partition_loads(2) == [14, 16]
    assert get_partition_loads(3) == [8, 11, 11]


def test_bin_packing_adds_window_on_overflow():
    assert len(packing.bin_pack_windows([6, 6, 6], 10)) == 3


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50)))
def test_bin_packing_assigns_each_item_once_within_capacity(sizes):
    windows = packing.bin_pack_windows(sizes, 50)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in window) <= 50 for window in windows)


@pytest.mark.parametrize("are_awkward", [False, True])
def test_packed_windows_contain_each_token_once_with_low_padding(
    spark, texts, ids_of, are_awkward
):
    texts = ["a " * 260] * 300 if are_awkward else texts
    windows = packing.pack_documents(
        make_documents_df(spark, texts), 512, pool_tokens=10_000
    )
    chunks = list_pieces(windows, with_ids=True).collect()
    tokens_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        assert chunk.doc_tokens == len(ids_of(texts[chunk.doc_id]))
        assert chunk.ids_crc32 == zlib.crc32(chunk.token_ids)
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert tokens_by_doc == dict(enumerate(map(ids_of, texts)))
    assert max(sequence_lengths.values()) <= 512
    assert sum(sequence_lengths.values()) > 0.93 * 512 * len(sequence_lengths)


def test_only_oversized_documents_are_split_within_padding_budget(spark, texts):
    windows = packing.pack_documents(
        make_documents_df(spark, texts), 512, max_padding=0.1
    )
    for chunk in list_pieces(windows).collect():
        assert chunk.length == min(chunk.doc_tokens - chunk.start, 512)


def test_windows_are_padded_unless_their_length_is_a_power_of_two(spark):
    docs = make_documents_df(spark, ["a a a", "a a a a", "a a a a"], ids=[None, 7, 7])
    padded = packing.pad_windows(packing.pack_documents(docs, 6), 6, pad_id=9).collect()
    tails = sorted(
        np.frombuffer(row.token_ids, "<u4")[3:].tolist()[-2:] for row in padded
    )
    assert tails == [[1], [1, 9], [1, 9]]


@pytest.mark.parametrize("count", [0, 1, 2, 33, 4095, 4097, 13_000])
@pytest.mark.parametrize("alphabet", [1, 7, 300_000])
def test_range_coder_round_trip(count, alphabet):
    token_ids = np.random.default_rng(count).integers(
        alphabet, size=count, dtype=np.uint32
    )
    assert np.array_equal(
        range_coder.decode_blocks(range_coder.encode_blocks(token_ids)), token_ids
    )


def test_blocks_decode_independently():
    token_ids = (np.random.default_rng(0).zipf(1.3, 10_000) % 50_000).astype(np.uint32)
    blocks = range_coder.encode_blocks(token_ids)
    assert np.array_equal(range_coder.decode_blocks(blocks[1:2]), token_ids[4096:8192])
    assert np.array_equal(range_coder.decode_blocks(blocks[2:]), token_ids[8192:])


def test_each_context_order_improves_compression():
    def bits_per_token(token_ids):
        return (
            8
            * sum(map(len, range_coder.encode_blocks(np.array(token_ids, np.uint32))))
            / len(token_ids)
        )

    rng = np.random.default_rng(0)
    skewed_ids = rng.choice(16, 4096, p=[0.85] + [0.01] * 15)
    first_order_ids = np.arange(4096) % 16
    second_order_ids = [0, 1]
    while len(second_order_ids) < 4096:
        second_order_ids.append((second_order_ids[-1] + 14 * second_order_ids[-2]) % 17)
    assert 4 < bits_per_token(rng.integers(16, size=4096)) < 4.3
    assert bits_per_token(skewed_ids) < 1.7
    assert bits_per_token(first_order_ids) < 0.3
    assert bits_per_token(second_order_ids) < 1


@pytest.mark.parametrize("place", [0, 4, 6, 9, 700, 1500])
def test_decoding_corrupt_block_raises(place):
    (block,) = range_coder.encode_blocks(
        np.random.default_rng(0).integers(500, size=2000)
    )
    for corrupt_block in (
        block[:place],
        block[:place] + bytes([block[place] ^ 4]) + block[place + 1 :],
    ):
        with pytest.raises(range_coder.CorruptBlockError):
            range_coder.decode_blocks([corrupt_block])


def test_token_files_contain_all_documents_in_order(spark, tmp_path, texts, ids_of):
    doc_ids = [None, *random.Random(2).sample(range(-500, 500), len(texts) - 2)]
    doc_ids.append(doc_ids[texts.index(texts[-1])])
    path = str(tmp_path / "corpus")
    token_files.write_token_files(
        make_documents_df(spark, texts, doc_ids), path, segment_tokens=30_000
    )
    stored_rows = token_files.read_token_files(spark, path).orderBy("start").collect()

    assert [row.doc_id for row in stored_rows] == [None, *sorted(doc_ids[1:])]
    token_counts = [row.n_tokens for row in stored_rows]
    assert [row.start for row in stored_rows] == (
        np.cumsum(token_counts) - token_counts
    ).tolist()
    for row in stored_rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids_of(
            texts[doc_ids.index(row.doc_id)]
        )


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert packing.pack_documents(make_documents_df(spark, [])).count() == 0
    token_files.write_token_files(
        make_documents_df(spark, []), str(tmp_path / "corpus")
    )
    assert token_files.read_token_files(spark, str(tmp_path / "corpus")).count() == 0
