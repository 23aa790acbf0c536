"""Test that packing preserves the tokenizer's token IDs and fills each window with an optimal subset of chunks."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillroll.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    minimum_slack_windows,
    pack_documents,
)
from tillroll.llm.queries import TOKENIZER_FILE, packed_sequences
from tillroll.llm.tokens import Encoder

LENGTHS = st.lists(st.integers(1, 30), max_size=10)


def encode_token_ids(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
    ).tobytes()


def validate_and_measure_padding(chunks, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the padding ratio."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return 1 - sum(chunk.length for chunk in chunks) / (capacity * len(sequences))


@given(LENGTHS, st.integers(0, 70))
@settings(deadline=None)
def test_subset_sum_is_optimal(lengths, capacity):
    selected = solve_subset_sum(Counter(lengths), sorted(set(lengths)), capacity)
    totals = {
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    }
    assert selected <= Counter(lengths) and sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )


@given(LENGTHS, st.integers(1, 5))
@settings(deadline=None)
def test_assigns_each_length_to_exactly_one_window(lengths, copies):
    windows = list(minimum_slack_windows(lengths * copies, 30))
    assert sorted(sum(windows, [])) == sorted(lengths * copies) and all(
        0 < sum(window) <= 30 for window in windows
    )


def test_minimum_slack_outperforms_first_fit_decreasing():
    assert list(minimum_slack_windows([3, 3, 2, 2, 2, 2], 7)) == [[3, 2, 2], [3, 2, 2]]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_dir, name):
    tokenizer_json = (tokenizer_dir / name).read_text(encoding="utf-8")
    rng = Random(1)
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *" \n\t\r\x00\x1c\x85  'stlé1²٣ß中😀.!-",
        "  ",
        " the",
        "'ll",
        "aaaa",
        "<|endoftext|>",
    ]
    for text in (
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)
    ):
        assert encoder.encode(text) == encode_token_ids(tokenizer, text)[:-4], repr(
            text
        )


def test_chunks_preserve_all_document_tokens(spark, byte_bpe, tokenizer):
    rows = [
        *((seed, generate_text(seed, words=seed % 70)) for seed in range(600)),
        *make_edge_case_rows(),
    ]
    packed_df = pack_documents(
        with_conflicting_columns(create_documents_df(spark, rows)),
        byte_bpe,
        capacity=256,
        pool_size=100,
    )
    chunks = packed_df.collect()
    expected = [
        (
            doc_id,
            byte_offset // 4,
            len(ids[byte_offset : byte_offset + 1024]) // 4,
            len(ids) // 4,
            ids[byte_offset : byte_offset + 1024],
        )
        for doc_id, ids in (
            (doc_id, encode_token_ids(tokenizer, text)) for doc_id, text in rows
        )
        for byte_offset in range(0, len(ids), 1024)
    ]
    assert sort_rows(chunk[2:] for chunk in chunks) == sort_rows(expected)
    assert validate_and_measure_padding(chunks, 256) < 0.005


@pytest.mark.parametrize("pool_size", [1, 50, 1000])
def test_max_slack_limits_padding_when_whole_chunks_pack_poorly(
    spark, byte_bpe, tokenizer, pool_size
):
    rows = [
        (doc_id, " the" * 64 if doc_id % 10 else generate_text(doc_id, words=doc_id))
        for doc_id in range(300)
    ]
    docs_df = create_documents_df(spark, rows, partitions=1)
    assert (
        validate_and_measure_padding(
            pack_documents(docs_df, byte_bpe, 128, pool_size=pool_size).collect(), 128
        )
        > 0.25
    )

    chunks = pack_documents(
        docs_df, byte_bpe, 128, pool_size=pool_size, max_slack=2
    ).collect()
    sequence_lengths = Counter()
    ids_by_doc = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (4 * chunk.start, 4 * chunk.length) == (
            len(ids_by_doc[chunk.doc_id]),
            len(chunk.ids),
        )
        ids_by_doc[chunk.doc_id] += chunk.ids
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert ids_by_doc == {
        doc_id: encode_token_ids(tokenizer, text) for doc_id, text in rows
    }
    assert (
        sum(length < 126 for length in sequence_lengths.values()) <= 1
        and validate_and_measure_padding(chunks, 128) < 0.01
    )


def test_max_slack_does_not_split_chunks_that_fit(spark, byte_bpe):
    rows = enumerate(" the" * (length - 1) for length in (3, 3, 2, 2, 2, 2))
    chunks = pack_documents(
        create_documents_df(spark, rows, partitions=1),
        byte_bpe,
        capacity=7,
        max_slack=0,
    ).collect()
    assert len(chunks) == 6 and validate_and_measure_padding(chunks, 7) == 0


def test_assembles_chunks_in_order_with_trailing_padding(spark, byte_bpe, tokenizer):
    packed_df = pack_documents(
        create_documents_df(spark, [(1, "one"), (2, "two three")], 1),
        byte_bpe,
        capacity=7,
    )
    expected_ids = (
        encode_token_ids(tokenizer, "two three")
        + encode_token_ids(tokenizer, "one")
        + np.array([999, 999], "<u4").tobytes()
    )
    assert collect_rows(assemble_sequences(packed_df, capacity=7, pad_id=999)) == [
        (0, expected_ids, [3, 2])
    ]


def test_packing_is_independent_of_row_order_within_partition(spark, byte_bpe):
    rows = [(seed, generate_text(seed % 7, words=20)) for seed in range(40)]
    forward_result, reversed_result = (
        collect_rows(
            pack_documents(create_documents_df(spark, input_rows, 1), byte_bpe, 200)
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result


def test_padding_ratio_is_low_on_sample_data(spark, data_dir, tokenizer):
    sf_dir = data_dir / "sf0.01"
    texts = dict(
        collect_rows(
            spark.read.parquet(str(sf_dir / "documents.parquet")).select(
                "doc_id", "text"
            )
        )
    )
    chunks = packed_sequences(spark, str(sf_dir)).collect()
    assert validate_and_measure_padding(chunks, 2048) < 0.005
    for chunk in chunks[::20]:
        ids = encode_token_ids(tokenizer, texts[chunk.doc_id])
        assert chunk.ids_crc32 == zlib.crc32(
            ids[4 * chunk.start : 4 * (chunk.start + chunk.length)]
        )


def test_no_documents(spark, byte_bpe):
    assert pack_documents(create_documents_df(spark, []), byte_bpe).isEmpty()
