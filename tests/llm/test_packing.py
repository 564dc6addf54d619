"""Tests for tokenizing, chunking and packing against the raw tokenizer and sequential best-fit."""

import bisect
import os
import random
import zlib
from itertools import accumulate, groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from rookledger.llm.jobs import PACKING_VOCABULARY, packing_plan
from rookledger.llm.packing import pack_pieces, build_packed_sequences
from rookledger.llm.token_pieces import tokenize_to_pieces
from rookledger.llm.vocabularies import broadcast_vocabulary
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import in_order, settings, collect_sorted_rows

PIECE_COLUMNS = "doc_id", "piece", "start", "length"


def reference_pieces(rows, capacity, file=PACKING_VOCABULARY):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def check_and_count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, and return their count."""
    count = 0
    for _, rows in groupby(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"),
        lambda row: row[0],
    ):
        _, offsets, lengths = zip(*rows)
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
        count += 1
    return count


def make_pieces_df(spark, lengths):
    return spark.createDataFrame(list(enumerate(lengths)), "n long, length long")


@pytest.mark.parametrize(
    ("file", "by_word"), [(PACKING_VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, file, by_word):
    edge_case_text = (
        "ΟΔΟΣ e\u0301 \u0301a it's 'S a<|endoftext|>b \x85 x\u3000y \x1c 12,5"
    )
    letters_only = (
        f"{prose(4, 2_000)} İstanbul {prose(5, 2_000)} a.b,'s c?! d:<|endoftext|>"
    )
    rows = [
        *edge_case_rows(),
        (1, edge_case_text),
        (2, "a " * 63),
        (3, "a " * 64),
        (4, letters_only),
        (5, ".a"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    pieces_df = tokenize_to_pieces(
        docs_df, broadcast_vocabulary(spark, file), 64, 1, by_word
    )
    assert collect_sorted_rows(pieces_df) == in_order(reference_pieces(rows, 64, file))


@pytest.mark.parametrize(
    "draw",
    [
        pytest.param(lambda rng: rng.randint(1, 256), id="uniform"),
        pytest.param(lambda rng: rng.randint(1, 6), id="tiny"),
        pytest.param(
            lambda rng: rng.choice([100, 100, rng.randint(20, 140)]), id="hot length"
        ),
    ],
)
def test_packing_is_within_one_percent_of_sequential_best_fit(spark, draw):
    rng = random.Random(3)
    lengths = [draw(rng) for _ in range(4_000)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        packed_df = pack_pieces(make_pieces_df(spark, lengths), 256)
    assert collect_sorted_rows(packed_df, "n", "length") == list(enumerate(lengths))
    assert check_and_count_sequences(packed_df, 256) <= 1.01 * best_fit_decreasing(
        lengths, 256
    )


def test_assigns_each_piece_to_best_fitting_sequence(spark):
    packed_df = pack_pieces(make_pieces_df(spark, [6, 7, 8, 2, 3, 4]), 10)
    assert collect_sorted_rows(packed_df, "length", "offset") == [
        (2, 8),
        (3, 7),
        (4, 6),
        (6, 0),
        (7, 0),
        (8, 0),
    ]


def test_handles_duplicates_invalid_lengths_and_conflicting_columns(spark):
    pieces_df = with_conflicting_columns(make_pieces_df(spark, [5, None, 0, 11]))
    packed_df = pack_pieces(pieces_df.union(pieces_df), 10)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    unassigned = [(n, None, None) for n in (1, 1, 2, 2, 3, 3)]
    assert collect_sorted_rows(packed_df, "n", "sequence_id", "offset") == [
        (0, 0, 0),
        (0, 0, 5),
        *unassigned,
    ]
    assert pack_pieces(make_pieces_df(spark, []), 10).collect() == []


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = make_pieces_df(spark, [3 + n % 5 for n in range(200)])
    assert collect_sorted_rows(
        pack_pieces(pieces_df.repartition(7), 10)
    ) == collect_sorted_rows(pack_pieces(pieces_df.coalesce(1), 10))


def test_sequences_concatenate_document_token_ids_in_order(spark):
    rows = [(n, prose(n, 4 + n % 3)) for n in range(30)]
    vocabulary = broadcast_vocabulary(spark, PACKING_VOCABULARY)
    pieces_df = tokenize_to_pieces(documents(spark, rows), vocabulary, 48, 1)
    tokens_by_doc = {
        doc_id: token_bytes for doc_id, *_, token_bytes in reference_pieces(rows, 48)
    }
    for sequence in build_packed_sequences(pieces_df, 48).collect():
        assert sequence.ids == b"".join(
            tokens_by_doc.pop(doc_id) for doc_id in sequence.doc_ids
        )
        assert len(sequence.ids) == 4 * sum(sequence.lengths) <= 4 * 48
    assert not tokens_by_doc


def test_plan_covers_every_token_in_sample_data(spark, sample_dir):
    plan_df = packing_plan(spark, sample_dir)
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1]))
        for piece in reference_pieces(read_sample_texts(sample_dir), 4_096)
    ]
    assert collect_sorted_rows(plan_df, *PIECE_COLUMNS, "ids_crc32") == sorted(expected)
    assert check_and_count_sequences(plan_df, 4_096) <= 1.01 * best_fit_decreasing(
        [piece[3] for piece in expected], 4_096
    )


def test_missing_vocabulary_error_mentions_tokenizer_dir(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        broadcast_vocabulary(spark, "none.json", str(tmp_path))
