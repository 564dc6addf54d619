"""Test batched Viterbi encoding against the SentencePiece encoder and brute-force segmentation."""

import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from rookledger.llm import sentence_pieces
from rookledger.llm.jobs import SENTENCEPIECE_MODEL, sentencepiece_ids
from rookledger.llm.sentence_pieces import SentencePieceCodec, decode_ids, encode_texts
from rookledger.llm.viterbi import UNKNOWN, Segmenter
from rookledger.llm.vocabularies import WordEncodingCache, broadcast_vocabulary
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import in_order, get_physical_plan, collect_sorted_rows


@cache
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL).read_bytes()


def reference_encoder():
    return SentencePieceProcessor(model_proto=model_file())


def segment(segmenter, words):
    code_points = np.array([ord(char) for char in "".join(words)])
    return segmenter.segment(code_points, np.array([len(word) for word in words]))[
        0
    ].tolist()


def test_ids_match_reference_bpe_on_edge_case_texts():
    rng = random.Random(11)
    encoder = reference_encoder()
    codec = SentencePieceCodec(model_file())
    pieces = encoder.id_to_piece(list(range(259, len(encoder))))

    def random_fragment():
        repeated_chars = rng.choice(" \n-=*a0é😀\U0001f9ff") * rng.randint(1, 40)
        return rng.choice(
            [rng.choice(pieces), rng.choice(pieces[:300]), repeated_chars]
        )

    texts = [
        "".join(random_fragment() for _ in range(rng.randint(0, 12)))
        for _ in range(4_000)
    ]
    texts += ["<s> <0x41> <unk>", "ab" * 511, " a" + " " * 3_000 + "b"]
    segmenter = codec.segmenter(by_merges=True)
    word_cache = WordEncodingCache(lambda words: codec.encode_words(words, segmenter))
    for batch in (texts[:1_000], texts, texts[-5:]):
        assert word_cache.encode(
            *codec.words(pa.array(batch))
        ).to_pylist() == encoder.encode(batch)


class NoEncoderStub(SentencePieceProcessor):
    encode = Encode = None


def test_long_texts_without_spaces_use_viterbi_search(monkeypatch):
    rng = random.Random(13)
    texts = [
        "".join(rng.choices("天地人中国的一是不了，。\n龘", k=5_000)),
        "".join(rng.choices("acgt", k=300_000)),
        "".join(rng.choice("=-*a") * rng.randint(1, 900) for _ in range(40)),
        "=" * 150_000,
        "the" * 2_000 + " " * 1_500 + "end",
        *("a" * size for size in (254, 255, 256, 511, 512)),
    ]
    monkeypatch.setattr(sentence_pieces, "SentencePieceProcessor", NoEncoderStub)
    codec = SentencePieceCodec(model_file())
    monkeypatch.undo()
    segmenter = codec.segmenter(by_merges=True)
    word_cache = WordEncodingCache(lambda words: codec.encode_words(words, segmenter))
    assert word_cache.encode(
        *codec.words(pa.array(texts))
    ).to_pylist() == reference_encoder().encode(texts)


def test_unigram_segmentation_of_long_word_maximizes_score():
    pieces = ["a", "b", "aaa", "ab", "bab"]
    scores = [-5, -4, -6, -7, -8]
    segmenter = Segmenter(pieces, scores, by_merges=False)
    for word in ["a" * 2_002, "".join(random.Random(14).choices("aab", k=3_000))]:
        best_scores = [0]
        for end in range(1, len(word) + 1):
            matching_ids = (
                n for n, piece in enumerate(pieces) if word.endswith(piece, 0, end)
            )
            best_scores.append(
                max(best_scores[end - len(pieces[n])] + scores[n] for n in matching_ids)
            )
        ids = segment(segmenter, [word])
        assert (
            "".join(pieces[n] for n in ids) == word
            and sum(scores[n] for n in ids) == best_scores[-1]
        )


def test_unigram_segmentation_maximizes_score():
    rng = random.Random(12)
    random_pieces = {
        "".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)
    }
    pieces = ["a", "b", "c", *sorted(random_pieces)]
    scores = [-rng.randint(1, 2**30) for _ in pieces]

    def best_score(word):
        matching_ids = (n for n, piece in enumerate(pieces) if word.startswith(piece))
        return (
            max(scores[n] + best_score(word[len(pieces[n]) :]) for n in matching_ids)
            if word
            else 0
        )

    words = ["".join(rng.choices("abc", k=rng.randint(0, 11))) for _ in range(300)]
    segmenter = Segmenter(pieces, scores, by_merges=False)
    ids = segment(segmenter, words)
    assert "".join(pieces[n] for n in ids) == "".join(words)
    assert sum(scores[n] for n in ids) == sum(map(best_score, words))
    assert segment(segmenter, ["axb"]) == [0, UNKNOWN, 1]


def test_rejects_scores_with_invalid_merge_order():
    with pytest.raises(ValueError, match="outranks"):
        Segmenter(["a", "aa", "aaa"], [-3, -2, -1], by_merges=True)


def test_edge_case_rows_round_trip(spark):
    model = broadcast_vocabulary(spark, SENTENCEPIECE_MODEL)
    encoder = reference_encoder()
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, edge_case_rows())), model
    )
    decoded_df = decode_ids(encoded_df.drop("text"), model)
    expected = [
        (doc_id, text or "", encoder.encode(text or ""))
        for doc_id, text in edge_case_rows()
    ]
    assert collect_sorted_rows(decoded_df, "doc_id", "text", "ids") == in_order(
        expected
    )
    assert decode_ids(encode_texts(documents(spark, []), model), model).collect() == []


def test_decodes_special_null_and_out_of_range_ids(spark):
    encoder = reference_encoder()
    valid_sequences = [[], [1], [1, 264, 264, 2], [35, 264], [0, 264], [200, 300], [2]]
    rows = [*enumerate([*valid_sequences, None, [None, -5, 10**6]])]
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "n int, ids array<int>").coalesce(1),
        broadcast_vocabulary(spark, SENTENCEPIECE_MODEL),
    )
    expected = [
        encoder.decode(ids) if ids else "" for ids in [*valid_sequences, [], [0, 0, 0]]
    ]
    assert collect_sorted_rows(decoded_df, "n", "text") == list(enumerate(expected))


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    encoder = reference_encoder()
    result_df = sentencepiece_ids(spark, sample_dir)
    encoded = [
        (doc_id, encoder.encode(text)) for doc_id, text in read_sample_texts(sample_dir)
    ]
    assert collect_sorted_rows(result_df) == sorted(
        (doc_id, len(ids), ids, True) for doc_id, ids in encoded
    )
    assert "Exchange" not in get_physical_plan(result_df)
