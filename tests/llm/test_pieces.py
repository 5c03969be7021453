"""Test the transducer-based tokenizer against the SentencePiece library and check encode/decode round trips."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from cellreach.llm import pieces, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import read_table, rows


def make_model_variant(**settings) -> ModelProto:
    """Load the public model and override the given normalizer settings."""
    model = ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL).read_bytes()
    )
    for name, value in settings.items():
        setattr(model.normalizer_spec, name, value)
    return model


def make_reference_processor(model: ModelProto) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.SerializeToString())


def encode(spark, model: pieces.PieceModel, texts) -> list:
    return [ids for _, ids in rows(model.encode(documents(spark, enumerate(texts))))]


@pytest.fixture(scope="module")
def model():
    return pieces.load_model(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def jumbles():
    """Return texts covering the whole vocabulary in random order, plus character runs with tied merge scores."""
    rng = random.Random(0)
    vocab = [entry.piece.replace("▁", " ") for entry in make_model_variant().pieces]
    rng.shuffle(vocab)
    texts = ["".join(vocab[start : start + 16]) for start in range(0, len(vocab), 16)]
    runs = (rng.choices(" \t\n=-.*ae0é𠮷😀", k=8) for _ in range(1_000))
    return texts + [
        "".join(char * rng.choice([1, 1, 2, 3, 7, 19, 40]) for char in run)
        for run in runs
    ]


def test_shortest_path_encoding_matches_bpe_and_round_trips(spark, model, jumbles):
    encoded_df = model.encode(documents(spark, enumerate(jumbles)))
    assert rows(encoded_df) == list(
        enumerate(make_reference_processor(make_model_variant()).encode(jumbles))
    )
    assert rows(model.decode(encoded_df)) == list(enumerate(jumbles))


def test_encodes_long_runs_without_split_points(spark, model):
    rng = random.Random(2)
    runs = [
        "".join(rng.choices(alphabet, k=50_001)) for alphabet in ("ACGT", "etaoins")
    ]
    runs += ["a" * 70_001, " " * 40_003, "-" * 33_000, "на" * 20_000]
    texts = [*runs, f"before {runs[0]} between {runs[2]} after", "short"]
    assert encode(spark, model, texts) == make_reference_processor(
        make_model_variant()
    ).encode(texts)


def load_compatibility_charsmap() -> bytes:
    serialized = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    return NormalizerSpec.FromString(serialized).precompiled_charsmap


@pytest.mark.parametrize(
    "settings",
    [
        {"remove_extra_whitespaces": True},
        {"add_dummy_prefix": False},
        {
            "remove_extra_whitespaces": True,
            "precompiled_charsmap": load_compatibility_charsmap(),
        },
    ],
)
def test_normalizer_variants_match_reference(spark, jumbles, settings):
    variant = make_model_variant(**settings)
    texts = [
        "",
        " ",
        "  a  b ",
        "a▁",
        "ﬁ ①e\u0301\u0323 ｶﾞ\x01\u1100\u1161",
        *jumbles[::10],
    ]
    assert encode(
        spark, pieces.compile_model(variant.SerializeToString()), texts
    ) == make_reference_processor(variant).encode(texts)


def test_unigram_segmentation_has_optimal_score(spark, jumbles):
    unigram = make_model_variant()
    rng = random.Random(1)
    unigram.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for entry in unigram.pieces:
        entry.score = -rng.randint(16, 160) / 16
    processor = make_reference_processor(unigram)
    texts = [*jumbles[::5], "".join(rng.choices("ACGT", k=40_000))]
    actual = encode(spark, pieces.compile_model(unigram.SerializeToString()), texts)
    assert processor.decode(actual) == texts
    assert [sum(map(processor.get_score, ids)) for ids in actual] == [
        sum(map(processor.get_score, ids)) for ids in processor.encode(texts)
    ]


def test_rejects_model_without_byte_fallback():
    variant = make_model_variant()
    variant.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        pieces.compile_model(variant.SerializeToString())


def test_edge_case_rows_and_empty_input(spark, model):
    records = [(None, "<s>"), *enumerate(EDGE_CASE_TEXTS), (8, "a▁b"), (8, "a▁b")]
    processor = make_reference_processor(make_model_variant())
    assert rows(model.encode(documents(spark, records), verify=True)) == [
        (doc_id, None if text is None else processor.encode(text), doc_id != 8)
        for doc_id, text in records
    ]
    assert rows(model.decode(model.encode(documents(spark, [])))) == []


def test_decodes_edge_case_token_ids(spark, model):
    hello_ids = make_reference_processor(make_model_variant()).encode("hello")
    cases = [
        (None, None),
        ([], ""),
        ([1, *hello_ids, 2], "hello"),
        ([*hello_ids, 3 + 0xC3], "hello\ufffd"),
    ]
    cases += [
        ([*hello_ids, unknown_id], "hello ⁇ ") for unknown_id in (0, None, -1, 32_000)
    ]
    encoded_df = spark.createDataFrame(
        enumerate(ids for ids, _ in cases), "doc_id long, token_ids array<long>"
    )
    assert rows(model.decode(encoded_df)) == list(enumerate(text for _, text in cases))


def test_sample_corpus_matches_reference(spark, data_dir):
    texts = dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_table(data_dir, "documents")
        )
    )
    expected = zip(
        texts,
        make_reference_processor(make_model_variant()).encode(list(texts.values())),
    )
    assert rows(queries.sentencepiece_tokens(spark, data_dir)) == [
        (n, ids, True, len(ids)) for n, ids in expected
    ]
