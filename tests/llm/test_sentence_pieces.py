"""Test lattice tokenization against the SentencePiece library and brute-force segmentation."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from cleanmart.llm import queries, sentence_pieces
from cleanmart.llm.lattice import piece_scores, segment_words
from cleanmart.llm.long_words import segment_long_words
from cleanmart.llm.sentence_pieces import decode_pieces, encode_pieces
from cleanmart.llm.staging import stage
from cleanmart.llm.texts import select_id_and_text
from cleanmart.llm.vocabularies import PieceModel, tokenizer_file
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_sample_texts,
)
from tests.support import to_multiset

EDGE_CASE_TEXTS = [
    " a",
    "a  b   c ",
    " " * 40,
    "=" * 77,
    "x▁y",
    "<s></s><unk><0x41>",
    "});\r\n",
    "𝔘",
]
WITHOUT_SAFE_CUTS = [
    "-" * 100_003,
    " " * 1001 + "x",
    "theinternational" * 99,
    "привет" * 77,
]


@pytest.fixture(scope="module")
def bpe_path():
    return tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def unigram_path(bpe_path, tmp_path_factory):
    """Write a unigram model with the BPE vocabulary and random scores, and return its path."""
    model_proto = model_format.ModelProto.FromString(Path(bpe_path).read_bytes())
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    rng = random.Random(0)
    for piece in model_proto.pieces:
        piece.score = (
            -rng.randint(2**12, 2**14) / 2**10 if piece.type == piece.NORMAL else 0
        )
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(model_proto.SerializeToString())
    return str(path)


def encode_and_decode(spark, rows, model_path, **options):
    """Return each document's ``text``, token ``ids`` and ``decoded`` text."""
    model = PieceModel.load(model_path)
    documents_df = make_documents_df(spark, rows)
    encoded_df = encode_pieces(documents_df, model, **options).join(
        select_id_and_text(documents_df), "doc_id"
    )
    return encoded_df.withColumn("decoded", decode_pieces(col("ids"), model)).collect()


def test_bpe_ids_match_sentencepiece_on_edge_cases(harsh_spark, bpe_path):
    reference = SentencePieceProcessor(model_file=bpe_path)
    rows = [
        *make_edge_case_documents(),
        *enumerate(EDGE_CASE_TEXTS + WITHOUT_SAFE_CUTS, start=100),
    ]
    actual = encode_and_decode(harsh_spark, rows, bpe_path, block_bytes=200_000)
    assert to_multiset((row.doc_id, row.text) for row in actual) == to_multiset(rows)
    for row in actual:
        assert row.decoded == (row.text or "").replace("▁", " ")
        assert row.round_trip == (row.text != "x▁y")
        assert row.ids == reference.encode(row.text or "")


def test_null_ids_and_duplicate_rows_are_all_encoded(spark, bpe_path):
    reference = SentencePieceProcessor(model_file=bpe_path)
    rows = [(None, "a b"), (1, "c")] * 2
    actual = encode_pieces(
        make_documents_df(spark, rows), PieceModel.load(bpe_path)
    ).collect()
    assert to_multiset((r.doc_id, *r.ids) for r in actual) == to_multiset(
        (i, *reference.encode(t)) for i, t in rows
    )


def test_texts_and_word_ids_are_shuffled_as_top_level_columns(
    spark, bpe_path, monkeypatch
):
    df_class = type(spark.range(0))
    shuffled_dtypes = set()
    original_repartition = df_class.repartitionById

    def repartition_spy(df, *args):
        shuffled_dtypes.update(df.dtypes)
        return original_repartition(df, *args)

    monkeypatch.setattr(df_class, "repartitionById", repartition_spy)
    encode_and_decode(spark, [(1, "two words")], bpe_path)
    assert {
        ("text", "string"),
        ("word", "string"),
        ("ids", "array<int>"),
    } <= shuffled_dtypes


def test_bpe_ids_match_sentencepiece_with_random_merge_ranks(spark, bpe_path, tmp_path):
    # With random scores, many merged pieces tie with or outrank their component pieces.
    model_proto = model_format.ModelProto.FromString(Path(bpe_path).read_bytes())
    rng = random.Random(0)
    for piece in model_proto.pieces:
        piece.score = -rng.randint(1, 20)
    (path := tmp_path / "shuffled.model").write_bytes(model_proto.SerializeToString())
    reference = SentencePieceProcessor(model_file=str(path))
    texts = [generate_text(n, 50) + " " * n + "=" * n for n in range(100)]
    for row in encode_and_decode(spark, list(enumerate(texts)), str(path)):
        assert row.ids == reference.encode(row.text)


def test_viterbi_ids_match_sentencepiece(spark, unigram_path):
    reference = SentencePieceProcessor(model_file=unigram_path)
    texts = [generate_text(n, 12) for n in range(100)] + [
        None,
        "",
        "😀 \x00𝔘 漢字\r\n",
        " x▁y<s>",
    ]
    for row in encode_and_decode(spark, list(enumerate(texts)), unigram_path):
        assert row.ids == reference.encode(row.text or "")


def test_viterbi_finds_highest_scoring_segmentation(spark, bpe_path):
    model = PieceModel.load(bpe_path)
    scores = piece_scores(model)

    def score_segmentations(word):
        prefixes = [
            word[:end] for end in range(1, len(word) + 1) if word[:end] in scores
        ]
        return (
            [
                scores[p] + rest
                for p in prefixes
                for rest in score_segmentations(word[len(p) :])
            ]
            if word
            else [0]
        )

    words_df = spark.createDataFrame(
        [(f" {word}",) for word in set(generate_text(1, 200).split())], ["word"]
    )
    for word, ids in segment_words(words_df, model, viterbi=True).collect():
        pieces = [model.surfaces[token_id].decode() for token_id in ids]
        assert "".join(pieces) == word
        assert sum(map(scores.get, pieces)) == pytest.approx(
            max(score_segmentations(word))
        )


@pytest.mark.parametrize("viterbi", [False, True])
def test_long_word_segmentation_matches_lattice(spark, bpe_path, viterbi):
    model = PieceModel.load(bpe_path)
    texts = {
        *generate_text(2, 200).split(),
        *EDGE_CASE_TEXTS,
        *(text[-203:] for text in WITHOUT_SAFE_CUTS),
    }
    words_df = spark.createDataFrame([(text,) for text in texts], ["word"]).repartition(
        2, "word"
    )
    expected = dict(segment_words(words_df, model, viterbi).collect())
    assert dict(segment_long_words(words_df, model, viterbi).collect()) == expected


def test_decodes_empty_special_and_invalid_ids(spark, bpe_path):
    model = PieceModel.load(bpe_path)
    reference = SentencePieceProcessor(model_file=bpe_path)
    hello_ids = reference.encode("hello")
    cases = [
        (None, ""),
        ([], ""),
        ([1, *hello_ids, 2], "hello"),
        ([*hello_ids, 3 + 0xFF], "hello�"),
    ]
    cases += [
        ([*hello_ids, unknown_id], "hello ⁇ ") for unknown_id in (0, None, -1, 32_000)
    ]
    df = spark.createDataFrame(cases, "ids array<int>, expected string")
    assert df.filter(
        ~decode_pieces(col("ids"), model).eqNullSafe(col("expected"))
    ).isEmpty()


def test_handles_empty_table_and_rejects_lossy_model(spark, bpe_path, tmp_path):
    assert encode_and_decode(spark, [], bpe_path) == []
    model_proto = model_format.ModelProto.FromString(Path(bpe_path).read_bytes())
    model_proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(model_proto.SerializeToString())
    with pytest.raises(ValueError, match="lossless"):
        PieceModel.load(str(tmp_path / "lossy.model"))


def test_bpe_ids_match_sentencepiece_on_sample(spark, medium_inputs, bpe_path):
    reference = SentencePieceProcessor(model_file=bpe_path)
    rows = queries.sentence_pieces(spark, medium_inputs).collect()
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
    expected = {
        doc_id: reference.encode(text)
        for doc_id, text in read_sample_texts(medium_inputs).items()
    }
    assert {row.doc_id: row.ids for row in rows} == expected


def test_viterbi_round_trip_on_sample(spark, small_inputs):
    rows = queries.viterbi_pieces(spark, small_inputs).collect()
    assert len(rows) == len(read_sample_texts(small_inputs)) and all(
        row.round_trip for row in rows
    )


def test_documents_are_encoded_in_two_batches(spark, bpe_path, monkeypatch):
    staged_dfs = []

    def stage_spy(*args):
        staged_dfs.append(stage(*args))
        return staged_dfs[-1]

    monkeypatch.setattr(sentence_pieces, "stage", stage_spy)
    rows = [(doc_id, f"text number {doc_id}") for doc_id in range(200)]
    actual = encode_pieces(
        make_documents_df(spark, rows), PieceModel.load(bpe_path)
    ).collect()
    [first_batch_df] = [df for df in staged_dfs if "doc_id" in df.columns]
    assert 70 < first_batch_df.count() < 130
    reference = SentencePieceProcessor(model_file=bpe_path)
    assert sorted(actual) == [
        (doc_id, reference.encode(text), True) for doc_id, text in rows
    ]
