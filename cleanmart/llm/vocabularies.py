"""Load the vocabulary files of pretrained tokenizers."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from cleanmart.llm.texts import chunks, select_id_and_text

# Pre-tokenization regex for byte-level BPE. Consuming whitespace in fixed-size chunks does not
# change the matches, but keeps a run of a million spaces from overflowing the regex engine's stack.
BYTE_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{1024}(?=\s\s))*+\s+(?!\S)|\s+"
)

# The symbol that SentencePiece uses to represent a space.
SPACE_MARK = "▁"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    documents: DataFrame, ranks_path: str, pattern: str = BYTE_BPE_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` (zero for null text) using a ``.tiktoken`` vocabulary."""
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(ranks)

    def count_partition_tokens(batches):
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=pattern,
            mergeable_ranks=broadcast_ranks.value,
            special_tokens={},
        )
        for chunk in chunks(batches):
            texts = chunk["text"].fill_null("").to_pylist()
            token_counts = [len(encoding.encode_to_numpy(text)) for text in texts]
            yield pa.record_batch({"doc_id": chunk["doc_id"], "n_tokens": token_counts})

    return select_id_and_text(documents).mapInArrow(
        count_partition_tokens, "doc_id long, n_tokens long"
    )


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model, with plain spaces in place of ``SPACE_MARK``.

    ``pieces`` maps the text of each normal piece to its id and score. ``byte_ids`` are the ids of
    the 256 fallback bytes, and ``surfaces`` are the bytes that each id decodes to.
    """

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    surfaces: list[bytes]
    unknown_id: int
    is_bpe: bool
    adds_prefix: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a unigram or BPE model. It must be lossless: byte fallback and no normalization."""
        proto = model_format.ModelProto.FromString(Path(path).read_bytes())
        piece_types = proto.SentencePiece
        trainer = proto.trainer_spec
        normalizer = proto.normalizer_spec
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or not trainer.byte_fallback
            or trainer.treat_whitespace_as_suffix
            or normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or any(
                piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for piece in proto.pieces
            )
        ):
            raise ValueError(f"{path} is not a plain, lossless unigram or BPE model.")

        pieces, byte_ids, surfaces = {}, [0] * 256, []
        for piece_id, piece in enumerate(proto.pieces):
            if piece.type == piece_types.NORMAL:
                text = piece.piece.replace(SPACE_MARK, " ")
                pieces[text] = (piece_id, piece.score)
                surfaces.append(text.encode())
            elif piece.type == piece_types.BYTE:
                byte_value = int(piece.piece.strip("<>"), 16)
                byte_ids[byte_value] = piece_id
                surfaces.append(bytes([byte_value]))
            else:
                surfaces.append(
                    trainer.unk_surface.encode()
                    if piece.type == piece_types.UNKNOWN
                    else b""
                )
        is_bpe = trainer.model_type == trainer.BPE
        return cls(
            pieces,
            byte_ids,
            surfaces,
            trainer.unk_id,
            is_bpe,
            normalizer.add_dummy_prefix,
        )
