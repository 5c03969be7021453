"""SentencePiece encoding and decoding of a corpus, using shortest paths through the model's transducer."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from cellreach.functions.batches import to_list_array
from cellreach.llm.batches import bounded_slices
from cellreach.llm.transducer import (
    SPACE_SYMBOL,
    Lexicon,
    MergeAcceptor,
    Normaliser,
    PathFinder,
)
from cellreach.operators.columns import ensure_parallelism

_FALLBACK_PENALTY = 10.0
_BYTES_PER_BATCH = 2 << 20
_IDS_PER_BATCH = 1 << 20


def _flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _validate_model(model: ModelProto, piece_ids: dict[str, int]) -> None:
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    piece_types = ModelProto.SentencePiece
    requirements = {
        "byte-pair or unigram pieces": trainer.model_type
        in (TrainerSpec.BPE, TrainerSpec.UNIGRAM),
        "byte fallback": trainer.byte_fallback,
        "spaces marked before words": normaliser.escape_whitespaces
        and not trainer.treat_whitespace_as_suffix,
        "no user-defined or unused pieces": not {
            piece_types.USER_DEFINED,
            piece_types.UNUSED,
        }
        & {p.type for p in model.pieces},
        "a piece for each character of its pieces": set("".join(piece_ids))
        <= piece_ids.keys(),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must have {', '.join(unmet)}")


@dataclass(frozen=True)
class PieceModel:
    """A compiled SentencePiece model. It is serialized with each task: a few megabytes, regardless of corpus size."""

    normaliser: Normaliser
    lexicon: Lexicon
    acceptor: MergeAcceptor | None
    surfaces: pa.Array
    unknown_id: int
    prefix: bytes

    def encode(
        self,
        docs: DataFrame,
        verify: bool = False,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Tokenize the full text of each row, returning ``doc_id`` and ``token_ids`` without BOS or EOS tokens.

        With ``verify``, a ``round_trip`` column reports whether decoding the tokens reproduces the text. Normalisation
        can make it false, e.g. U+2581 decodes to a space. A null text yields null and an empty text an empty array.
        Document ids are passed through, so they may be null or duplicated. An empty input produces no rows, and other
        columns are ignored.
        """

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            finder = PathFinder(self.lexicon, self.acceptor)
            for batch in batches:
                for chunk in bounded_slices(
                    pc.binary_length(batch["text"]).fill_null(0).to_numpy(),
                    _BYTES_PER_BATCH,
                ):
                    texts = batch["text"][chunk]
                    columns = {
                        "doc_id": batch["doc_id"][chunk],
                        "token_ids": self._to_ids(texts, finder),
                    }
                    if verify:
                        columns["round_trip"] = pc.equal(
                            self._to_texts(columns["token_ids"]), texts
                        ).fill_null(True)
                    yield pa.record_batch(columns)

        texts = ensure_parallelism(
            docs.select(col(id_col).cast("long"), make_valid_utf8(text_col)).toDF(
                "doc_id", "text"
            )
        )
        return texts.mapInArrow(
            encode_partition,
            "doc_id long, token_ids array<int>" + ", round_trip boolean" * verify,
        )

    def decode(
        self, encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "token_ids"
    ) -> DataFrame:
        """Decode the token ids of each row, returning ``doc_id`` and ``text``. A null array yields a null text.

        Control pieces decode to an empty string. Null or out-of-vocabulary ids decode to the unknown piece, and invalid
        UTF-8 bytes become replacement characters.
        """

        def decode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in bounded_slices(
                    batch["ids"].value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
                ):
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][chunk],
                            "text": self._to_texts(batch["ids"][chunk]),
                        }
                    )

        token_ids = encoded.select(
            col(id_col).cast("long"), col(ids_col).cast("array<int>")
        ).toDF("doc_id", "ids")
        return token_ids.mapInArrow(decode_partition, "doc_id long, text string")

    def _to_ids(self, texts: pa.Array, finder: PathFinder) -> pa.Array:
        """Encode texts as token ids by splitting them into independent spans.

        Two adjacent bytes that no piece joins always form a token boundary, so texts can be split there. Most spans
        are recurring words, and each distinct span is searched only once.
        """
        data, offsets = _flatten_bytes(self.normaliser.apply(texts.fill_null("")))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.lexicon.joins[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        spans = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        piece_ids, path_offsets = finder.shortest_paths(
            *_flatten_bytes(spans.dictionary)
        )
        paths = to_list_array(pa.array(piece_ids), path_offsets).take(spans.indices)
        null_mask = texts.is_null().to_numpy(zero_copy_only=False)
        return to_list_array(
            paths.values,
            paths.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
            null_mask,
        )

    def _to_texts(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(self.unknown_id).to_numpy()
        surfaces = self.surfaces.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < len(self.surfaces)),
                flat_ids,
                self.unknown_id,
            )
        )
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        text_bytes = pc.binary_join(
            to_list_array(
                surfaces, offsets, ids.is_null().to_numpy(zero_copy_only=False)
            ),
            b"",
        )
        texts = (
            text and text.removeprefix(self.prefix).decode(errors="replace")
            for text in text_bytes.to_pylist()
        )
        return pa.array(texts, pa.string())


def compile_model(serialized: bytes) -> PieceModel:
    """Compile a byte-pair or unigram model with byte fallback; a ``ValueError`` says why another is refused."""
    model = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    trainer = model.trainer_spec
    spec = model.normalizer_spec
    piece_ids, byte_ids = (
        {
            entry.piece: piece_id
            for piece_id, entry in enumerate(model.pieces)
            if entry.type == piece_type
        }
        for piece_type in (piece_types.NORMAL, piece_types.BYTE)
    )
    _validate_model(model, piece_ids)
    scores = [entry.score for entry in model.pieces]
    fallback_ids = [byte_ids[f"<0x{n:02X}>"] for n in range(256)]
    vocab = {
        piece.replace(SPACE_SYMBOL, " ").encode(): piece_id
        for piece, piece_id in piece_ids.items()
    }

    surfaces = [b""] * len(scores)
    surfaces[trainer.unk_id] = trainer.unk_surface.encode()
    for surface, piece_id in [
        *vocab.items(),
        *((bytes([byte]), piece_id) for byte, piece_id in enumerate(fallback_ids)),
    ]:
        surfaces[piece_id] = surface

    acceptor, weights = None, -np.array(scores)
    if trainer.model_type == TrainerSpec.BPE:
        acceptor, weights = MergeAcceptor.compile(piece_ids, scores), np.zeros(
            len(scores)
        )
        vocab = {
            piece: piece_id
            for piece, piece_id in vocab.items()
            if acceptor.reachable[piece_id]
        }
    weights[fallback_ids] = weights.max() + _FALLBACK_PENALTY

    character_map = (
        SentencePieceNormalizer(model_proto=serialized).decompile()
        if spec.precompiled_charsmap
        else ()
    )
    prefix = " " * spec.add_dummy_prefix
    normaliser = Normaliser.compile(
        dict(character_map), spec.remove_extra_whitespaces, prefix
    )
    lexicon = Lexicon.compile(vocab, fallback_ids, weights)
    return PieceModel(
        normaliser,
        lexicon,
        acceptor,
        pa.array(surfaces, pa.binary()),
        trainer.unk_id,
        prefix.encode(),
    )


def load_model(file_name: str, folder: str | None = None) -> PieceModel:
    """Load and compile a ``.model`` file from ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return compile_model(
        Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_bytes()
    )
