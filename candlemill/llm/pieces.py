"""SentencePiece encoding and decoding with a given unigram or BPE model.

Each task splits its texts into words, keeping the leading space as a boundary marker, segments each
distinct word once (see ``viterbi``), and looks up the ids for all occurrences. No shuffle is needed.
The ``sentencepiece`` package only reads the model file and applies the model's normalization rules.
"""

import operator
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from candlemill.llm.arrays import to_byte_strings, build_list_array, offsets, to_strings
from candlemill.llm.columns import as_text, iter_slices, with_computed_columns
from candlemill.llm.viterbi import Lattice, MergeLattice
from candlemill.sources import folders

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20

_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_TEXT_PER_TRIE = 8 << 20
_PieceType = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """Parsed model data for encoding and decoding. Pieces use a space as the word boundary marker."""

    file: bytes
    merges: bool
    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: dict[int, int]
    unknown_id: int
    surfaces: list[bytes]
    leading_marks: list[bool]


def load_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a model from any filesystem, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Files over ``MAX_MODEL_BYTES`` are rejected to limit the broadcast size. Models that cannot be
    applied word by word, or that contain user-defined or unused pieces, are also rejected.
    """
    if path is None:
        path = "file://" + os.path.abspath(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
    return parse_piece_model(folders.read_bytes(spark, path, MAX_MODEL_BYTES))


def parse_piece_model(model_bytes: bytes) -> PieceModel:
    """Parse a serialized SentencePiece model."""
    proto = ModelProto.FromString(model_bytes)
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    if trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("Only unigram and BPE models are supported")
    strip_prefix = normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
    scores, ids, byte_ids, surfaces = {}, {}, {}, []
    for piece_id, entry in enumerate(proto.pieces):
        piece = entry.piece.replace(_WORD_BOUNDARY_MARKER, " ")
        if entry.type == _PieceType.NORMAL and " " not in piece.lstrip(" "):
            scores[piece], ids[piece] = entry.score, piece_id
            surfaces.append(piece.encode())
        elif entry.type == _PieceType.BYTE:
            surfaces.append(bytes.fromhex(piece[len("<0x") : -1]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif entry.type in (_PieceType.UNKNOWN, _PieceType.CONTROL):
            surfaces.append(
                trainer.unk_surface.encode()
                if entry.type == _PieceType.UNKNOWN
                else b""
            )
        else:
            raise ValueError(
                f"The piece {entry.piece!r} is user-defined, unused or spans words"
            )
    leading_marks = [
        strip_prefix and entry.piece.startswith(_WORD_BOUNDARY_MARKER)
        for entry in proto.pieces
    ]
    is_bpe = trainer.model_type == TrainerSpec.BPE
    return PieceModel(
        model_bytes,
        is_bpe,
        scores,
        ids,
        byte_ids,
        trainer.unk_id,
        surfaces,
        leading_marks,
    )


def encode_pieces(
    docs: DataFrame, model: PieceModel, text: str = "text", verify: bool = False
) -> DataFrame:
    """Tokenize each full text, adding ``token_ids`` (without BOS or EOS tokens) and ``n_tokens``.

    Null or empty text produces no tokens. Special token strings are treated as ordinary text.
    Out-of-vocabulary characters fall back to their UTF-8 bytes if the model has byte pieces, and
    otherwise to one unknown id per run. With ``verify``, the same task also decodes the ids and
    adds ``round_trip``, which indicates whether the result matches the input.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast({"model": vars(model)})

    def encode_batch(texts: pa.Array) -> list:
        codec = _get_cached_codec(broadcast.value)
        ids = codec.encode(texts)
        # Arrow would otherwise retain the freed word tables, which are several times the text size.
        pa.default_memory_pool().release_unused()
        results = [ids, ids.value_lengths()]
        if verify:
            results.append(list(map(operator.eq, codec.decode(ids), to_strings(texts))))
        return results

    fields = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_computed_columns(
        docs, [as_text(text)], fields, lambda: encode_batch, _TEXT_PER_TRIE
    )


def decode_pieces(
    docs: DataFrame, model: PieceModel, ids: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a new ``decoded`` column.

    The result matches the original text apart from normalization, and U+2581 decodes to a space.
    A null or empty list decodes to an empty string. Control tokens are dropped, null and
    out-of-range ids are treated as unknown, and invalid UTF-8 bytes become U+FFFD.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast({"model": vars(model)})

    def decode_batch(id_lists: pa.Array) -> tuple[list[str]]:
        return (list(_get_cached_codec(broadcast.value).decode(id_lists)),)

    return with_computed_columns(
        docs, [col(ids).cast("array<long>")], "decoded string", lambda: decode_batch
    )


def _get_cached_codec(broadcast_value: dict) -> "_Codec":
    """Return the codec, cached in the broadcast value so a worker reuses its state across tasks."""
    if "codec" not in broadcast_value:
        broadcast_value["codec"] = _Codec(PieceModel(**broadcast_value["model"]))
    return broadcast_value["codec"]


class _Codec:
    """Encodes and decodes batches."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._lattice = (MergeLattice if model.merges else Lattice)(model.scores)
        self._normalize = sentencepiece.SentencePieceProcessor(
            model_proto=model.file
        ).normalize
        self._surfaces = pa.array(model.surfaces, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = self._marked_words(texts)
        words = words.dictionary_encode()
        order = pc.sort_indices(words.dictionary)
        segmented = self._segment(words.dictionary.take(order))
        tokens = segmented.take(pc.sort_indices(order).take(words.indices))
        return build_list_array(tokens.offsets.to_numpy()[word_offsets], tokens.values)

    def decode(self, id_lists: pa.Array) -> Iterator[str]:
        unknown_id = self._model.unknown_id
        leading_marks = self._model.leading_marks
        for batch_slice in iter_slices(id_lists):
            ids = id_lists[batch_slice].flatten().fill_null(unknown_id).to_numpy()
            ids = np.where((ids >= 0) & (ids < len(leading_marks)), ids, unknown_id)
            token_bytes = self._surfaces.take(ids)
            data = memoryview(token_bytes.buffers()[2] or b"")
            token_offsets = offsets(pc.binary_length(token_bytes).to_numpy())
            text_offsets = token_offsets[
                offsets(
                    pc.list_value_length(id_lists[batch_slice]).fill_null(0).to_numpy()
                )
            ]
            first_nonempty = (
                np.searchsorted(token_offsets, text_offsets[:-1], "right") - 1
            )
            for (start, end), first_idx in zip(
                pairwise(text_offsets), first_nonempty, strict=True
            ):
                skip_space = start < end and leading_marks[ids[first_idx]]
                yield str(data[start + skip_space : end], "utf-8", "replace")

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words with their leading spaces, and the word offsets of each text."""
        marker = _WORD_BOUNDARY_MARKER.encode()
        normalized = [
            self._normalize(text).replace(marker, b" ")
            for text in to_byte_strings(texts)
        ]
        data = b"".join(normalized)
        text_offsets = offsets([len(text) for text in normalized])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1 : len(data)] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        buffers = pa.py_buffer(word_starts), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(len(word_starts) - 1, *buffers)
        return words, np.searchsorted(word_starts, text_offsets)

    def _segment(self, words: pa.Array) -> pa.ListArray:
        ids = array("i")
        id_offsets = array("i", [0])
        get_id = self._model.ids.get
        word_iter = chain.from_iterable(
            words[batch_slice].to_pylist() for batch_slice in iter_slices(words)
        )
        for pieces in self._lattice.segment(word_iter):
            piece_ids = list(map(get_id, pieces))
            ids.extend(self._with_fallback(pieces) if None in piece_ids else piece_ids)
            id_offsets.append(len(ids))
        return build_list_array(np.array(id_offsets), np.array(ids, np.int32))

    def _with_fallback(self, pieces: list[str]) -> list[int]:
        model, ids = self._model, []
        for piece in pieces:
            if piece in model.ids:
                ids.append(model.ids[piece])
            elif model.byte_ids:
                ids.extend(model.byte_ids[byte] for byte in piece.encode())
            elif ids[-1:] != [model.unknown_id]:
                ids.append(model.unknown_id)
        return ids
