"""Convert a SentencePiece model file to a Hugging Face ``tokenizers`` tokenizer."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Field numbers of the ModelProto, SentencePiece, TrainerSpec and NormalizerSpec messages, respectively.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _MARKER_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5

# Protobuf wire types: varint, length-delimited, and the two fixed-width types mapped to their sizes in bytes.
_VARINT, _SIZED, _FIXED_BYTES = 0, 2, {1: 8, 5: 4}


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: int

    @classmethod
    def parse(cls, serialized: bytes) -> "Piece":
        fields = dict(_fields(serialized))
        (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
        return cls(fields[_TEXT].decode(), score, fields.get(_TYPE, NORMAL))


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and settings of a SentencePiece model. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model that uses word-start markers. Raise ``ValueError`` for any other model."""
        fields = list(_fields(serialized))
        trainer, normalizer = (
            dict(_fields(dict(fields).get(spec, b"")))
            for spec in (_TRAINER, _NORMALIZER)
        )
        model = cls(
            pieces=[
                Piece.parse(value)
                for field_number, value in fields
                if field_number == _PIECES
            ],
            algorithm=trainer.get(_MODEL_TYPE, UNIGRAM),
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK, False)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )
        marks_word_starts = normalizer.get(_ESCAPE_SPACES, True) and not trainer.get(
            _MARKER_AS_SUFFIX
        )
        if (
            not model.pieces
            or model.algorithm not in (UNIGRAM, BPE)
            or not marks_word_starts
        ):
            raise ValueError(
                "only unigram and BPE models that mark the starts of words are supported"
            )
        return model

    def encodes_word_by_word(self) -> bool:
        """Return whether words can be encoded independently: each gets a marker and none affects its neighbours."""
        return (
            self.dummy_prefix
            and not self.character_map
            and self._pieces_stay_in_words()
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""

        def decode_piece(piece: Piece) -> bytes:
            if piece.kind == BYTE:
                return bytes([int(piece.text[1:-1], 16)])
            text_bytes = piece.text.replace(SPACE_MARKER, " ").encode()
            return {UNKNOWN: self.unknown_surface, CONTROL: b""}.get(
                piece.kind, text_bytes
            )

        return [decode_piece(piece) for piece in self.pieces]

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that, like SentencePiece, treats control and byte piece names in its input as plain text."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = self._normalizer()
        if self._pieces_stay_in_words():
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex(f"{SPACE_MARKER}+"), "merged_with_next"
            )
        decode_steps = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*decode_steps, decoders.Strip(" ", int(self.dummy_prefix), 0)]
        )
        return tokenizer

    def _pieces_stay_in_words(self) -> bool:
        return not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def _normalizer(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"[ {SPACE_MARKER}]+\z|\A +|(?<= ) +"), "")
            )
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _unigram(self) -> models.Unigram:
        penalty_per_char = min(piece.score for piece in self.pieces) - 1

        def score_piece(piece: Piece) -> float:
            """Penalise pieces that must never match input, so that splitting them into characters scores higher."""
            return (
                piece.score
                if piece.kind in (NORMAL, USER_DEFINED)
                else penalty_per_char * len(piece.text)
            )

        vocab = [(piece.text, score_piece(piece)) for piece in self.pieces]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, using each piece's score as the priority of every merge that produces it.

        SentencePiece breaks ties by merging the leftmost pair, which by then has the longest left side.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind in (NORMAL, USER_DEFINED)
        }
        splits = [(text[:i], text[i:]) for text in scores for i in range(1, len(text))]
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        vocab = {piece.text: token_id for token_id, piece in enumerate(self.pieces)}
        unk_token = self.pieces[self._unknown_id()].text
        return models.BPE(
            vocab,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message, leaving nested messages as bytes."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = 0
        for i, byte in enumerate(message[position : position + 10]):
            value |= (byte & 0x7F) << 7 * i
            if byte < 0x80:
                position += i + 1
                return value
        raise ValueError("not a SentencePiece model")

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == _VARINT:
            yield field_number, read_varint()
            continue
        size = (
            read_varint()
            if wire_type == _SIZED
            else _FIXED_BYTES.get(wire_type, len(message))
        )
        if position + size > len(message):
            raise ValueError("not a SentencePiece model")
        yield field_number, message[position : position + size]
        position += size
