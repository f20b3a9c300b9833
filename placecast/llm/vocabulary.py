"""Word-piece vocabularies loaded from published tokenizer files."""

import base64
import os
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import sentencepiece

_WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class Vocabulary:
    """UTF-8 encoded word-initial and continuation pieces."""

    initial: frozenset[bytes]
    continuing: frozenset[bytes]

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], continuation: str = "##"
    ) -> "Vocabulary":
        """Build a vocabulary from a list in which continuation pieces are marked by a prefix."""
        pieces = set(pieces) - {"", continuation}
        continuing = {piece for piece in pieces if piece.startswith(continuation)}
        return cls(
            frozenset(piece.encode() for piece in pieces - continuing),
            frozenset(
                piece.removeprefix(continuation).encode() for piece in continuing
            ),
        )

    @classmethod
    def from_spaced_pieces(cls, pieces: Iterable[bytes]) -> "Vocabulary":
        """Build a vocabulary where a leading space marks initial pieces. A single byte may also start a word."""
        pieces = set(pieces) - {b"", b" "}
        continuing = frozenset(piece for piece in pieces if not piece.startswith(b" "))
        initial = {piece[1:] for piece in pieces - continuing} | {
            piece for piece in continuing if len(piece) == 1
        }
        return cls(frozenset(initial), continuing)


def load_vocabulary(file_name: str, directory: str | None = None) -> Vocabulary:
    """Read a ``.tiktoken`` rank file, a SentencePiece ``.model``, or a ``.txt`` list of word pieces.

    The file is read once, on the driver. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Pass the folder that holds the tokenizer files, or set TOKENIZER_DIR"
        )
    path = Path(directory, file_name)
    if path.suffix == ".tiktoken":
        lines = path.read_bytes().splitlines()
        return Vocabulary.from_spaced_pieces(
            base64.b64decode(line.split()[0]) for line in lines if line
        )
    if path.suffix == ".model":
        return Vocabulary.from_spaced_pieces(_read_sentencepiece_vocabulary(path))
    if path.suffix == ".txt":
        return Vocabulary.from_word_pieces(path.read_text(encoding="utf-8").split("\n"))
    raise ValueError(f"Unknown kind of vocabulary file: {path}")


def _read_sentencepiece_vocabulary(path: Path) -> Iterable[bytes]:
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    for piece_id in range(model.vocab_size()):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            yield bytes([int(piece.strip("<>"), 16)])
        elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
            yield piece.replace(_WORD_START_MARKER, " ").encode()
