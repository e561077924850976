"""Public tokenizer files that operators use by default. They are read once and broadcast to the executors."""

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

BYTE_BPE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_BYTE_BPE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"

# Pre-tokenization pattern for the byte-level vocabularies. Whitespace is matched in fixed-size blocks, which gives the
# same splits and keeps a run of millions of characters from overflowing the regex engine's stack.
BYTE_BPE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"


def read_file(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` in the ``TOKENIZER_DIR`` directory if ``path`` is None."""
    if path is not None:
        return Path(path).read_bytes()
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"pass a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to a folder that holds {default_name}"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name).read_bytes()


def read_pieces(path: str | None, default_name: str) -> list[bytes]:
    """Return the pieces of a byte-level rank file, sorted by id. Each line holds a base64-encoded piece and its id."""
    pieces_by_id = {
        int(rank): piece
        for piece, rank in map(bytes.split, read_file(path, default_name).splitlines())
    }
    pieces = [base64.b64decode(pieces_by_id[rank]) for rank in sorted(pieces_by_id)]
    if sum(len(piece) == 1 for piece in pieces) != 256:
        raise ValueError(
            "a byte-level vocabulary must have a piece for each of the 256 bytes"
        )
    return pieces
