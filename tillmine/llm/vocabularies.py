"""Load the vocabulary files of public tokenizers."""

from __future__ import annotations

import base64
import os

import tiktoken
from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Pre-tokenization regex for byte-level BPE; rank files do not include it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """A `tokenizers` file, by default `$TOKENIZER_DIR/byte_bpe_50k.json`, set to cut nothing."""
    tokenizer = Tokenizer.from_file(path or _default_path("byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def load_ranks(path: str | None = None) -> tiktoken.Encoding:
    """Load a `tiktoken` rank file; `path` defaults to `$TOKENIZER_DIR/byte_bpe_50k.tiktoken`."""
    with open(path or _default_path("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _default_path(name: str) -> str:
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Pass a vocabulary, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {name}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)
