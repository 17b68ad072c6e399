"""Load public tokenizer files, once for each Python worker.

Paths must be readable by the driver and by every executor.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: How texts are split before byte pairs are merged; it belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def byte_ranks(path: str) -> tiktoken.Encoding:
    """The byte-level encoding of a rank file, without special tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
    return Tokenizer.from_file(path)
