"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import re
from array import array
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_DTYPE = np.dtype("<u4")

# The pre-tokenization pattern for byte-level BPE. The group is matched without backtracking.
_SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# Matches a block that is all whitespace or all non-whitespace, as _SPLIT_PATTERN defines whitespace.
_BLOCK_CHARACTERS = 2048
_UNBROKEN_BLOCK = re.compile(
    rf"[^\S\x1c-\x1f]{{{_BLOCK_CHARACTERS}}}|[\S\x1c-\x1f]{{{_BLOCK_CHARACTERS}}}"
)


def broadcast_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Broadcast[str]:
    """Broadcast a vocabulary file (a few megabytes). The default file is read from ``$TOKENIZER_DIR``."""
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(vocab_path.read_text(encoding="utf-8"))


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, ByteLevel)
        or not isinstance(model, BPE)
    ):
        return False
    options = (
        pre_tokenizer.add_prefix_space,
        model.dropout,
        model.continuing_subword_prefix,
        model.end_of_word_suffix,
    )
    return pre_tokenizer.use_regex and not any(options)


def _to_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Convert the tokenizer to an equivalent ``tiktoken`` encoding, or return None if it is incompatible.

    ``tiktoken`` merges by token id instead of using a list of pairs. Both give the same ids if the ids
    increase in merge order and every token encodes to itself.
    """
    if not _is_plain_byte_level(tokenizer):
        return None
    model = tokenizer.model
    config = json.loads(tokenizer.to_str())["model"]
    vocab = config["vocab"]
    merged = list(map("".join, config["merges"]))
    alphabet = sorted(ByteLevel.alphabet())
    is_ranked = vocab.keys() >= set(alphabet) and all(
        vocab[prev] < vocab[curr] for prev, curr in pairwise(merged)
    )
    if (
        not is_ranked
        or model.ignore_merges
        or any(len(model.tokenize(token)) > 1 for token in merged)
    ):
        return None
    # Byte-level BPE maps printable bytes to themselves and the rest, in order, to code points starting at 256.
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), start=256)
    )
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in (*alphabet, *merged)
    }
    return tiktoken.Encoding(
        "vocabulary", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _has_long_run(text: str) -> bool:
    """Check for a long run of whitespace or non-whitespace characters.

    A run of twice the block length always contains an aligned block, so only block starts are checked.
    """
    return any(
        _UNBROKEN_BLOCK.match(text, start)
        for start in range(0, len(text), _BLOCK_CHARACTERS)
    )


class Encoder:
    """Encodes text to the same ids as the tokenizer, without adding special tokens.

    Uses ``tiktoken`` for byte-level BPE because it is several times faster. Falls back to the tokenizer for
    other vocabularies, texts that contain an added token, and runs long enough to stall ``tiktoken``.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.ranked = _to_tiktoken_encoding(self._tokenizer)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the text, without truncation."""
        if (
            self.ranked is None
            or any(token in text for token in self._added)
            or _has_long_run(text)
        ):
            ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        else:
            ids = self.ranked.encode_ordinary(text)
        return np.asarray(array("I", ids), TOKEN_DTYPE)
