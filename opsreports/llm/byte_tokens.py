"""Token ids of a byte-level BPE tokenizer file, fast enough for whole corpora."""

from __future__ import annotations

import functools
import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The split pattern that byte-level tokenizer files imply when they name none.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, all others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.cache
def _plain_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


class ByteTokenizer:
    """Encodes texts as ``tokenizers`` does with the same file and ``add_special_tokens=False``.

    The ids come from ``tiktoken``, about six times faster, whenever the file's
    merges are ranked by id, so that both give the same ids.  A text that its
    pattern engine refuses (millions of blanks in a row) goes to ``tokenizers``.
    """

    def __init__(self, path: str):
        self._path, self._fast = path, None
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        vocab = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merged = [vocab.get("".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
        if (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
                and not spec.get("normalizer") and None not in merged and merged == sorted(merged)):
            byte = _byte_of_character()
            ranks = {bytes(byte[c] for c in token): i for token, i in vocab.items() if token not in special}
            self._fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
            self._special = set(special)

    def encode(self, text: str) -> np.ndarray:
        if self._fast is not None:
            try:
                return self._fast.encode_to_numpy(text, allowed_special=self._special, disallowed_special=())
            except ValueError:
                pass
        return np.array(_plain_tokenizer(self._path).encode(text, add_special_tokens=False).ids, np.uint32)


@functools.cache
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    return ByteTokenizer(path)
