"""Tokenization from a Hugging Face ``tokenizers`` definition, using the fastest backend that produces identical ids."""

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

#: Pre-tokenization regex for byte-level BPE. Grouping the leading alternatives lets them run as one automaton.
_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
#: Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points starting at 256.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Plain byte-level BPE uses ``tiktoken``, which is about six times faster and needs far less memory for long
    texts. All other definitions, and the rare texts that contain an added token, fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._definition = definition
        self._added = [token["content"] for token in config["added_tokens"]]
        self._fast = (
            _build_tiktoken_encoding(config) if _is_plain_byte_bpe(config) else None
        )

    def encode(self, text: str) -> bytes:
        """Return the token ids for ``text``, packed as ``ID_TYPE``."""
        if self._fast and not any(token in text for token in self._added):
            try:
                return (
                    self._fast.encode_to_numpy(text, disallowed_special=())
                    .astype(ID_TYPE, copy=False)
                    .tobytes()
                )
            except ValueError:
                pass  # Fall back: a million consecutive whitespace characters overflow tiktoken's regex stack.
        return np.array(
            _build_hf_tokenizer(self._definition)
            .encode(text, add_special_tokens=False)
            .ids,
            ID_TYPE,
        ).tobytes()


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return an encoder cached per Python worker, since building one takes longer than running a small task."""
    return Encoder(definition)


@lru_cache(maxsize=1)
def _build_hf_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Return whether the tokenizer applies only standard byte-level splitting and BPE merges in token id order."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    if (
        definition.get("normalizer")
        or model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    if pre_tokenizer.get("add_prefix_space") or not pre_tokenizer.get(
        "use_regex", True
    ):
        return False
    if any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        merged_ids == sorted(set(merged_ids))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


def _build_tiktoken_encoding(definition: dict) -> tiktoken.Encoding:
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    code_point_to_byte = dict(enumerate(remapped_bytes, 256))
    added_ids = {token["id"] for token in definition["added_tokens"]}
    vocabulary = definition["model"]["vocab"].items()
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary
        if rank not in added_ids
    }
    return tiktoken.Encoding(
        "byte_bpe", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
