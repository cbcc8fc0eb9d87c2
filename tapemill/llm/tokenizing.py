"""Batch encoding of texts to token ids, using a ``tokenizers`` JSON definition."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapemill.llm.batches import pack, unpack
from tapemill.llm.words import SPACE

ID_TYPE = np.dtype("<u4")

# The regex a byte-level pre-tokenizer uses to split text before applying BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SEPARATOR, _SEPARATOR_ID = "\x00", 2**32 - 2
_LONG_WORD_THRESHOLD = 10_000


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids follow merge order; otherwise return None."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or spec["normalizer"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in spec["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return None
    # Printable bytes map to themselves; the rest map to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=0x100)
    )
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, [*printable, *non_printable]), *merged_tokens]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        token.translate(non_printable).encode("latin-1"): token_id
        for token, token_id in zip(tokens, ids)
    }


class Encoder:
    """Produces the same ids as ``tokenizers`` without special tokens, truncation or padding.

    A byte-level BPE never merges across the start of a word. For such a vocabulary, each distinct word in a
    batch is therefore encoded only once, using ``tiktoken``, which is about ten times faster overall.
    """

    def __init__(self, definition: str):
        # Import lazily so that only tasks that tokenize load these libraries.
        import tiktoken
        import tokenizers

        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(definition)
        self._unusual = "|".join(
            [r"\x00", *(re.escape(token["content"]) for token in spec["added_tokens"])]
        )
        ranks = _byte_ranks(spec)
        self._merger = ranks and tiktoken.Encoding(
            "corpus",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR: _SEPARATOR_ID},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. A null text produces no tokens."""
        texts = texts.fill_null("")
        if not self._merger:
            return unpack(self._one_by_one(texts), ID_TYPE)
        content, offsets = unpack(texts, np.uint8)
        is_visible_ascii = (content > SPACE) & (content < 0x7F)
        boundaries = np.zeros(len(content) + 1, dtype=bool)
        boundaries[1:-2] = (content[1:-1] == SPACE) & (
            is_visible_ascii[:-2] | is_visible_ascii[2:]
        )
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = pack(content, boundaries).view(pa.string()).dictionary_encode()
        ids, word_offsets = unpack(
            self._merge(words.dictionary).take(words.indices), ID_TYPE
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        too_long = pc.greater(pc.binary_length(words), _LONG_WORD_THRESHOLD)
        needs_fallback = pc.or_(
            too_long, pc.match_substring_regex(words, self._unusual)
        )
        delimited_bytes, _ = unpack(
            pc.binary_join_element_wise(
                pc.if_else(needs_fallback, "", words), "", _SEPARATOR
            ),
            np.uint8,
        )
        ids = self._merger.encode_to_numpy(
            delimited_bytes.tobytes().decode(), allowed_special="all"
        )
        ends = np.flatnonzero(ids == _SEPARATOR_ID) - np.arange(len(words))
        encoded_words = pack(
            ids[ids != _SEPARATOR_ID].astype(ID_TYPE, copy=False), np.append(0, ends)
        )
        return pc.replace_with_mask(
            encoded_words,
            needs_fallback,
            self._one_by_one(words.filter(needs_fallback)),
        )
