"""Encode Arrow batches of text into token ids using a byte-level BPE tokenizer file.

Byte-level BPE never merges across word boundaries, so texts are split into words, each distinct word is encoded once,
and the ids are gathered per text. The ids match those of the ``tokenizers`` library at a fraction of the cost.
"""

import json
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WORD_BATCH_SIZE = 20_000
# tiktoken's regex engine uses one stack entry per character in a whitespace run, and fails at a million entries.
_MAX_FAST_LENGTH = 100_000


@dataclass
class Encoding:
    """A tiktoken encoder (``fast``) and the JSON ``definition`` used to lazily build a ``tokenizers`` fallback."""

    fast: tiktoken.Encoding
    definition: str

    def encode(self, word: str) -> list[int]:
        """Return the token ids for a word of any length, which may contain special tokens."""
        if len(word) <= _MAX_FAST_LENGTH:
            return self.fast.encode(word, allowed_special="all")
        return self._original.encode(word, add_special_tokens=False).ids

    @cached_property
    def _original(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def load_encoding(path: str) -> Encoding:
    """Load a plain byte-level BPE ``tokenizers`` JSON file. Special token strings encode to their special ids."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")]
        for pair in model.get("merges", [])
    ]
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and merge_ids == sorted(merge_ids)
        and all(token.split() == [token] for token in special_tokens)
    )
    if not is_plain_bpe:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores printable Latin-1 bytes as themselves and maps all other bytes to code points from U+0100 up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = {
        0x100 + index: byte
        for index, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    tokens = (token for token in model["vocab"] if token not in special_tokens)
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
    fast = tiktoken.Encoding(
        "byte pairs",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    return Encoding(fast, definition)


def encode_texts(encoding: Encoding, texts: pa.Array) -> list[np.ndarray]:
    """Return a uint32 array of token ids for each of ``texts``, which must be non-null UTF-8."""
    words, first_word_indices = _split_into_words(texts)
    word_dict = words.dictionary_encode()
    lengths = [np.empty(0, np.int64)]
    ids = [np.empty(0, "<u4")]
    for start in range(0, len(word_dict.dictionary), _WORD_BATCH_SIZE):
        encoded = _encode_words(
            encoding, word_dict.dictionary.slice(start, _WORD_BATCH_SIZE).to_pylist()
        )
        lengths.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
    lengths = np.concatenate(lengths)
    ids = np.concatenate(ids)
    ids_by_word = pa.LargeListArray.from_arrays(
        np.append(0, lengths.cumsum()), ids
    ).take(word_dict.indices)
    text_offsets = ids_by_word.offsets.to_numpy()[first_word_indices].tolist()
    flat_ids = ids_by_word.values.to_numpy()
    return [flat_ids[start:end] for start, end in zip(text_offsets, text_offsets[1:])]


def _encode_words(encoding: Encoding, words: list[str]) -> list[list[int]]:
    joined = " ".join(words)
    has_special_tokens = any(
        token in joined for token in encoding.fast.special_tokens_set
    )
    use_fast_path = not has_special_tokens and max(map(len, words)) <= _MAX_FAST_LENGTH
    return list(
        map(encoding.fast.encode_ordinary if use_fast_path else encoding.encode, words)
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a zero-copy array of words, including leading whitespace, and the index of each text's first word.

    Splits only after characters that are guaranteed not to be whitespace: visible ASCII, or U+00C0 to U+07FF.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    text_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = (data or pa.py_buffer(b"")).slice(
        text_offsets[0], text_offsets[-1] - text_offsets[0]
    )
    raw = np.frombuffer(data, np.uint8)
    text_offsets = text_offsets - text_offsets[0]

    is_boundary = np.zeros(len(raw) + 1, bool)
    follows_non_space = ((raw[1:-1] > 0x20) & (raw[1:-1] < 0x7F)) | (
        (raw[:-2] >= 0xC3) & (raw[:-2] <= 0xDF)
    )
    is_boundary[2:-1] = follows_non_space & ((raw[2:] == 0x20) | (raw[2:] == 0x0A))
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), data],
    )
    return words, np.searchsorted(word_offsets, text_offsets)
