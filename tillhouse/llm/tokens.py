"""Encode texts as token ids with a `tokenizers` vocabulary, caching words to avoid re-encoding them."""

import functools
import json
import os
import re
import struct
import unicodedata

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.storage import open_file

# Limits the word cache to about 50 MB per worker.
MAX_REMEMBERED_WORDS = 330_000
_LONGEST_REMEMBERED_WORD = 32

# Pre-tokenizer and normalizer steps whose output is unaffected by splitting the text at word boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
)
_NEUTRAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)

# Latin, Greek and Cyrillic letters.
_LETTERS = [
    letter
    for letter in map(chr, range(0x500))
    if unicodedata.category(letter) in ("Lu", "Ll")
]

_CLOSING_MARKS = "!#$%&)*,.:;?"

# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IN_WIDE_SPACE = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xA0, 0xC2))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. `folder` defaults to the TOKENIZER_DIR environment variable."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. Parallelism defaults to off, as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    with open_file(path) as file:
        tokenizer = Tokenizer.from_buffer(file.read())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    Texts are split at word boundaries, and each word's token ids are stored in a bounded cache. Falls back to
    encoding whole texts if a token could span a word boundary.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._by_word = _preserves_word_boundaries(json.loads(tokenizer.to_str()))
        self._remembered: dict[bytes, bytes] = {}
        self._spelling = _spelling(tokenizer) if self._by_word else {}
        letters = "".join(map(chr, self._spelling)).strip()
        self._plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")
        self.vocabulary_size = tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """Encode each UTF-8 byte string as unsigned 32-bit token ids, followed by `end_id`."""
        data, text_offsets = _get_data_and_offsets(texts.cast(pa.large_binary()))
        word_offsets = (
            _find_word_boundaries(np.frombuffer(data, np.uint8), text_offsets)
            if self._by_word
            else text_offsets
        )
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), data],
        )

        dict_array = words.dictionary_encode()
        get_cached = self._remembered.get
        encoded_words = [
            get_cached(word) or self._ids_of(word)
            for word in dict_array.dictionary.to_numpy(zero_copy_only=False)
        ]
        id_buffer, id_offsets = _get_data_and_offsets(
            pa.array(encoded_words, pa.large_binary()).take(dict_array.indices)
        )
        text_ends = id_offsets[np.searchsorted(word_offsets, text_offsets[1:])] // 4
        terminated_ids = np.insert(
            np.frombuffer(id_buffer, "<u4", id_offsets[-1] // 4), text_ends, end_id
        )
        return np.split(terminated_ids, text_ends + np.arange(1, len(text_ends) + 1))[
            :-1
        ]

    def _ids_of(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._plain_word.fullmatch(text):
            # Call the model directly: the full pipeline spends most of its time tracking offsets.
            token_ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        else:
            token_ids = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )[0].ids
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        if len(word) <= _LONGEST_REMEMBERED_WORD:
            if len(self._remembered) >= MAX_REMEMBERED_WORDS:
                # Evict the newest entries, since frequent words tend to be cached early.
                for _ in range(MAX_REMEMBERED_WORDS // 4):
                    self._remembered.popitem()
            self._remembered[word] = packed
        return packed


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return the encoder for a vocabulary file, cached per worker for reuse across tasks."""
    return Encoder(load_tokenizer(path))


def _get_data_and_offsets(values: pa.LargeBinaryArray) -> tuple[pa.Buffer, np.ndarray]:
    _, offsets, data = values.buffers()
    return data, np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts can be split safely, including the text boundaries.

    A split is safe before a space or line feed that is known to follow non-whitespace, after such a line feed if
    a letter follows, and between a letter and trailing punctuation.
    """
    start, end = text_offsets[0], text_offsets[-1]
    data = data[start:end]
    previous, current = data[1:-1], data[2:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[2:-1] & (previous >= 0x80))
    is_boundary[after_multibyte + 2] = ~_IN_WIDE_SPACE[data[after_multibyte]]

    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # Mark both bytes of the letters U+00C0 to U+00FF, excluding the non-letters U+00D7 and U+00F7.
    accented = np.flatnonzero(
        (data[:-1] == 0xC3) & ((data[1:] & 0xC0) == 0x80) & ((data[1:] | 0x20) != 0xB7)
    )
    is_letter[accented] = is_letter[accented + 1] = True
    is_boundary[2:-1] |= is_boundary[1:-2] & (previous == ord("\n")) & is_letter[2:]
    is_boundary[2:-1] |= is_letter[1:-1] & functools.reduce(
        np.logical_or, (current == ord(mark) for mark in _CLOSING_MARKS)
    )
    is_boundary[text_offsets - start] = True
    return np.flatnonzero(is_boundary) + start


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table to the model's input form, for a leading space and letters that do not split a word."""

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    return {
        ord(char): "".join(pre_tokenize(char))
        for char in (" ", *_LETTERS)
        if len(pre_tokenize(f"{char}a")) == 1
    }


def _preserves_word_boundaries(config: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = config[stage]
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    other_steps = get_steps("normalizer", "normalizers") + pre_tokenizers[1:]
    # An added token must not contain a split point or be able to occur inside a plain word.
    is_unsafe = re.compile(rf"[\s{_CLOSING_MARKS}]|^\w+$").search
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], _WORD_SPLITTERS)
        and all(matches_any(step, _NEUTRAL_STEPS) for step in other_steps)
        and not any(
            token["rstrip"] or is_unsafe(token["content"])
            for token in config["added_tokens"]
        )
    )
