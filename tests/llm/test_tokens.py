"""The per-word encoder matches the tokenizer's IDs, and rebatching preserves all rows."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    byte_vocabulary,
    reference_token_ids,
    generate_text,
    word_vocabulary,
)
from tillhouse.llm import storage, tokens
from tillhouse.llm.batches import rebatch_by_bytes

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85  ᠎   　"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aaZé.,!%İД1'ßΣ́\U0001f4a1",
    "'s",
    "<|endoftext|>",
]


def encode_texts(encoder, texts):
    return [
        tuple(ids)
        for ids in encoder.encode(
            pa.array([(text or "").encode() for text in texts], pa.binary()), 7
        )
    ]


@pytest.mark.parametrize("vocabulary", [byte_vocabulary, word_vocabulary])
def test_token_ids_match_full_text_encoding(vocabulary):
    tokenizer = tokens.load_tokenizer(vocabulary())
    encoder = tokens.Encoder(tokenizer)
    assert encode_texts(encoder, EDGE_CASE_TEXTS) == reference_token_ids(
        vocabulary(), EDGE_CASE_TEXTS, 7
    )

    char_texts = [f" {char}a{char}.\n{char}" for char in map(chr, range(0x600))]
    assert encode_texts(encoder, char_texts) == reference_token_ids(
        vocabulary(), char_texts, 7
    )

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
            max_size=6,
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            (*tokenizer.encode(text, add_special_tokens=False).ids, 7) for text in texts
        ]
        assert encode_texts(encoder, texts) == expected

    assert_matches_tokenizer()


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 50)
    encoder = tokens.Encoder(tokens.load_tokenizer(byte_vocabulary()))
    texts = [generate_text(seed, 200) for seed in range(4)]
    assert [encode_texts(encoder, [text])[0] for text in texts] == reference_token_ids(
        byte_vocabulary(), texts, 7
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = tokens.load_tokenizer(byte_vocabulary())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    texts = ["", "one\ntwo three", "", "", "four", ""]
    expected = [
        (*tokenizer.encode(text, add_special_tokens=False).ids, 7) for text in texts
    ]
    assert encode_texts(tokens.Encoder(tokenizer), texts) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.binary(max_size=90), max_size=8), max_size=5))
def test_rebatching_preserves_rows_in_order_and_bounds_batch_size(batches):
    record_batches = [
        pa.record_batch({"text": pa.array(texts, pa.binary())}) for texts in batches
    ]
    rebatched = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(record_batches, "text", 100)
    ]
    assert sum(rebatched, []) == sum(batches, [])
    assert all(sum(len(text) + 16 for text in texts[:-1]) < 100 for texts in rebatched)


def test_file_write_is_atomic_and_retry_overwrites(tmp_path):
    path = tmp_path / "a b%20c.bin"
    with pytest.raises(OSError, match="lost"), storage.new_file(
        f"file:{path}"
    ) as stream:
        stream.write(b"half")
        raise OSError("lost")
    assert not path.exists()
    for content in (b"first", b"second"):
        with storage.new_file(f"file://{path}") as stream:
            stream.write(content)
    assert path.read_bytes() == b"second"
