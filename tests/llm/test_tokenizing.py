"""Word-level caching must not change the token IDs."""

import json
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from talentlens.llm import tokenizing
from tests.support import read_records

FRAGMENTS = [
    *"abZsé×ÀÿßİKΣσя中😀19.,!<=\x00\x1ć̸",
    *" \t\n\r\x0b\x85\xa0 　",
    *("'s", "'re", "'", "  ", " the", " É", "<|endoftext|>", "<|startoftext|>"),
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    definition = tokenizing.read_definition(request.param)
    return tokenizing.Encoder(definition), Tokenizer.from_str(definition)


def assert_same_ids(encoder, reference_tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=2)
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text())
)
def test_ids_match_reference_tokenizer(both, texts):
    assert both[0].works_by_word
    assert_same_ids(*both, texts)


def test_ids_are_unchanged_when_cache_is_full(both, sample_dir, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 50_000)
    texts = [row["text"] for row in read_records(sample_dir, "documents")]
    for start in range(0, 200, 40):
        assert_same_ids(*both, texts[start : start + 40])


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(byte_tokenizer):
    config = json.loads(byte_tokenizer)
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = tokenizing.Encoder(json.dumps(config))
    assert not encoder.works_by_word
    assert_same_ids(
        encoder, Tokenizer.from_str(json.dumps(config)), ["One, two.\nThree", ""]
    )


def test_special_tokens_can_be_encoded_as_plain_text(byte_tokenizer):
    encoder = tokenizing.Encoder(byte_tokenizer, plain_specials=True)
    assert 50256 not in encoder.encode(pa.array(["a<|endoftext|>b"]))[0]
