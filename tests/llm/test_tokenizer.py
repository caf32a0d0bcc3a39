from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids
from votetrail.llm import tokenizer
from votetrail.llm.batches import split_batches
from votetrail.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER

FRAGMENTS = [
    *" \n\t.,'aZs1é×Σ漢\u00a0\u0085\u2003\u0301\x1c<",
    "  ",
    "'re",
    "<|endoftext|>",
]
text_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map(
    "".join
) | st.text(max_size=12)


def encode_to_lists(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], 7)
    return [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_wordwise_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED_WORDS", 200)
    definition = tokenizer.read_tokenizer_definition(tokenizer.get_tokenizer_path(name))
    assert tokenizer.is_wordwise(definition)
    encoder = tokenizer.TextEncoder(definition)

    @settings(max_examples=400, deadline=None, derandomize=True, database=None)
    @given(st.lists(text_strategy, min_size=1, max_size=6))
    def assert_matches_reference(texts):
        assert encode_to_lists(encoder, texts) == [
            [*reference_token_ids(name, text), 7] for text in texts
        ]

    assert_matches_reference()


def test_non_wordwise_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(
        tokenizer.read_tokenizer_definition(
            tokenizer.get_tokenizer_path(BYTE_TOKENIZER)
        )
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(config)
    assert not tokenizer.is_wordwise(definition)
    encodings = Tokenizer.from_str(definition).encode_batch(EDGE_CASE_TEXTS[1:])
    expected = [[*encoding.ids, 7] for encoding in encodings]
    assert (
        encode_to_lists(tokenizer.TextEncoder(definition), EDGE_CASE_TEXTS[1:])
        == expected
    )


def test_batches_are_split_by_byte_size_without_losing_rows():
    values = ["", "abc", "d" * 50, "", "ef", "ghi", "j" * 9, ""]
    batches = [pa.record_batch({"text": values}), pa.record_batch({"text": values})[:0]]
    chunks = [chunk["text"].to_pylist() for chunk in split_batches(batches, "text", 8)]
    assert sum(chunks, []) == values and all(
        len("".join(chunk[:-1])) <= 8 for chunk in chunks
    )
