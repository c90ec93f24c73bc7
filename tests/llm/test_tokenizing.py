from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from brokerpulse.llm.texts import iter_text_blocks
from brokerpulse.llm.tokenizing import SegmentEncoder, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, encode_text

VOCABULARIES = ("byte_bpe_50k.json", "word_bpe_49k.json")
TEXT_FRAGMENTS = (
    *" \n\t\r\x0b\x1c\x85    　.,'!1́̇Σİǅéßж漢😀",
    *("  ", "'s", "'LL", "the", "Word", "<|endoftext|>", "<|startoftext|>"),
)


@cache
def forgetful_encoder(vocabulary):
    return SegmentEncoder(
        resolve_tokenizer_path(vocabulary).read_text(), memory_bytes=2000
    )


def encode_texts(encoder, texts):
    blocks = map(
        encoder.encode, iter_text_blocks(pa.array(texts, pa.string()), block_bytes=50)
    )
    return [
        tokens.tolist()
        for ids, offsets in blocks
        for tokens in np.split(ids, offsets[1:-1])
    ]


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
@settings(max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text()
    )
)
def test_segment_encoder_matches_reference_tokenizer(vocabulary, texts):
    encoder = forgetful_encoder(vocabulary)
    assert encoder.cuts_texts
    assert encode_texts(encoder, texts) == [
        encode_text(vocabulary, text) for text in texts
    ]


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_encodes_edge_case_texts_and_single_characters(vocabulary):
    characters = " ".join(
        f"{chr(codepoint)} {chr(codepoint) * 2}" for codepoint in range(0x600)
    )
    texts = [*EDGE_CASE_TEXTS, characters]
    expected = [encode_text(vocabulary, text) for text in texts]
    assert encode_texts(forgetful_encoder(vocabulary), texts) == expected


def test_segmentation_is_disabled_for_incompatible_tokenizer():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(VOCABULARIES[0])))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = SegmentEncoder(tokenizer.to_str())
    texts = ["word", "Some words, and.\nmore"]
    assert not encoder.cuts_texts
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text).ids for text in texts
    ]
