from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from citeloom.llm.encoding import Encoder, resolve_tokenizer_path
from citeloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpora import encode_token_ids

WHITESPACE_CHARS = " \n\t\r\x0b\x1f\x85\u00a0\u2003\u3000"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*WHITESPACE_CHARS, *"abZ09'.,<|>=é中Σ\u0301\u0338🙂", "'s", "<|endoftext|>"]
)
TEXT_LISTS = st.lists(
    st.none() | st.lists(EDGE_CASE_FRAGMENTS, max_size=14).map("".join), max_size=6
)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_segmentation_preserves_token_ids(spark, name):
    encoder = Encoder(spark, resolve_tokenizer_path(name))
    assert len(encoder.segments(pa.array(["two words."])).byte_bounds) == 4

    @given(TEXT_LISTS)
    @example(["a\n\n", "b", "\n\n<|endoftext|>"])
    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=2)
        actual = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
        assert actual == [[*encode_token_ids(text, name), 2] for text in texts]

    check()


def test_split_sensitive_tokenizer_encodes_whole_texts(spark, tmp_path):
    prefix_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    prefix_tokenizer.save(str(tmp_path / "prefixing.json"))
    text = "One line,\nand another."
    segments = Encoder(spark, str(tmp_path / "prefixing.json")).segments(
        pa.array([text])
    )
    assert segments.ids.tolist() == prefix_tokenizer.encode(text).ids
