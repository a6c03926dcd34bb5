import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from flagpost.llm.batches import Words, sanitize_texts, iter_text_slices
from tests.llm.corpus import lowercase_ascii, split_words


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aBcÉ \n\x0b ", max_size=12), max_size=30),
    st.integers(1, 60),
)
def test_word_splitting_matches_reference_across_batch_slices(texts, limit):
    actual = []
    for batch, text_slice in iter_text_slices(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], limit
    ):
        words = Words.of(pc.ascii_lower(text_slice))
        assert len(batch) == len(words.counts)
        actual += [
            words.vocabulary.take(codes).to_pylist()
            for codes in np.split(words.codes, words.offsets[1:-1])
        ]
    assert actual == [split_words(lowercase_ascii(text)) for text in texts]


def test_invalid_utf8_becomes_replacement_character():
    # The first text is deliberately corrupted.
    assert sanitize_texts(
        pa.array([b"a\xffb", None, b"c"]).view(pa.string())
    ).to_pylist() == ["a�b", "", "c"]
