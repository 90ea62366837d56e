import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from recolake.llm.words import Words, slices
from tests.llm import plain


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbéÉ\x00 \n\x0b\x1c\xa0", max_size=40), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.between_spaces(pa.array(["left out", *texts])[1:])
    expected = [word for text in texts for word in plain.words(text)]
    assert list(words.per_text) == [len(plain.words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_punctuation_and_case_can_be_ignored():
    hashes = Words.without_punctuation(
        pa.array(["«Été», don’t—STOP!", "été don t stop"])
    ).hashes()
    assert list(hashes[:4]) == list(hashes[4:])


def test_slice_exceeds_limit_by_at_most_one_row():
    assert list(slices(np.array([3, 3, 50, 1, 1]), 10)) == [slice(0, 3), slice(3, 5)]
    assert list(slices(np.array([], int), 10)) == []
