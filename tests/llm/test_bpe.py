import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from recolake.llm.bpe import (
    BytePairCodec,
    decode_documents,
    encode_documents,
    round_trip,
)
from recolake.llm.words import (
    flatten_bytes,
    parent_indices,
    concat_ranges,
    start_offsets,
)
from tests.llm.corpus import documents, random_text
from tests.support import make_df, rows

TEXT_FRAGMENTS = [
    *"aeilnrst'019 \n\t\r.-=é漢🙂\x00\x1c\x85\xa0",
    "  ",
    "'ll",
    "ing",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.load()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def encode_with_reference(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join), min_size=1
    )
)
def test_encoding_matches_reference(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == encode_with_reference(library, texts)
    assert codec.decode(ids).to_pylist() == texts


def test_pre_tokenization_matches_reference_across_unicode_planes(codec, library):
    code_points = [
        code_point
        for code_point in range(0, 0x40000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(
        "a{0}1{0}!{0}\t{0}x ".format(chr(code_point))
        for code_point in [*range(0x3100), *code_points]
    )
    expected = [
        text[slice(*span)].encode()
        for _, span in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert codec.split(pa.array([text]))[0].equals(pa.array(expected))


def test_long_word_encoding_matches_reference(codec, library):
    texts = [
        "a" * 20_001,
        " " * 999,
        "=-" * 3000,
        random_text(random.Random(14), 3000).replace(" ", ""),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


def test_token_pair_is_compatible_iff_merging_reproduces_it(codec):
    pairs = np.random.default_rng(15).integers(0, 1500, (20_000, 2))
    sizes = codec.lengths[pairs]
    data = codec.spelling[
        concat_ranges(start_offsets(codec.lengths)[pairs].ravel(), sizes.ravel())
    ]
    merged = codec.merges.apply(
        codec.byte_tokens[data], parent_indices(sizes.sum(axis=1))
    )
    is_reproduced = (merged[start_offsets(sizes.ravel())].reshape(-1, 2) == pairs).all(
        axis=1
    )
    assert 0.5 < is_reproduced.mean() < 0.99
    assert (codec.merges.compatible(*pairs.T) == is_reproduced).all()


def test_merges_only_words_where_speculation_fails(codec, library, monkeypatch):
    words = [f" {word}" for word in random_text(random.Random(16), 200).split()] + [
        " the",
        " tokenization",
    ]
    proposals = [codec.speculate(*flatten_bytes(pa.array([word]))) for word in words]
    expected = encode_with_reference(library, words)
    mismatched = {
        i
        for i, proposal in enumerate(proposals)
        if list(proposal[proposal >= 0]) != expected[i]
    }
    original_apply = type(codec.merges).apply
    merged = set()

    def spy_apply(merges, tokens, word_indices):
        merged.update(word_indices)
        return original_apply(merges, tokens, word_indices)

    monkeypatch.setattr(type(codec.merges), "apply", spy_apply)
    codec.encode_words(pa.array(words))
    assert merged == mismatched and 0 < len(mismatched) < len(words)


def test_documents_round_trip(spark, codec, library):
    texts = [random_text(random.Random(i), 40 * i) for i in range(20)]
    result_df = round_trip(documents(spark, enumerate(texts)), codec, packed=True)
    assert rows(result_df, "doc_id", "decoded_text", "token_ids") == [
        (i, texts[i], b"".join(token.to_bytes(4, "little") for token in ids))
        for i, ids in enumerate(encode_with_reference(library, texts))
    ]


def test_text_is_encoded_once_when_token_ids_are_reused(spark, codec, capsys):
    docs_df = documents(spark, [(1, "a")])
    for result_df in (
        decode_documents(encode_documents(docs_df, codec), codec),
        round_trip(docs_df, codec),
    ):
        assert rows(result_df, "token_ids", "decoded_text") == [([64], "a")]
        result_df.explain()
        assert capsys.readouterr().out.count("coalesce(text") == 1


def test_decoding_invalid_ids_matches_reference(spark, codec, library):
    id_lists = [
        [random.Random(i * size).randrange(300) for i in range(size)]
        for size in range(30)
    ]
    input_rows = [
        *enumerate(id_lists),
        (30, [99_999, 50_256]),
        (31, [-1, None, 64]),
        (32, None),
    ]
    decoded_df = decode_documents(
        make_df(spark, "no int, token_ids array<int>", input_rows), codec
    )
    expected = [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "<|endoftext|>",
        "a",
        "",
    ]
    assert rows(decoded_df, "no", "decoded_text") == list(enumerate(expected))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.load("word_bpe_49k.json")
