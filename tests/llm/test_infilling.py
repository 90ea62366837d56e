import random
from hashlib import sha256
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from recolake.llm.frames import (
    FrameCodec,
    compress_text,
    decompress_text,
    frames_sha256,
    concat_framed_texts,
)
from recolake.llm.infilling import InfillingSettings, fill_in_middle, restore_text
from tests.llm import plain
from tests.llm.corpus import documents, random_text
from tests.support import rows

RNG = random.Random(21)
# Includes partial markers, some of which form complete markers across frame boundaries.
TEXT_FRAGMENTS = ["<", ">", "P", "S>", "<M", "é", "😀", "\0", "\r\n", "word "]
DOCS = [
    *((i, "".join(RNG.choices(TEXT_FRAGMENTS, k=i % 23))) for i in range(-50, 400)),
    *[
        (None, "No id."),
        (400, None),
        (401, random_text(RNG, 30_000)),
        (-(2**63), "Lowest id."),
    ],
    *[(402, "Twice."), (402, "Twice.")],
]
EXAMPLE_COLUMNS = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]


@given(
    st.text(max_size=40), st.integers(1, 9), st.lists(st.integers(0, 40), max_size=5)
)
def test_frame_split_and_concat_match_string_operations(text, frame_chars, offsets):
    codec, offsets = FrameCodec(frame_chars), sorted(
        min(offset, len(text)) for offset in offsets
    )
    parts = codec.split(codec.pack(text), offsets)
    expected = [text[start:end] for start, end in pairwise([0, *offsets, len(text)])]
    for framed, expected_text in zip(
        [*parts, concat_framed_texts(parts)], [*expected, text], strict=True
    ):
        chunks = [data.decode() for data in codec.stream(framed)]
        assert chunks == [
            expected_text[start:end] for start, end in pairwise([0, *framed.ends])
        ]
        assert framed.length == len(expected_text) and all(chunks)


def test_split_decompresses_only_frames_containing_a_split_point():
    codec = FrameCodec(10)
    text = codec.pack("0123456789" * 5)
    # Corrupt these frames on purpose so that decompressing any of them fails.
    text.frames[0] = text.frames[2] = text.frames[3] = text.frames[4] = b"unreadable"
    assert [part.ends for part in codec.split(text, [13, 40])] == [
        [10, 13],
        [7, 17, 27],
        [10],
    ]


@pytest.mark.parametrize("stored", [False, True], ids=["strings", "stored frames"])
def test_examples_match_reference(spark, stored, tmp_path):
    docs_df = documents(spark, DOCS)
    if stored:
        docs_df.withColumn("text", compress_text("text", 4)).write.parquet(
            str(tmp_path / "frames")
        )
        docs_df = spark.read.parquet(str(tmp_path / "frames"))
    result_df = fill_in_middle(docs_df).select(
        *EXAMPLE_COLUMNS,
        decompress_text("output"),
        frames_sha256("output"),
        decompress_text(restore_text("output", "form")),
        decompress_text(
            restore_text(
                decompress_text("output"), "form", InfillingSettings(frame_chars=2)
            )
        ),
    )
    expected = []
    for doc_id, text in DOCS:
        example = plain.build_infilling_example(doc_id, text)
        digest = sha256(example[-1].encode()).hexdigest()
        expected.append((doc_id, *example, digest, text or "", text or ""))
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


def test_settings_control_forms_and_markers(spark):
    settings = InfillingSettings(5, 100, 100, ("[pre]", "[mid]", "[suf]"))
    examples_df = fill_in_middle(
        documents(spark, [(1, "a <P> b"), (2, "a [mid] b")]), settings
    )
    restored_text = decompress_text(restore_text("output", "form", settings))
    first, second = rows(
        examples_df.select("doc_id", "form", restored_text, decompress_text("output"))
    )
    assert first[:3] == (1, "spm", "a <P> b") and first[3].startswith("[suf]")
    assert second == (2, "plain", "a [mid] b", "a [mid] b")


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>", "<c>"), ("ab", "bc", "d"), ("aa", "b", "c")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="told apart"):
        InfillingSettings(markers=markers)


def test_restore_text_raises_without_expected_markers(spark):
    malformed_df = documents(spark, [(1, "<P>a<M>b<S>c")])
    with pytest.raises(PythonException, match="needs the markers"):
        malformed_df.select(restore_text("text", lit("psm"))).collect()
