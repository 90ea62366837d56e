import random
import time

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from recolake.llm.passage_dedup import remove_repeated_passages
from recolake.llm.text_units import MIN_LINE_FEEDS, Units
from tests.llm import plain
from tests.llm.corpus import documents, random_text
from tests.support import rows

TEXTS = st.text("aZ1ÉȺ😀.!”)。？ \n\t\xa0", max_size=30)


@given(st.lists(TEXTS, min_size=1), st.sampled_from([*MIN_LINE_FEEDS]))
def test_batch_split_matches_per_text_split(texts, unit):
    units_per_text = Units.of(pa.array(texts), unit).hashed().to_pylist()
    actual = [
        [text[span["start"] : span["end"]] for span in units]
        for text, units in zip(texts, units_per_text)
    ]
    assert actual == [plain.split_units(text, unit) for text in texts]


def test_removes_inline_duplicate_passage_but_keeps_short_phrase(spark):
    texts = [
        "Thank you. Één two three. Four five six! The end.",
        "Pasted: ÉÉN  two three. één two three. four five six! and so on. Thank you.",
        "Own words come here now.\nOwn words come here now.\n",
    ]
    result = remove_repeated_passages(documents(spark, enumerate(texts)), min_words=5)
    assert rows(result, "doc_id", "removed", "kept_text") == [
        (0, [], texts[0]),
        (1, [(24, 54)], "Pasted: ÉÉN  two three. and so on. Thank you."),
        (2, [(25, 50)], "Own words come here now.\n"),
    ]


def test_duplicate_span_extends_into_adjacent_sentences(spark):
    rng = random.Random(10)
    opening, middle, closing = (random_text(rng, length) for length in (30, 6, 30))
    passage = f"{opening}. {middle}. {closing} "
    short_excerpt = " ".join(passage.split()[24:43])
    texts = [
        f"It began so {passage}and ended so.",
        f"Pasted here {passage.upper()}by hand. Own words.",
        f"Only a phrase. {middle}. Nothing else.",
        f"One short of enough {short_excerpt} stays.",
    ]
    result = remove_repeated_passages(
        documents(spark, [*enumerate(texts), (1, texts[1])])
    )
    assert rows(result, "doc_id", "removed", "kept_text") == [
        (0, [], texts[0]),
        *[(1, [(12, 12 + len(passage))], "Pasted here by hand. Own words.")] * 2,
        (2, [], texts[2]),
        (3, [], texts[3]),
    ]


def test_detects_sentence_boundary_inside_quotes(spark):
    docs = documents(
        spark, enumerate(['"Stop!" One two three.', "(Go on.) One two three."])
    )
    assert (
        rows(remove_repeated_passages(docs, min_words=3), "doc_id", "kept_text")[1][1]
        == "(Go on.) "
    )


def test_removes_duplicate_lines_regardless_of_length(spark):
    texts = ["Home\nOwn words.", "\ufeffFirst 😀\n HOME \n\n\ufeffHome is here.\nhome"]
    result = remove_repeated_passages(documents(spark, enumerate(texts)))
    assert rows(result, "doc_id", "removed", "kept_text") == [
        (0, [], texts[0]),
        (1, [(10, 17), (32, 36)], "\ufeffFirst 😀\n \ufeffHome is here.\n"),
    ]


@pytest.mark.parametrize(
    ("unit", "min_words"),
    [("line", 20), ("line", None), ("paragraph", 8), ("sentence", None)],
)
def test_keeps_only_first_occurrence(spark, unit, min_words):
    rng = random.Random(9)
    separators = [". ", "!) ", ", ", ".\n", "\n \n", "?\t "]
    phrases = [
        random_text(rng, rng.randint(1, 9)) + rng.choice(separators) for _ in range(150)
    ]
    texts = []
    for _ in range(80):
        words = rng.choice([*texts, ""]).split(" ")
        excerpt = " ".join(words[rng.randrange(len(words)) :][: rng.randrange(50)])
        parts = rng.choices(phrases, k=rng.randrange(12))
        parts.insert(
            rng.randint(0, len(parts)), rng.choice([excerpt, excerpt.upper()]) + " "
        )
        texts.append("".join(parts))
    expected = [
        (doc_id, spans, plain.remove_spans(texts[doc_id], spans))
        for doc_id, spans in enumerate(
            plain.find_repeated_passages(texts, unit, min_words)
        )
    ]
    shuffled = documents(spark, rng.sample(list(enumerate(texts)), len(texts)))
    result = remove_repeated_passages(shuffled, unit, min_words)
    assert rows(result, "doc_id", "removed", "kept_text") == expected


def test_long_text_with_many_spans_is_reassembled_quickly(spark):
    unique_lines = [f"Zéile {i} {'wort ' * 48}\n" for i in range(8000)]
    docs = documents(spark, [(1, "Again\n"), (2, "Again\n".join(unique_lines))])
    result = remove_repeated_passages(docs, min_words=None).filter("doc_id = 2")
    start_time = time.monotonic()
    ((spans, kept_text),) = rows(result, "removed", "kept_text")
    assert time.monotonic() - start_time < 15
    assert (len(spans), kept_text) == (7999, "".join(unique_lines))
