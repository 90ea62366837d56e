"""Tests for JSON shape profiling. Documents are synthetic, and some are intentionally malformed."""

import json
import random
from collections import Counter

from recolake.operators.json_shapes import INVALID_SHAPE, json_shapes
from recolake.plans.catalog import profile_json_shapes
from tests.support import make_df, rows, make_saved_file

KEYS = [
    "a",
    "b",
    "B",
    "a.b",
    "a[]",
    "",
    "é",
    "😀",
    "～",
    'quo"te',
    "back\\slash",
    "x,y",
]
SCALARS = [
    "null",
    "1",
    "-2.5e400",
    "9" * 60,
    "true",
    '"text"',
    r'"\"a\": [{"',
    "{}",
    "[]",
]


def walked(text: str | None) -> str:
    """Compute a document's expected shape by recursively traversing all key-value pairs."""

    def collect_paths(node: object, prefix: str) -> set[str]:
        if isinstance(node, list):
            return {path for element in node for path in collect_paths(element, prefix)}
        paths = set()
        for key, value in node if isinstance(node, tuple) else ():
            key_path = prefix + key + "[]" * isinstance(value, list)
            paths |= {key_path} | collect_paths(value, f"{key_path}.")
        return paths

    try:
        root = json.loads(text, object_pairs_hook=tuple, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID_SHAPE
    return ",".join(sorted(collect_paths(root, "")))


def random_document(rng: random.Random, depth: int) -> str:
    if depth == 0 or rng.random() < 0.2:
        return rng.choice(SCALARS)
    values = [random_document(rng, depth - 1) for _ in range(rng.choice([1, 1, 2, 3]))]
    if rng.random() < 0.4:
        return f"[{', '.join(values)}]"
    keys = (
        json.dumps(rng.choice(KEYS), ensure_ascii=rng.random() < 0.5) for _ in values
    )
    return (
        "{" + ",\n".join(f"{key} : {value}" for key, value in zip(keys, values)) + "}"
    )


def collect_shapes(spark, texts: list[str | None]) -> list[str]:
    documents_df = make_df(spark, "key int, value string", enumerate(texts))
    return [shape for _, shape in rows(json_shapes(documents_df, "value", ["key"]))]


def test_shape_contains_key_paths_but_not_values(spark):
    cases = {
        '{"b": [[{"c": 1}], {"d": []}], "a": {}}': "a,b[],b[].c,b[].d[]",
        '{"a": null, "b": [{"d": [2], "c": "x"}]}': "a,b[],b[].c,b[].d[]",
        '{"a": {"b": 1}, "a": [{"c": 2}]}': "a,a.b,a[],a[].c",
        '[{"a": 1}]': "a",
        "3": "",
        "null": "",
    }
    cases |= dict.fromkeys(
        ['{"a": NaN}', '{"a":', '{"a": 1} x', "1, 2", "1] [", "", None], INVALID_SHAPE
    )
    assert collect_shapes(spark, list(cases)) == list(cases.values())
    assert collect_shapes(spark, []) == []


def test_random_document_shapes_match_reference_implementation(spark):
    rng = random.Random(30)
    texts = [random_document(rng, depth) for depth in [*range(13)] * 30]
    texts += [text[: rng.randrange(len(text))] for text in texts[::3]]
    assert collect_shapes(spark, texts) == list(map(walked, texts))


def test_null_in_array_field_produces_distinct_shape(spark, tables):
    with_null = '{"results": [{"genres": [{"id": 1}]}, {"genres": null}]}'
    texts = [with_null, *['{"results": [{"genres": [{"id": 1}]}]}'] * 2]
    files = [make_saved_file(i, "game", text) for i, text in enumerate(texts)] + [
        make_saved_file(9, "report", "{}")
    ]
    assert rows(profile_json_shapes(spark, tables(saved_files=files))) == sorted(
        ("game", *shape_and_count)
        for shape_and_count in Counter(map(walked, texts)).items()
    )
    assert walked(texts[0]) != walked(texts[1])
