import json
import math
import random

import pyarrow.parquet as pq
import pytest
from recolake.plans import search
from tests.support import (
    get_file_mtimes,
    make_request,
    rows,
)


def test_bm25_scores_match_hand_computed_values(spark, tables):
    data_dir = tables(
        games=[
            {"game_id": 1, "game_name": "Dragons", "deck": "A dragon and a knight"},
            {"game_id": 2, "game_name": "Quiet Little Farm"},
        ],
        catalog_tags=[(5, 1, "theme", "Dragon")],
        game_links=[(2, "theme", 5), (3, "theme", 5)],
        site_requests=[
            make_request(i, "search", q=q)
            for i, q in enumerate([" Dragon ", "nothing", " ", None])
        ],
    )
    idf = math.log(2)
    name_score = 3 * idf * 2.2 / (1 + 1.2 * (0.25 + 0.75 / 2))
    deck_score = 2 * idf
    assert rows(search.score_search_queries(spark, data_dir)) == [
        ("Dragon", 1, 1, pytest.approx(name_score + 0.3 * deck_score)),
        ("Dragon", 2, 2, pytest.approx(idf)),
    ]


def test_search_reads_only_partition_containing_query_stem(spark, tables, output):
    games = [(i, f"Dragon word{i}") for i in range(40)]
    data_dir = tables(
        games=games, site_requests=[make_request(1, "search", q="dragons")]
    )
    search.build_term_index(spark, data_dir, output)
    files = get_file_mtimes(output / "term_index")
    (stem_partition,) = {
        path.parent
        for path in files
        if "dragon" in pq.read_table(path)["stem"].to_pylist()
    }
    other_files = [path for path in files if path.parent != stem_partition]
    for path in other_files:
        path.write_text("corrupted on purpose: reading this file would fail")
    assert (
        len(other_files) >= 7
        and search.search_stored_index(spark, data_dir, output).count() == 40
    )


def test_autocomplete_treats_prefixes_as_literals(spark, tables):
    long_name = "A Very Long Name Indeed"
    names = ["Foo One", "fOO_two", "Éfoo", f"{long_name} I", f"{long_name} II"]
    prefixes = ["foo", "foo_", "f%", "é", "e", "", None, f"{long_name} ii", " foo"]
    genres = [(i, i, "genre", name) for i, name in enumerate(names)]
    data_dir = tables(
        catalog_tags=[*genres, (9, 1, "theme", "Foo")],
        site_requests=[
            make_request(i, "complete_genre", q=q) for i, q in enumerate(prefixes)
        ]
        * 2,
    )
    matches = rows(search.autocomplete_tags(spark, data_dir), "request_id", "tag_id")
    assert matches == [
        (0, 0),
        (0, 1),
        (1, 1),
        (3, 2),
        *((5, tag) for tag in range(5)),
        (7, 4),
    ]


def test_platforms_match_by_name_or_abbreviation(spark, tables):
    platforms = [("Foo Box", "FOO"), ("Fool", None), ("Bar", "FooB"), ("Bar", "BAR")]
    data_dir = tables(
        catalog_tags=[
            (i, i, "platform", *platform) for i, platform in enumerate(platforms)
        ],
        site_requests=[make_request(1, "complete_platform", q="foo")],
    )
    captions = rows(search.autocomplete_platforms(spark, data_dir), "tag_id", "caption")
    assert captions == [(0, "FOO (Foo Box)"), (1, " (Fool)"), (2, "FooB (Bar)")]
