import csv
import html
import io
import random
import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from recolake.functions import dates, parsing, text
from recolake.plans.search import stem_vocabulary, tokenize_game_text
from tests.support import make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each string to its expected value."""

    def assert_cases(column_fn, cases: dict) -> None:
        input_df = make_df(spark, "given string", [(case,) for case in cases])
        assert (
            dict(input_df.select("given", column_fn(F.col("given"))).collect()) == cases
        )

    return assert_cases


def test_clean_title_keeps_case_and_inner_spaces(check):
    check(
        text.clean_title, {" Star®  Pilot™ ": "Star  Pilot", "®": "", "\tTab": "\tTab"}
    )


def test_folded_key_ignores_case_accents_and_trailing_spaces(check):
    check(text.folded_key, {"CAFÉ  ": "cafe", "Café": "cafe", " Straße!": " straße!"})


def test_tokenization_uses_no_python_udfs(spark, tiny_dir, capsys):
    tokenize_game_text(spark, tiny_dir).explain()
    assert "Python" not in capsys.readouterr().out


def test_title_key(check):
    cases = {
        "S.T.A.R.: Clear Sky": "star clear sky",
        "Cat & Dog - Road Trip": "cat and dog road trip",
        "Tom's Game : Gold": "toms game gold",
        " Half-Time\n": "half-time",
    }
    check(text.title_key, cases)


def test_alias_key_keeps_punctuation_except_colons(check):
    check(text.alias_key, {" Cat & Dog: Go. ": "cat & dog go."})


def test_file_name(check):
    check(
        text.file_name,
        {"http://a/b/c.jpg": "c.jpg", "c.jpg": "c.jpg", "a/": None, None: None},
    )


def test_release_date_fills_missing_parts(spark):
    cases = {
        (2001, 3, 9): date(2001, 3, 9),
        (2001, 3, None): date(2001, 3, 1),
        (2001, None, 5): date(2001, 1, 1),
        (None, 3, 5): None,
        (2001, 2, 30): None,
        (2001, 13, 1): None,
        (0, 1, 1): None,
    }
    parts_df = make_df(
        spark, "release_year int, release_month int, release_day int", cases
    )
    assert {
        row[:3]: row[3] for row in parts_df.select("*", dates.release_date()).collect()
    } == cases


def test_strict_timestamp(check):
    invalid = [
        "2021-02-29 00:00:00",
        "2020-1-2 03:04:05",
        "2020-01-02",
        "2020-01-02 24:00:00",
        "",
    ]
    valid = {"2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59)}
    check(dates.strict_timestamp, valid | dict.fromkeys(invalid))


def test_numbers_are_parsed_strictly(check):
    check(
        parsing.whole_number,
        {"007": 7} | dict.fromkeys(["-1", " 1", "1\n", "1.0", "9" * 20]),
    )
    invalid = ["nan", "Infinity", "1e999", "0x1p3", "1d", "-"]
    check(
        parsing.finite_decimal, {"-.5": -0.5, "1.0E-4": 1e-4} | dict.fromkeys(invalid)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip(check, line_end):
    rng = random.Random(1)
    tokens = ["a", "é", " ", ",", '"', "\n", "\r\n", "\\", ""]
    records = [
        ["".join(rng.choices(tokens, k=3)) for _ in range(rng.randint(2, 6))]
        for _ in range(200)
    ]
    records.append(['a "long" field, ' * 20_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [*records[:5], [], *records[5:]]
    )
    check(
        lambda col: transform(parsing.split_csv_records(col), parsing.csv_fields),
        {buffer.getvalue(): records, 'a,5" disk\nb,c': [["a", '5" disk'], ["b", "c"]]},
    )


def test_parse_json_column_accepts_only_well_formed_objects(spark):
    # The malformed documents are synthetic test data.
    malformed = [
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}, {"id": 2}',
        "{'id': 1}",
        '{"id": 1,}',
        "",
    ]
    cases = {' {"id": 1}\n': 1, "{}": None} | dict.fromkeys(
        [*malformed, '[{"id": 1}]', None]
    )
    input_df = make_df(
        spark, "given string, text string", [(case, case) for case in cases]
    )
    parsed_df = parsing.parse_json_column(
        input_df, "text", "struct<id int>", "document"
    )
    assert dict(parsed_df.select("given", "document.id").collect()) == cases
