"""Parsing whole files that are held in a text column: JSON, CSV and lines of fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}

# A CSV field is quoted, or runs to the next comma or line end. Possessive quantifiers keep the
# match free of backtracking, however long the field is.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CSV_FIELD = rf'(?:"{_QUOTED_TEXT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD = rf"({_CSV_FIELD}(?:,{_CSV_FIELD})*+)(?:\r?\n|\z)"

_DECIMAL = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def parse_json_column(rows: DataFrame, text: str, schema: str, name: str) -> DataFrame:
    """Swap the column ``text`` for the column ``name``, its document parsed as ``schema``.

    The document is null unless the whole text is one valid JSON value of that form. On its own,
    ``from_json`` keeps the start of a cut-off text and ignores whatever follows a document, so
    the text is parsed as the only element of a list, which must close properly.
    """
    wrapped = concat(lit('{"_documents":['), text, lit('],"_closed":true}'))
    envelope = f"_documents array<{schema}>, _closed boolean, _broken string"
    kept = [column for column in rows.columns if column != text]
    # As a generator's input the text is parsed once, and not again by every later filter.
    parsed = rows.select(
        *kept, inline(array(from_json(wrapped, envelope, _STRICT_JSON)))
    )
    whole = col("_closed") & col("_broken").isNull() & (size("_documents") == 1)
    return parsed.select(*kept, when(whole, get("_documents", 0)).alias(name))


def split_csv_records(text: Column | str) -> Column:
    """The non-empty records of a CSV text. Line breaks inside quotes stay in their record."""
    return array_remove(regexp_extract_all(text, lit(_CSV_RECORD), 1), "")


def csv_fields(record: Column | str) -> Column:
    """The fields of one CSV record, unquoted and untrimmed, however many there are."""

    def unquoted(field: Column) -> Column:
        inner = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_CSV_FIELD}),"), 1)
    return transform(fields, unquoted)


def split_on_whitespace(line: Column | str) -> Column:
    """The fields of a line that white space separates."""
    return regexp_extract_all(line, lit(r"\S+"), 0)


def whole_number(text: Column) -> Column:
    """The value of a text of nothing but digits, else null."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def finite_or_null(number: Column) -> Column:
    """The number, or null in place of NaN and the infinities."""
    return when(F.abs(number) < float("inf"), number)


def finite_decimal(text: Column) -> Column:
    """The value of a text that is a finite decimal number, else null."""
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))
