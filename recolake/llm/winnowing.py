"""Document fingerprints by winnowing, in built-in functions only.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_position,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from recolake.functions.binding import let
from recolake.llm.corpus import text_or_empty

# A run of letters and digits, or one ideograph: scripts that use those leave no gaps. Naming the
# commonest letters first spares most characters the Unicode tables.
TOKEN_PATTERN = r"[a-z0-9[\p{L}\p{M}\p{N}&&\P{IsIdeographic}]]+|\p{IsIdeographic}"


def _update_rolling_hash(gram: Column, token: Column) -> Column:
    """The step of a cyclic polynomial hash: rotate by a bit, and take in the next token."""
    return shiftleft(gram, 1).bitwiseOR(shiftrightunsigned(gram, 63)).bitwiseXOR(token)


@dataclass(frozen=True)
class Winnowing:
    """Of the hashes of all runs of ``gram`` tokens, keep the least of every ``window`` in a row.

    Texts that share ``gram + window - 1`` consecutive tokens are sure to share a fingerprint
    within them, and a shared run shorter than ``gram`` is ignored. Tokens are the matches of
    ``token_pattern`` in the lower-cased text. In a text without any, every sign is a token.
    """

    gram: int = 5
    window: int = 4
    token_pattern: str = TOKEN_PATTERN

    def __post_init__(self) -> None:
        if not 1 <= self.gram < 64 or self.window < 1:
            raise ValueError("gram must be from 1 to 63, and window at least 1")

    def fingerprints(self, text: Column) -> Column:
        """The chosen grams in text order: each one's ``hash``, and ``position`` in tokens from 0.

        A text shorter than a gram, or than a window, counts as one. Without tokens it has none.
        """
        signs = regexp_extract_all(text, lit(r"\S"), 0)
        tokens = let(
            regexp_extract_all(lower(text), lit(self.token_pattern), 0),
            lambda words: when(size(words) > 0, words).otherwise(signs),
        )
        token_hashes = transform(tokens, lambda token: xxhash64(token))
        return let(let(token_hashes, self.gram_hashes), self.select)

    def gram_hashes(self, tokens: Column) -> Column:
        """The rolling hash of every gram of token hashes. All grams roll forward side by side."""
        width = F.least(lit(self.gram), size(tokens))
        count = size(tokens) - width + 1
        grams = aggregate(
            sequence(lit(2), width),
            F.slice(tokens, 1, count),
            lambda rolled, step: zip_with(
                rolled, F.slice(tokens, step, count), _update_rolling_hash
            ),
        )
        return when(width > 1, grams).otherwise(tokens)

    def select(self, grams: Column) -> Column:
        """The least hash of every window, the rightmost if several tie, each position once."""

        def rightmost_least(end: Column) -> Column:
            # Not a ``slice``, which copies the whole array for every window.
            backwards = [get(grams, end - back) for back in range(self.window)]
            least = F.least(*backwards) if self.window > 1 else backwards[0]
            return end + 1 - array_position(array(*backwards), least).cast("int")

        last = size(grams) - 1
        ends = sequence(F.least(lit(self.window - 1), last), last)
        chosen = transform(when(last >= 0, ends).otherwise(array()), rightmost_least)
        return transform(
            array_distinct(chosen),
            lambda position: struct(
                position.alias("position"), grams[position].alias("hash")
            ),
        )


def fingerprint_documents(
    docs: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Add each text's ``fingerprints``; an empty list for a null text. Nothing is shuffled."""
    return docs.withColumn("fingerprints", winnowing.fingerprints(text_or_empty()))


def hash_set(fingerprints: Column) -> Column:
    """The distinct hashes of a text's fingerprints, in the order in which they first occur."""
    return array_distinct(fingerprints["hash"])


def jaccard_similarity(left: Column, right: Column) -> Column:
    """The Jaccard similarity of two ``hash_set`` columns; 1 if both are empty."""

    def ratio(shared: Column) -> Column:
        return coalesce(try_divide(shared, size(left) + size(right) - shared), lit(1.0))

    return let(size(array_intersect(left, right)), ratio)
