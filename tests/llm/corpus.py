"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession

from tests.support import Record, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"

VOCABULARY = [
    "".join(parts)
    for parts in product("ka lo mi né ru sa tö vi wen zo pe gu".split(), repeat=4)
]
random.Random(0).shuffle(VOCABULARY)
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of ``num_words`` words sampled from a Zipf distribution."""
    return " ".join(rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text``."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


def documents(spark: SparkSession, records: Iterable[Record]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, records).coalesce(3)
