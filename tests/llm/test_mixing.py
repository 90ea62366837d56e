import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from recolake.llm.mixing import (
    MixSettings,
    apportion,
    assign_cyclic_weights,
    mix_sources,
    extract_mixed_texts,
    shard_quotas,
)
from tests.llm import plain
from tests.llm.corpus import random_text
from tests.support import make_df, rows

SCHEMA = "doc_id bigint, text string, source string"
RNG = random.Random(22)
SOURCES = ["web"] * 12 + ["Books"] * 3 + ["code", "é", "wiki", None]
DOCS = [
    *(
        (i, random_text(RNG, RNG.randrange(60)), RNG.choice(SOURCES))
        for i in range(300)
    ),
    *[(300, None, "silent"), (301, " \t\n", "web"), (302, "one\xa0word", "tiny")],
    *[(303, random_text(RNG, 4000), "web"), (None, "no id", "code")],
]
WEIGHTS = {
    "Books": 3,
    "code": 1,
    "silent": 2,
    "tiny": 3,
    "web": 1,
    "wiki": 2,
    "é": 3,
    None: 1,
}
MIX = MixSettings(block_words=16, shard_blocks=100)


def make_weights_df(spark, weights):
    return make_df(spark, "source string, weight double", weights)


@pytest.fixture(scope="module")
def mixed(spark):
    return mix_sources(
        make_df(spark, SCHEMA, DOCS), make_weights_df(spark, WEIGHTS.items()), MIX
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    assert (
        dict(rows(assign_cyclic_weights(make_df(spark, SCHEMA, DOCS), [3, 1, 2])))
        == WEIGHTS
    )


@pytest.mark.parametrize("seats", [1, 23, 700])
def test_apportion_matches_sequential_sainte_lague(spark, seats):
    votes = dict(enumerate([5000.0, 0.0, 7.5, 7.5, 22.5, 7.5, *range(1, 40, 3)]))
    votes_df = make_df(spark, "key int, votes double", votes.items()).withColumn(
        "limit", lit(seats)
    )
    actual = Counter(dict(rows(apportion(votes_df, seats), "key", "seats")))
    assert actual == plain.sainte_lague(votes, seats)


def test_each_source_is_within_one_block_of_target(mixed):
    sizes, sampled_words = Counter(), Counter()
    for row in (mixed_rows := mixed.collect()):
        assert row.size == len(plain.words(row.text)) and 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    caps = {source: 2 * size for source, size in sizes.items()}
    targets = plain.allocate_capped_shares(WEIGHTS, caps, 1.5 * sizes.total())
    assert len(mixed_rows) == len(DOCS) and {"tiny"} < {
        s for s in caps if sampled_words[s] == caps[s]
    } < {*caps}
    for row in mixed_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_words[row.source] - row.target) <= MIX.block_words


def test_blocks_are_equal_sized_and_sources_are_balanced_across_shards(mixed):
    texts = {doc_id: text for doc_id, text, _ in DOCS}
    blocks = defaultdict(list)
    usage_counts = Counter()
    for segment in extract_mixed_texts(mixed).orderBy("place").collect():
        block, words = blocks[
            segment.shard, segment.source, segment.seat
        ], segment.text.split(" ")
        assert words == texts[segment.doc_id].split(" ")[segment.start : segment.end]
        assert segment.place == len(block)
        block += words
        usage_counts.update(
            (segment.doc_id, position) for position in range(segment.start, segment.end)
        )
    partial_counts = Counter(
        source for (_, source, _), block in blocks.items() if len(block) != 16
    )
    assert max(partial_counts.values()) <= 2 and max(usage_counts.values()) == 2

    quotas = Counter(source for _, source, _ in blocks)
    block_counts = Counter((shard, source) for shard, source, _ in blocks)
    shards = {shard for shard, _ in block_counts}
    assert shards == set(range(-(-len(blocks) // MIX.shard_blocks)))
    planned_quotas = rows(shard_quotas(mixed), "shard", "source", "blocks")
    assert {row[:2]: row[2] for row in planned_quotas} == block_counts
    for shard in shards:
        assert all(
            abs(block_counts[shard, source] - quotas[source] / len(shards)) < 1
            for source in quotas
        )


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, mixed):
    shuffled_df = make_df(spark, SCHEMA, DOCS[::-1]).repartition(5)
    weights_df = make_weights_df(spark, WEIGHTS.items())
    assert rows(mix_sources(shuffled_df, weights_df, MIX)) == rows(mixed)
    reseeded_df = mix_sources(
        shuffled_df, weights_df, MixSettings(block_words=16, seed=2)
    )
    assert rows(reseeded_df, "doc_id", "taken") != rows(mixed, "doc_id", "taken")
    totals = [rows(df.groupBy("source").sum("taken")) for df in (reseeded_df, mixed)]
    assert totals[0] == totals[1]


def test_handles_duplicates_invalid_weights_and_column_name_collisions(spark):
    docs = [
        *[(1, "a b", "kept")] * 3,
        (2, "c", "unweighted"),
        (3, "d", "minus"),
        (4, "e", "nan"),
    ]
    weights = [
        ("kept", 0.0),
        ("kept", 1.0),
        ("minus", -1.0),
        ("nan", float("nan")),
        ("gone", 9.0),
    ]
    colliding_columns = dict.fromkeys(
        ["key", "lane", "offset", "a.b", "Taken"], lit("own")
    )
    docs = make_df(spark, SCHEMA, docs).withColumns(colliding_columns)
    weights = make_weights_df(spark, weights)
    assert rows(
        mix_sources(docs, weights), "doc_id", "source_size", "taken", "key", "`a.b`"
    ) == [
        *[(1, 6, 4, "own", "own")] * 3,
        *((doc_id, 1, 0, "own", "own") for doc_id in (2, 3, 4)),
    ]
    assert mix_sources(docs.limit(0), weights).isEmpty()


def test_query_plan_has_no_python_udfs(mixed, capsys):
    extract_mixed_texts(mixed).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
