"""Whatever the order of arrival, the batch borders and the restarts, a stream ends as defined."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from recolake.sources.table import Table
from recolake.streaming import jobs
from tests.support import (
    assert_matches_sql_definition,
    at,
    get_file_mtimes,
    library,
    post,
    rows,
    written,
)

STREAMED_TABLES = {
    jobs.stream_rating_posts: "site_requests",
    jobs.stream_game_stats: "site_requests",
    jobs.stream_library_imports: "site_requests",
    jobs.stream_site_writes: "site_requests",
    jobs.stream_game_records: "saved_files",
    jobs.stream_measure_reports: "saved_files",
    jobs.stream_app_counts: "playtimes",
}


def test_a_late_post_moves_only_the_creation_time(spark, tables, output):
    data = tables(
        games=[(1, "Game")], site_requests=[post(5, 7, 1, 4), post(6, None, 1, 4)]
    )
    jobs.stream_rating_posts(spark, data, output)
    tables(site_requests=[post(2, 7, 1, 1), post(6, None, 1, 4)])
    (rating,) = jobs.stream_rating_posts(spark, data, output).collect()
    assert (rating.rating, rating.created_at.minute, rating.updated_at.minute) == (
        4,
        2,
        5,
    )
    assert rows(written(spark, output / "rejected_posts"), "request_id") == [(6,)]


@pytest.mark.parametrize(
    "job", [job for job, table in STREAMED_TABLES.items() if "site" in table]
)
def test_a_batch_of_scattered_users_reads_no_stored_rating(
    spark, tables, output, settings, job
):
    def requests(first_id: int, value: int) -> list[dict]:
        posts = [post(first_id + user, user, user % 3, value) for user in range(60)]
        return posts + [
            library(first_id + 60 + user, user, (5, value**4)) for user in range(60)
        ]

    data = tables(
        ratings=[
            (user, game, 3, user % 2 == 0, at(0))
            for user in range(50)
            for game in (0, 1)
        ],
        games=[(game, "Game") for game in range(3)],
        game_links=[(1, "app", None, 5)],
        app_listings=[(5, "current", "Game", "game")],
        playtimes=[(account, 5, 10 * account) for account in range(1, 9)],
        site_requests=requests(200, 1),
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        job(spark, data, output)
        tables(site_requests=requests(400, 5) + requests(0, 2)[::2])
        stored = [Path(data, "ratings.parquet"), *output.glob("*ratings")]
        contents = {
            path: path.read_bytes()
            for folder in stored
            for path in get_file_mtimes(folder)
        }
        for path in contents:
            path.write_text("corrupted on purpose: reading this file would fail")
        job(spark, data, output)
    for path, content in contents.items():
        path.write_bytes(content)
    table = "live_game_stats" if job is jobs.stream_game_stats else "ratings"
    assert_matches_sql_definition(written(spark, output / table), job.__name__, data)
