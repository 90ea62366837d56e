"""Jobs that audit key constraints and repair rows that reference deleted games."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from recolake.operators import integrity
from recolake.operators.merge import union_all
from recolake.plans.workspace import Workspace
from recolake.registry import job
from recolake.session import run_concurrently
from recolake.sources.inputs import read_table
from recolake.sources.scratch import stage

UNIQUE_KEYS = {
    "playtimes": ["account_id", "app_id"],
    "app_listings": ["app_id", "crawl"],
    "run_rows": ["model_name", "fold", "user_id", "game_id"],
}

# (child table, key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = [
    ("playtimes", "app_id", "app_listings"),
    ("game_links", "app_id", "app_listings"),
    ("game_links", "tag_id", "catalog_tags"),
    ("game_links", "game_id", "games"),
    ("ratings", "game_id", "games"),
    ("stored_recs", "game_id", "games"),
]

# ON DELETE action for each table that references games. The request log must keep all its rows.
ON_GAME_DELETE = {
    "ratings": "deleted",
    "stored_recs": "deleted",
    "game_links": "deleted",
    "site_requests": "nulled",
}
_ORPHAN_HANDLERS = {
    "deleted": integrity.without_orphans,
    "nulled": integrity.with_orphans_nulled,
}


@job
def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys and orphaned foreign keys, returning one row per declared constraint."""
    read = partial(read_table, spark, data_dir)
    summaries = {
        ("repeated", table): integrity.duplicate_key_summary(read(table), keys)
        for table, keys in UNIQUE_KEYS.items()
    } | {
        ("orphan", f"{child}.{key}"): integrity.orphan_summary(
            read(child), read(parent), key
        )
        for child, key, parent in FOREIGN_KEYS
    }
    return union_all(
        summary.select(
            lit(kind).alias("check_kind"), lit(subject).alias("subject"), "*"
        )
        for (kind, subject), summary in summaries.items()
    )


@job
def cascade_game_deletes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write table copies without references to deleted games and return the affected row counts."""
    work = Workspace(spark, data_dir, output_dir)
    games = work.read("games")

    def repair_orphans(table_name: str, action: str) -> DataFrame:
        df = work.read(table_name)
        missing_keys = stage(integrity.find_missing_keys(df, games, "game_id"))
        work.table(table_name).replace(
            _ORPHAN_HANDLERS[action](df, missing_keys, "game_id")
        )
        return missing_keys.select(
            lit(table_name).alias("table_name"),
            "game_id",
            lit(action).alias("outcome"),
            "row_count",
        )

    tasks = (
        partial(repair_orphans, table_name, action)
        for table_name, action in ON_GAME_DELETE.items()
    )
    return union_all(run_concurrently(spark, *tasks))
