"""Jobs that train the production model and generate stored recommendations from it."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from recolake.operators import als, ratings
from recolake.operators.als import AlsSettings
from recolake.operators.block_ranking import LIST_LENGTH
from recolake.operators.merge import semi_join, upsert, upsert_with_outcomes
from recolake.operators.nearby_games import approximate_top_games
from recolake.operators.popularity import most_popular, stats_by_game
from recolake.operators.ratings import MIN_TRAINING_RATINGS
from recolake.operators.serving import lists_per_user
from recolake.operators.top_games import best_games
from recolake.plans.site_writes import replay_site_writes
from recolake.plans.workspace import Workspace, resolve_output_folder
from recolake.registry import job
from recolake.session import run_concurrently
from recolake.sources.exports import export_delimited
from recolake.sources.folders import Folder
from recolake.sources.inputs import RatingSource, read_tables
from recolake.sources.models import read_mllib_model, save_model, resolve_model
from recolake.sources.schemas import TAG_KINDS
from recolake.sources.scratch import stage

RECOMMENDATION_KEY = ["user_id", "list_rank"]

# Compare fold-in scores at this precision so that floating-point error cannot reorder games.
SCORE_DECIMAL_PLACES = 6


@job
def hybrid_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    preset: str = "hybrid-partial",
    min_ratings: int = MIN_TRAINING_RATINGS,
) -> DataFrame:
    """Build a training set from frequent users' ratings and the preset's tag pseudo-ratings.

    Each tag rates its games as 1, which connects similar games even if few users rated them.
    """
    tag_kinds = ratings.get_preset_tag_kinds(preset)
    return _load_training_set(spark, data_dir, RatingSource(), min_ratings, tag_kinds)


@job
def train_factor_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: RatingSource = RatingSource(),
    settings: AlsSettings = AlsSettings(),
    min_ratings: int = MIN_TRAINING_RATINGS,
) -> DataFrame:
    """Fit and save a collaborative filtering model on users with at least ``min_ratings``."""
    return train_hybrid_model(
        spark,
        data_dir,
        output_dir,
        tag_kinds=(),
        source=source,
        settings=settings,
        min_ratings=min_ratings,
    )


@job
def train_hybrid_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tag_kinds: Sequence[str] = TAG_KINDS,
    source: RatingSource = RatingSource(),
    settings: AlsSettings = AlsSettings(),
    min_ratings: int = MIN_TRAINING_RATINGS,
) -> DataFrame:
    """Fit and save a model with tags as pseudo-users, so that similar games get similar vectors."""
    work = Workspace(spark, data_dir, output_dir)
    training_set = _load_training_set(spark, data_dir, source, min_ratings, tag_kinds)
    return als.fit(
        training_set, settings, store=partial(save_model, folder=work.output / "model")
    )


@job
def refit_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
    min_ratings: int = MIN_TRAINING_RATINGS,
) -> DataFrame:
    """Warm-start training from a saved model's game vectors and predict the training ratings.

    The model's rank is unchanged and no new games are added.
    """
    work = Workspace(spark, data_dir, output_dir)
    initial_vectors = als.vectors_of(resolve_model(spark, data_dir, model_dir), "game")
    eligible_ratings = ratings.filter_by_min_ratings(
        RatingSource().read(spark, data_dir), min_ratings
    )
    training_set = stage(semi_join(eligible_ratings, initial_vectors, ["game_id"]))
    model = als.refit(
        training_set,
        initial_vectors,
        settings,
        partial(save_model, folder=work.output / "model"),
    )
    return als.predict(training_set, model)


@job
def import_model_folder(
    spark: SparkSession,
    model_dir: str,
    output_dir: str | None = None,
    *,
    ids_dir: str | None = None,
) -> DataFrame:
    """Import an MLlib matrix factorization model of any rank and save it in recolake's format.

    ``ids_dir`` points to a Parquet mapping table of ``side``, ``id`` and ``entity_id``, for models
    whose user and game ids were remapped to fit in 32 bits.
    """
    id_map = spark.read.parquet(str(ids_dir)) if ids_dir else None
    model = read_mllib_model(Folder(spark, str(model_dir)), id_map)
    return save_model(model, resolve_output_folder(spark, output_dir) / "model")


@job
def generate_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Export each user's top games from a saved model. Rated games are removed at serving time."""
    work = Workspace(spark, data_dir, output_dir)
    recs = _build_recommendation_lists(
        resolve_model(spark, data_dir, model_dir), list_length
    )
    export_df = recs.select("user_id", "game_id", "list_rank")
    export_folder = export_delimited(export_df, work.output / "recommendations", ";")
    return spark.read.csv(export_folder.path, export_df.schema, sep=";").select(
        recs.columns
    )


@job
def approx_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Approximate each user's top games from a saved model by scoring only candidate clusters."""
    model = resolve_model(spark, data_dir, model_dir)
    user_vectors = als.vectors_of(model, "user")
    game_vectors = als.vectors_of(model, "game")
    recs = approximate_top_games(user_vectors, game_vectors, list_length)
    return recs.withColumn("list_rank", col("list_rank") + 1)


@job
def refresh_stored_recs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Upsert a saved model's recommendations into the serving table.

    Returns the merged table with each row's ``outcome``. Rows are replaced by user and rank and
    never deleted, so users missing from the model keep their recommendations.
    """
    table = Workspace(spark, data_dir, output_dir).continued(
        "stored_recs", RECOMMENDATION_KEY
    )
    new_recs = _build_recommendation_lists(
        resolve_model(spark, data_dir, model_dir), list_length
    )
    merged_recs = stage(
        upsert_with_outcomes(table.read(), new_recs, RECOMMENDATION_KEY)
    )
    table.upsert(
        merged_recs.filter(col("outcome").isin("inserted", "replaced")).drop("outcome")
    )
    return merged_recs


@job
def recommend_for_recent_raters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    min_ratings: int = MIN_TRAINING_RATINGS,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Replay site writes and refresh the affected users' recommendations between training runs.

    A user with at least ``min_ratings`` is refreshed if they are missing from the model or have new
    or changed ratings. Their vector is computed by fold-in, holding the game vectors fixed. The
    model is saved with the new vectors, and the recommendations are upserted into the serving table.
    """
    work = Workspace(spark, data_dir, output_dir)
    model = resolve_model(spark, data_dir, model_dir)
    game_vectors = als.vectors_of(model, "game")
    current_ratings = replay_site_writes(spark, data_dir, work.output.path)
    users_to_refresh = stage(
        ratings.find_users_to_refresh(
            current_ratings,
            work.read("ratings"),
            als.vectors_of(model, "user"),
            min_ratings,
        )
    )
    fold_in_ratings = semi_join(
        semi_join(current_ratings, users_to_refresh, ["user_id"]),
        game_vectors,
        ["game_id"],
    )
    user_vectors = als.fold_in(fold_in_ratings, game_vectors)

    def save_vectors() -> None:
        updates = user_vectors.select(
            lit("user"), "user_id", col("features").cast("array<float>")
        )
        save_model(
            upsert(model, updates.toDF(*model.columns), ["side", "entity_id"]),
            work.output / "model",
        )

    def publish_recs() -> DataFrame:
        top_games = best_games(
            user_vectors, game_vectors, list_length, places=SCORE_DECIMAL_PLACES
        )
        recs = stage(top_games.withColumn("list_rank", col("list_rank") + 1))
        work.continued("stored_recs", RECOMMENDATION_KEY).upsert(recs.drop("score"))
        return recs

    return run_concurrently(spark, publish_recs, save_vectors)[0]


@job
def train_and_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: AlsSettings = AlsSettings(),
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Train the production model, publish recommendations and statistics, and return served lists.

    Served lists exclude games the user has already rated. Users with too few ratings to train on,
    or with no remaining recommendations, fall back to the most popular games.
    """
    work = Workspace(spark, data_dir, output_dir)
    current_ratings = work.read("ratings")

    def publish_recs() -> DataFrame:
        model = train_factor_model(spark, data_dir, work.output.path, settings=settings)
        return work.table("stored_recs", RECOMMENDATION_KEY).replace(
            _build_recommendation_lists(model, list_length)
        )

    def publish_stats() -> list[int]:
        stats = work.table("game_statistics", ["game_id"]).replace(
            stats_by_game(current_ratings)
        )
        return most_popular(stats, "game_id", list_length)

    recs, popular_game_ids = run_concurrently(spark, publish_recs, publish_stats)
    return lists_per_user(recs, current_ratings, popular_game_ids)


def _load_training_set(
    spark: SparkSession,
    data_dir: str,
    source: RatingSource,
    min_ratings: int,
    tag_kinds: Sequence[str],
) -> DataFrame:
    user_ratings = ratings.filter_by_min_ratings(
        source.read(spark, data_dir), min_ratings
    )
    if not tag_kinds:
        return ratings.build_training_set(user_ratings)
    links, tags = read_tables(spark, data_dir, "game_links", "catalog_tags")
    return ratings.build_training_set(
        user_ratings, ratings.tag_ratings(links, tags, tag_kinds)
    )


def _build_recommendation_lists(model: DataFrame, list_length: int) -> DataFrame:
    recs = best_games(
        als.vectors_of(model, "user"), als.vectors_of(model, "game"), list_length
    )
    return recs.select("user_id", (col("list_rank") + 1).alias("list_rank"), "game_id")
