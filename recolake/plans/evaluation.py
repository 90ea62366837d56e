"""Jobs that evaluate ranked runs against relevance judgments and build metric leaderboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, rtrim

from recolake.operators import diversity, measures, reports
from recolake.operators.folds import FOLDS
from recolake.operators.measures import LIST_KEY, RUN_KEY
from recolake.operators.merge import semi_join
from recolake.operators.partitioning import prepare_semi_join_keys
from recolake.plans.workspace import resolve_output_folder
from recolake.registry import job
from recolake.session import run_concurrently
from recolake.sources import experiment_files
from recolake.sources.folders import Folder
from recolake.sources.inputs import read_table, read_tables
from recolake.sources.scratch import stage
from recolake.sources.table import Table


@job
def export_run_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ranked runs as evaluator text files, one folder per run, and read them back.

    Previously exported runs are overwritten.
    """
    root = resolve_output_folder(spark, output_dir) / "runs"
    runs = experiment_files.gathered_by_list(read_table(spark, data_dir, "run_rows"))
    return experiment_files.read_runs(root, experiment_files.write_runs(runs, root))


@job
def evaluate_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute all per-user metrics for every judged list and write a report for each run.

    Runs that already have a report are not evaluated again.
    """
    runs, qrels = read_tables(spark, data_dir, "run_rows", "qrels")
    return _write_missing_reports(
        runs, qrels, resolve_output_folder(spark, output_dir) / "reports"
    )


@job
def evaluate_run_folders(
    spark: SparkSession,
    runs_dir: str,
    output_dir: str | None = None,
    *,
    judgments_dir: str,
    fold_count: int = FOLDS,
) -> DataFrame:
    """Evaluate runs as ``evaluate_runs`` does, from folders of run files and judgment files."""
    runs = experiment_files.read_runs(Folder(spark, str(runs_dir)))
    qrels = experiment_files.read_judgments(
        Folder(spark, str(judgments_dir)), fold_count
    )
    return _write_missing_reports(
        runs, qrels, resolve_output_folder(spark, output_dir) / "reports"
    )


@job
def precision_and_f_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision at 5, 10 and 100 and the set-based F-measure for each list."""
    return _compute_metrics(spark, data_dir, "p_5", "p_10", "p_100", "set_f")


@job
def reciprocal_rank_and_ap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reciprocal rank and average precision for each list."""
    return _compute_metrics(spark, data_dir, "recip_rank", "avg_precision")


@job
def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normalized discounted cumulative gain (NDCG) at 5, 10 and 100 for each list."""
    return _compute_metrics(spark, data_dir, "ndcg_5", "ndcg_10", "ndcg_100")


@job
def expected_reciprocal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected reciprocal rank (ERR) for each list."""
    return _compute_metrics(spark, data_dir, "err")


@job
def rating_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE and MAE of each list's scores against the user's held-out ratings.

    Both errors are null for a list in which no judged game has a finite score.
    """
    return _compute_metrics(spark, data_dir, "pair_count", "rmse", "mae")


@job
def bpref_and_inferred_ap(
    spark: SparkSession, data_dir: str, *, min_grades: Sequence[int] = (1, 4)
) -> DataFrame:
    """Compute bpref and inferred AP for each list at each relevance threshold in ``min_grades``.

    Both metrics account for unjudged games.
    """
    return _compute_metrics(
        spark, data_dir, "min_grade", "bpref", "inf_ap", min_grades=min_grades
    )


@job
def exposure_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient of game exposure in each run's top 10 and top 100.

    0 means that all games get equal exposure, and 1 that a single game gets all of it.
    """
    runs, qrels = read_tables(spark, data_dir, "run_rows", "qrels")
    return diversity.gini(measures.assign_positions(runs), qrels)


@job
def mean_self_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the novelty of each run's top 10 and top 100 as mean self-information in bits.

    The smaller the share of training users who rated a game, the higher its self-information.
    """
    runs, qrels = read_tables(spark, data_dir, "run_rows", "qrels")
    return diversity.self_information(measures.assign_positions(runs), qrels)


@job
def compare_models_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a paired t-statistic for each metric and pair of models.

    Each pair is compared over the users for whom both models have a judged list in the same fold.
    """
    return reports.paired_comparison(
        stage(_compute_metrics(spark, data_dir, *reports.USER_MEASURES))
    )


@job
def run_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_grade: int = 1,
) -> DataFrame:
    """Build a leaderboard of all metrics per model directly from ranked runs and judgments.

    Games with a grade of at least ``min_grade`` count as relevant.
    """
    runs, qrels = read_tables(spark, data_dir, "run_rows", "qrels")
    ranked_lists = stage(measures.assign_positions(runs).drop("list_rank"))
    run_metrics = reports.run_measures(
        ranked_lists,
        qrels,
        measures.evaluate_ranked_lists(ranked_lists, qrels, [min_grade]),
    )
    return publish_leaderboard(run_metrics, resolve_output_folder(spark, output_dir))


@job
def complete_run_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_grade: int = 1,
) -> DataFrame:
    """Build the leaderboard over all judged users, penalizing runs for users without a list.

    Those users score 0 on every metric except the rating errors, including in the written reports.
    """
    runs, qrels = read_tables(spark, data_dir, "run_rows", "qrels")
    output = resolve_output_folder(spark, output_dir)
    ranked_lists = stage(measures.assign_positions(runs).drop("list_rank"))
    list_metrics = measures.evaluate_ranked_lists(ranked_lists, qrels, [min_grade])
    all_user_metrics = stage(
        reports.with_unlisted_users(list_metrics, ranked_lists, qrels)
    )
    leaderboard, _ = run_concurrently(
        spark,
        lambda: publish_leaderboard(
            reports.run_measures(ranked_lists, qrels, all_user_metrics), output
        ),
        lambda: experiment_files.write_user_reports(
            reports.as_lines(all_user_metrics), output / "complete_reports"
        ),
    )
    return leaderboard


@job
def average_measure_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    reports_dir: str | None = None,
) -> DataFrame:
    """Average each metric over all users of a run and write any missing summaries.

    Reports are read from the folders under ``reports_dir`` if set, otherwise from ``saved_files``.
    """
    lines = reports.user_lines(_read_report_files(spark, data_dir, reports_dir))
    return _write_summary(lines, resolve_output_folder(spark, output_dir))


@job
def report_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    reports_dir: str | None = None,
) -> DataFrame:
    """Build a leaderboard from the reports in ``reports_dir``, or in ``saved_files`` by default.

    A model's metric is the unweighted mean across folds, or null if any fold is missing it.
    """
    lines = reports.all_lines(_read_report_files(spark, data_dir, reports_dir))
    return publish_leaderboard(
        reports.reported_run_measures(lines), resolve_output_folder(spark, output_dir)
    )


@job
def load_evaluator_folders(
    spark: SparkSession,
    reports_dir: str,
    output_dir: str | None = None,
    *,
    metrics_dir: str | None = None,
) -> DataFrame:
    """Load an external evaluator's report folders and metric files into the ``measures`` table.

    Also writes each run's summary and the leaderboard. Rows from metric files have no ``subject``.
    """
    output = resolve_output_folder(spark, output_dir)
    metric_root = Folder(spark, str(metrics_dir)) if metrics_dir else None
    files = experiment_files.read_evaluator_files(
        Folder(spark, str(reports_dir)), metric_root
    )
    lines = stage(reports.all_lines(files))
    normalized_lines = lines.withColumn("measure_name", rtrim("measure_name", lit(":")))
    table, *_ = run_concurrently(
        spark,
        lambda: Table(output / "measures").replace(
            normalized_lines.withColumnRenamed("value", "measure_value")
        ),
        lambda: _write_summary(lines.dropna(subset="subject"), output),
        lambda: publish_leaderboard(reports.reported_run_measures(lines), output),
    )
    return table


def publish_leaderboard(run_metrics: DataFrame, output: Folder) -> DataFrame:
    """Write the per-run metrics, then export and return the leaderboard built from them."""
    leaderboard = reports.leaderboard(
        Table(output / "run_measures").replace(run_metrics)
    )
    experiment_files.export_leaderboard(leaderboard, output / "leaderboard")
    return leaderboard


def _write_summary(user_lines: DataFrame, output: Folder) -> DataFrame:
    averages = stage(reports.line_averages(user_lines))
    summary_lines = averages.withColumnRenamed("mean_value", "value")
    experiment_files.write_summaries(summary_lines, output / "summaries")
    return averages


def _compute_metrics(
    spark: SparkSession, data_dir: str, *columns: str, min_grades: Sequence[int] = (1,)
) -> DataFrame:
    runs, qrels = read_tables(spark, data_dir, "run_rows", "qrels")
    return measures.measured(runs, qrels, min_grades).select(*LIST_KEY, *columns)


def _write_missing_reports(
    runs: DataFrame, qrels: DataFrame, root: Folder
) -> DataFrame:
    """Evaluate runs that have no report and write their reports.

    Returns metrics for all runs, reading those of previously evaluated runs from their reports.
    """
    pending_runs = experiment_files.unreported(runs, root)
    new_metrics = stage(
        measures.measured(pending_runs, qrels).select(*LIST_KEY, *reports.USER_MEASURES)
    )
    all_metrics = new_metrics
    if root.names():
        existing_lines = reports.user_lines(experiment_files.read_report_files(root))
        matching_lines = semi_join(
            existing_lines, prepare_semi_join_keys(runs, RUN_KEY), RUN_KEY
        )
        all_metrics = new_metrics.unionByName(
            reports.measures_from_lines(matching_lines)
        )
    experiment_files.write_user_reports(reports.as_lines(new_metrics), root)
    return all_metrics


def _read_report_files(
    spark: SparkSession, data_dir: str, reports_dir: str | None
) -> DataFrame:
    if reports_dir:
        return experiment_files.read_report_files(Folder(spark, str(reports_dir)))
    return read_table(spark, data_dir, "saved_files")
