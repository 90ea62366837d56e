"""Ranking metrics that evaluate each ranked list against its user's held-out ratings.

The definitions follow Manning, Raghavan and Schütze (2008) for precision, F and average
precision, Järvelin and Kekäläinen (2002) for nDCG, Chapelle et al. (2009) for ERR, Buckley and
Voorhees (2004) for bpref, and Yilmaz and Aslam (2006) for inferred average precision.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit

from recolake.functions.parsing import finite_or_null
from recolake.operators.ordering import has_skewed_group, running_sums, top_per_group
from recolake.operators.partitioning import (
    with_lookup_join_hint,
    in_bounded_tasks,
    join_summary,
)

RUN_KEY = ["model_name", "fold"]
LIST_KEY = [*RUN_KEY, "user_id"]

CUTOFFS = (5, 10, 100)
MAX_GRADE = 5

# Avoids division by zero in inferred precision when no higher-ranked game is judged.
SMOOTHING = 1e-5

_QRELS_KEY = ["fold", "user_id"]

# The probability, used in ERR, that a user is satisfied with a game and stops browsing.
_STOP_PROBABILITY = (
    f"((pow(2, least(greatest(rating, 0), {MAX_GRADE})) - 1) / pow(2, {MAX_GRADE}))"
)

# Summed cumulatively over each list, including the current row.
_RUNNING_SUM_EXPRS = {
    "hits": "if(rating >= min_grade, 1, 0)",
    "misses": "if(rating < min_grade, 1, 0)",
    "log_going_on": f"log1p(-{_STOP_PROBABILITY})",
}


def measured(
    runs: DataFrame, qrels: DataFrame, min_grades: Sequence[int] = (1,)
) -> DataFrame:
    """Apply ``evaluate_ranked_lists`` to raw runs, which may have rank gaps and duplicate games."""
    split = has_skewed_group(runs, LIST_KEY)
    return evaluate_ranked_lists(
        assign_positions(runs, split), qrels, min_grades, split=split
    )


def assign_positions(runs: DataFrame, split: bool | None = None) -> DataFrame:
    """Deduplicate each list's games and assign each a consecutive, 1-based ``position``.

    A duplicated game keeps its minimum rank and its maximum finite ``score``. ``split`` indicates
    whether any list is skewed; it is detected from the data if ``None``.
    """
    if split is None:
        split = has_skewed_group(runs, LIST_KEY)
    # Without skew, one shuffle on the list key serves both deduplication and row numbering.
    input_runs, partition_keys = (
        (runs, [*LIST_KEY, "game_id"])
        if split
        else (runs.repartition(*LIST_KEY), LIST_KEY)
    )
    deduplicated = (
        in_bounded_tasks(input_runs, partition_keys, runs.count())
        .groupBy(*LIST_KEY, "game_id")
        .agg(
            F.min("list_rank").alias("list_rank"),
            F.max(finite_or_null(col("score"))).alias("score"),
        )
    )
    return running_sums(
        deduplicated, LIST_KEY, ["list_rank", "game_id"], {"position": lit(1)}, split
    )


def evaluate_ranked_lists(
    ranked_lists: DataFrame,
    qrels: DataFrame,
    min_grades: Sequence[int] = (1,),
    cutoffs: Sequence[int] = CUTOFFS,
    split: bool | None = None,
    is_materialized: bool = False,
) -> DataFrame:
    """Compute all metrics per ``min_grade`` for each list whose user has relevance judgments.

    ``ranked_lists`` is the output of ``assign_positions``. A game is relevant if it is rated at
    least ``min_grade``. Unjudged games only affect list length, so they are aggregated into one
    row early. Spark prunes any metric that the caller does not select. ``split`` indicates whether
    a list may have too many judged games for one task; it is detected from the data if ``None``.
    If ``is_materialized`` is set, the lists are scanned twice to avoid a shuffle.
    """
    if split is None:
        split = has_skewed_group(qrels, _QRELS_KEY)
    min_grade = explode(lit(list(min_grades)))
    judged = _join_judgments(ranked_lists, qrels, is_materialized).withColumn(
        "min_grade", min_grade
    )
    increments = {name: F.expr(expr) for name, expr in _RUNNING_SUM_EXPRS.items()}
    group_keys = [*LIST_KEY, "min_grade"]
    metric_exprs = _measure_exprs(cutoffs)
    ndcg_columns = {
        f"ndcg_{k}": F.expr(f"least({_safe_divide(f'ndcg_{k}', f'ideal_{k}')}, 1)")
        for k in cutoffs
    }
    return (
        running_sums(judged, group_keys, ["position"], increments, split)
        .transform(
            join_summary,
            _judgment_counts(qrels, min_grades),
            [*_QRELS_KEY, "min_grade"],
        )
        .groupBy(*group_keys, "relevant")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()))
        .join(_ideal_gains(qrels, cutoffs), _QRELS_KEY, "left")
        .withColumns(ndcg_columns)
        .select(*group_keys, *metric_exprs)
    )


def _join_judgments(
    ranked_lists: DataFrame, qrels: DataFrame, is_materialized: bool
) -> DataFrame:
    """Return a row per judged game and one per list for the rest; ``games`` sums to list length."""
    judgments = qrels.select(*_QRELS_KEY, "game_id", "rating")

    def aggregate_games(joined: DataFrame, count_expr: str) -> DataFrame:
        return joined.groupBy(
            *LIST_KEY,
            "rating",
            F.expr("if(rating IS NULL, NULL, position) AS position"),
        ).agg(F.expr(f"{count_expr} AS games"), F.expr("max(score - rating) AS error"))

    if not is_materialized:
        return aggregate_games(
            ranked_lists.join(judgments, [*_QRELS_KEY, "game_id"], "left"), "count(*)"
        )
    # The join shuffles a list across partitions, so count its games while they are co-located.
    lengths = ranked_lists.groupBy(*LIST_KEY).agg(F.expr("count(*) AS games"))
    judged = aggregate_games(
        ranked_lists.join(with_lookup_join_hint(judgments), [*_QRELS_KEY, "game_id"]),
        "count(*) - 1",
    )
    return judged.unionByName(lengths, allowMissingColumns=True)


def _measure_exprs(cutoffs: Sequence[int]) -> dict[str, str]:
    """Return each metric as a SQL aggregate over a list's rows. nDCG is not normalised yet."""
    is_relevant = "rating >= min_grade"

    def mean_over_relevant(value_expr: str) -> str:
        return _safe_divide(
            f"sum({value_expr}) FILTER (WHERE {is_relevant})", "relevant"
        )

    bpref_penalty = _safe_divide(
        "least(misses, relevant)", "least(relevant, irrelevant)"
    )
    precision_above = (
        f"(hits - 1 + {SMOOTHING}) / (hits - 1 + misses + 2 * {SMOOTHING})"
    )
    return {
        **{
            f"p_{k}": f"count_if({is_relevant} AND position <= {k}) / {k}"
            for k in cutoffs
        },
        "set_f": f"2 * count_if({is_relevant}) / (sum(games) + relevant)",
        "recip_rank": _safe_divide("1", f"min(position) FILTER (WHERE {is_relevant})"),
        "avg_precision": mean_over_relevant("hits / position"),
        **{f"ndcg_{k}": _discounted_gain(k) for k in cutoffs},
        "err": f"coalesce(sum({_STOP_PROBABILITY} / position * exp(log_going_on) / (1 - {_STOP_PROBABILITY})), 0)",
        "bpref": mean_over_relevant(f"1 - {bpref_penalty}"),
        "inf_ap": mean_over_relevant(
            f"(1 + (position - 1) * {precision_above}) / position"
        ),
        "pair_count": "count(error)",
        "rmse": "sqrt(avg(error * error))",
        "mae": "avg(abs(error))",
    }


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def _discounted_gain(cutoff: int) -> str:
    return f"sum(rating / log2(position + 1)) FILTER (WHERE rating > 0 AND position <= {cutoff})"


def _judgment_counts(qrels: DataFrame, min_grades: Sequence[int]) -> DataFrame:
    return (
        qrels.withColumn("min_grade", explode(lit(list(min_grades))))
        .groupBy(*_QRELS_KEY, "min_grade")
        .agg(
            F.expr("count_if(rating >= min_grade) AS relevant"),
            F.expr("count_if(rating < min_grade) AS irrelevant"),
        )
    )


def _ideal_gains(qrels: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    ideal_ranking = top_per_group(
        qrels, _QRELS_KEY, [desc("rating")], max(cutoffs), "position"
    )
    gains = (F.expr(f"{_discounted_gain(k)} AS ideal_{k}") for k in cutoffs)
    return ideal_ranking.groupBy(*_QRELS_KEY).agg(*gains)
