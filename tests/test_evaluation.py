import math

import pytest

from recolake.operators import measures
from recolake.plans import evaluation
from tests.support import (
    add_files,
    assert_matches_sql_definition,
    get_file_mtimes,
    read_part_lines,
    rows,
    make_saved_file,
)

# One user's ranked list of five games, with a gap in the ranks and one duplicate game.
RUN = [
    ("m", 1, 7, game_id, rank, score)
    for game_id, rank, score in [
        (1, 0, 4.5),
        (2, 1, 4.2),
        (3, 5, 4.0),
        (4, 6, 3.0),
        (5, 7, 2.0),
        (1, 9, math.inf),
    ]
]
QRELS = [(7, 1, 5, 1), (7, 3, 3, 1), (7, 26, 4, 1), (7, 2, 5, 2)]


def test_measures_match_worked_example(spark, tables, output):
    data_dir = tables(run_rows=[*RUN, ("m", 1, 8, 1, 0, 5.0)], qrels=QRELS)
    (actual,) = (
        evaluation.evaluate_runs(spark, data_dir, output)
        .drop(*measures.LIST_KEY)
        .collect()
    )
    expected = {
        "p_5": 0.4,
        "p_10": 0.2,
        "p_100": 0.02,
        "set_f": 0.5,
        "recip_rank": 1,
        "avg_precision": 0.555556,
        "ndcg_5": 0.720324,
        "ndcg_10": 0.720324,
        "ndcg_100": 0.720324,
        "err": 0.971029,
        "bpref": 0.666667,
        "inf_ap": 0.666664,
        "rmse": 0.790569,
        "mae": 0.75,
    }
    assert actual.asDict() == pytest.approx(expected, abs=1e-6)
    assert "P_5\t7\t0.4" in read_part_lines(output / "reports" / "m-fold1")

    initial_mtimes = get_file_mtimes(output)
    assert evaluation.evaluate_runs(spark, data_dir, output).count() == 1
    assert get_file_mtimes(output) == initial_mtimes
    averages = evaluation.average_measure_reports(
        spark, data_dir, reports_dir=output / "reports"
    )
    assert ("map", pytest.approx(5 / 9)) in rows(averages, "measure_name", "mean_value")


def test_complete_leaderboard_penalizes_runs_for_missing_users(spark, tables, output):
    data_dir = tables(run_rows=[*RUN, ("n", 1, 99, 1, 0)], qrels=[*QRELS, (8, 1, 5, 1)])
    leaderboard = evaluation.complete_run_leaderboard(
        spark, data_dir, output, min_grade=4
    )
    assert rows(leaderboard, "p_5", "recip_rank", "mae") == [
        (0, 0, None),
        (0.1, 0.5, 0.75),
    ]
    assert "P_5\t8\t0.0" in read_part_lines(output / "complete_reports" / "m-fold1")


def test_excludes_reports_from_other_runs(spark, tables, tmp_path, output):
    evaluation.evaluate_runs(spark, tables(run_rows=RUN, qrels=QRELS), output)
    other_data_dir = add_files(
        tmp_path / "other", run_rows=[("n", 1, 7, 1, 0)], qrels=QRELS
    )
    assert rows(
        evaluation.evaluate_runs(spark, other_data_dir, output), "model_name"
    ) == [("n",)]


def test_reexports_run_after_rows_are_appended(spark, tables, output):
    evaluation.export_run_files(spark, tables(run_rows=RUN[:1]), output)
    exported = evaluation.export_run_files(spark, tables(run_rows=RUN[1:2]), output)
    assert rows(exported.drop("run_folder")) == RUN[:2]


def test_loads_external_evaluator_folders(spark, tmp_path, output):
    files = {
        "reports/trec-run-a [1]-fold1.txt/trec-0.txt": "map 1 0.5\nmap all 0.5\nmap 2 nan",
        "reports/trec-run-a [1]-fold2/trec-0.txt": "map 1 1.0\nmap 1 1.0",
        "reports/trec-run-a [1]-fold2-summary.txt": "map 9 0.0",
        "metrics/eval-run-a [1]-fold1.txt": "Gini@10: 0.25",
        "metrics/eval-run-b-fold1.txt": "MSI@10: 3",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    input_dirs = {
        "reports_dir": tmp_path / "reports",
        "metrics_dir": tmp_path / "metrics",
    }
    assert rows(
        evaluation.load_evaluator_folders(spark, output_dir=output, **input_dirs)
    ) == [
        ("a [1]", 1, "Gini@10", None, 0.25),
        ("a [1]", 1, "map", "1", 0.5),
        *[("a [1]", 2, "map", "1", 1.0)] * 2,
        ("b", 1, "MSI@10", None, 3.0),
    ]
    assert read_part_lines(output / "summaries") == [
        "map\tall\t0.50000",
        "map\tall\t1.00000",
    ]
    assert read_part_lines(output / "leaderboard")[1].startswith("a [1],0.75,")

    (tmp_path / "reports" / "trec-run-nameless").mkdir()
    with pytest.raises(ValueError, match="names no fold"):
        evaluation.load_evaluator_folders(spark, input_dirs["reports_dir"])


def test_leaderboard_matches_sql_definition_on_skewed_data(
    spark, tables, any_group_limit
):
    data_dir = tables(
        run_rows=[
            *RUN,
            *(("m", 2, 9, game_id, game_id % 4, game_id / 9) for game_id in range(150)),
        ],
        qrels=[
            *QRELS,
            *((9, game_id, game_id % 7 - 1, 2) for game_id in range(0, 400, 3)),
        ],
    )
    assert_matches_sql_definition(
        evaluation.run_leaderboard(spark, data_dir), "run_leaderboard", data_dir
    )


@pytest.fixture
def reports(tables) -> str:
    def make_report(
        file_id: int, run_name: str, text: str, kind: str = "report"
    ) -> tuple:
        return make_saved_file(file_id, kind, text, f"reports/{run_name}/{file_id}.txt")

    # Synthetic lines that the parser should ignore.
    ignored_lines = "map all 0.9\nmap 4 nan\nMAP 4 1\nmap 4 1 1\nwarning: short list\n"
    return tables(
        saved_files=[
            make_report(
                1,
                "b-fold1",
                "map\t1\t0.0\r\n  map  2  0.0\nP_5 1 0.2\n" + ignored_lines,
            ),
            make_report(2, "b-fold1", "map 3 1.0"),
            make_report(3, "b-fold2", "map 1 1.0"),
            make_report(4, "a-fold1-fold3", "map tall 0.5"),
            make_report(
                5, "a-fold1-fold3", "Gini@10: 0.5\nGini@10: 0.7\nReach: 1", "metric"
            ),
            make_report(6, "no-folds", "map 1 1.0"),
            make_report(7, "c-fold1", "Gini@10: 0.5", "metric"),
        ]
    )


def test_reports_are_averaged_over_users_not_batches(spark, reports, output):
    assert rows(evaluation.average_measure_reports(spark, reports, output)) == [
        ("a-fold1", 3, "map", 1, 0.5),
        ("b", 1, "P_5", 1, 0.2),
        ("b", 1, "map", 3, 1 / 3),
        ("b", 2, "map", 1, 1.0),
    ]
    assert read_part_lines(output / "summaries" / "b-fold1") == [
        "P_5\tall\t0.20000",
        "map\tall\t0.33333",
    ]
    initial_mtimes = get_file_mtimes(output)
    evaluation.average_measure_reports(spark, reports, output)
    assert get_file_mtimes(output) == initial_mtimes


def test_measure_is_null_when_missing_from_any_fold(spark, reports, output):
    leaderboard = evaluation.report_leaderboard(spark, reports, output)
    assert rows(
        leaderboard, "model_name", "folds", "avg_precision", "p_5", "gini_10"
    ) == [
        ("a-fold1", 1, 0.5, None, pytest.approx(0.6)),
        ("b", 2, pytest.approx(2 / 3), None, None),
    ]
    header, *model_rows = (
        line.split(",") for line in read_part_lines(output / "leaderboard")
    )
    assert header[1:] == sorted(header[1:]) and len(header) == 19
    assert [row[0] for row in model_rows] == ["a-fold1", "b"]
