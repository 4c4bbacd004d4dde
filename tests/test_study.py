"""End-to-end tests for the severity study, including restart after an interrupted run."""

import pytest
from pyspark.sql import DataFrameWriter

from roadtoll.plans.equipment import SHARE_REPORTS
from roadtoll.plans.frequencies import FREQUENCY_REPORTS
from roadtoll.plans.report import print_study_report
from roadtoll.plans.study import run_severity_study
from tests.compare import collect_sorted_rows
from tests.stops import stop_at_write

REPORTS = [*SHARE_REPORTS, *FREQUENCY_REPORTS]
CHECKS = ["recon_person_count", "recon_max_severity", "recon_equipment_shares"]


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("study")


@pytest.fixture(scope="module")
def files_at_the_stop(spark, awkward, output):
    with stop_at_write(output / "reports", 5):
        run_severity_study(spark, awkward, str(output))
    return set(output.rglob("*.parquet"))


@pytest.fixture(scope="module")
def summary(spark, awkward, output, files_at_the_stop):
    return run_severity_study(spark, awkward, str(output))


def test_restart_keeps_completed_outputs_and_writes_remaining(
    output, files_at_the_stop, summary
):
    assert files_at_the_stop and files_at_the_stop < set(output.rglob("*.parquet"))
    assert not list(output.rglob("_draft*"))


def test_summary_contains_weighted_precision_and_recall(summary):
    metrics = collect_sorted_rows(summary.where(~summary.report.isin(REPORTS)))
    assert [row[:3] for row in metrics] == [
        ("train_severity_forest", "weighted_precision", None),
        ("train_severity_forest", "weighted_recall", None),
    ]
    assert all(0 < row[3] <= 1 for row in metrics)


def test_study_tolerates_unexpected_code(spark, stray_code):
    summary = run_severity_study(spark, stray_code)
    assert collect_sorted_rows(
        summary.where("report = 'freq_month'"), "item", "value"
    ) == [("6", 200)]
    assert collect_sorted_rows(summary.where("score IS NOT NULL"), "score") == [
        (1,),
        (1,),
    ]


def test_report_ends_with_metrics_despite_unexpected_code(spark, stray_code, capsys):
    lines = collect_sorted_rows(
        print_study_report(spark, stray_code), "line_no", "item", "score"
    )
    assert [line[1:] for line in lines[-2:]] == [
        ("weighted_recall", 1),
        ("weighted_precision", 1),
    ]
    assert "took" in capsys.readouterr().out.splitlines()[-1]


def test_large_study_does_not_cache_empty_feature_slots(spark, many_rows, fitted_slots):
    summary = run_severity_study(spark, many_rows)
    assert fitted_slots == [3]
    assert collect_sorted_rows(
        summary.where("report = 'freq_month'"), "item", "value"
    ) == [("6", 400_000)]
    assert collect_sorted_rows(summary.where("score IS NOT NULL"), "score") == [
        (1,),
        (1,),
    ]


def test_large_study_report_does_not_cache_empty_feature_slots(
    spark, many_rows, fitted_slots
):
    lines = collect_sorted_rows(
        print_study_report(spark, many_rows), "line_no", "item", "score"
    )
    assert fitted_slots == [3]
    assert [line[1:] for line in lines[-2:]] == [
        ("weighted_recall", 1),
        ("weighted_precision", 1),
    ]


def test_writes_after_details_table_run_sequentially(
    spark, stray_code, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    active_writes = set()
    concurrency_counts = []

    def counting_write(writer, path, **options):
        active_writes.add(path)
        if (tmp_path / "details").exists():
            concurrency_counts.append(len(active_writes))
        original_write(writer, path, **options)
        active_writes.remove(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", counting_write)
    run_severity_study(spark, stray_code, str(tmp_path))
    assert len(concurrency_counts) > len(REPORTS + CHECKS) and set(
        concurrency_counts
    ) == {1}


def test_printing_completed_study_does_not_shuffle(
    spark, awkward, output, summary, monkeypatch
):
    original_collect = type(summary).collect
    executed_plans = []

    def recording_collect(df):
        executed_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr("roadtoll.plans.report.run_severity_study", lambda *_: summary)
    monkeypatch.setattr(type(summary), "collect", recording_collect)
    print_study_report(spark, awkward, str(output))
    assert len(executed_plans) > len(REPORTS) and not any(
        "Exchange" in plan for plan in executed_plans
    )
