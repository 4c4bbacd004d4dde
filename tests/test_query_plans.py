"""Check the physical plan properties that determine job performance on large inputs."""

import re

import pytest

from roadtoll.feeds import FEEDS
from roadtoll.jobs import JOBS
from roadtoll.model import rows as model_rows
from roadtoll.operators.parsing import parse_valid_lines
from roadtoll.plans.ingest import ingest_all
from roadtoll.sources.lines import read_lines
from roadtoll.storage import exists, stash


@pytest.fixture
def plan_of(spark, capsys):
    def explain(job, source, **settings):
        JOBS[job](spark, source, **settings).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def typed(spark, awkward, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("typed"))
    ingest_all(spark, awkward, output)
    return output


def get_scanned_columns(plan):
    """Return the data columns read by each scan, excluding underscore-prefixed row index columns."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return sorted(re.findall(r"\b([a-z]\w*):", schema) for schema in schemas)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_validation_and_parsing_share_one_codegen_stage(spark, capsys, awkward, feed):
    parse_valid_lines(read_lines(spark, awkward, feed), feed).explain()
    *operators, scan = capsys.readouterr().out.strip().splitlines()[1:]
    assert "FileScan" in scan and all("*(1)" in operator for operator in operators)


def test_rollup_uses_one_scan_and_one_shuffle(plan_of, awkward):
    plan = plan_of("rollup_accident", awkward)
    assert get_scanned_columns(plan) == [["raw_line"]]
    assert plan.count("hashpartitioning") == 1 and "partial_max" in plan


@pytest.mark.parametrize(
    "job", ["freq_light_severity", "freq_driver_age", "conditions_cube"]
)
def test_reports_scan_each_feed_once_and_run_in_jvm(plan_of, awkward, as_if_large, job):
    plan = plan_of(job, awkward)
    assert get_scanned_columns(plan) == [["raw_line"]] * 4
    assert not re.search("Python|Arrow|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(
    "job",
    ["freq_month", "oversample_exact", "join_loss_audit", "person_details_current"],
)
def test_feeds_are_not_broadcast_even_when_small(plan_of, awkward, job):
    assert "Broadcast" not in plan_of(job, awkward)


@pytest.mark.parametrize("job", ["accident_frequencies", "conditions_cube"])
def test_accident_counts_avoid_hash_aggregate_on_accident_id(plan_of, awkward, job):
    plan = plan_of(job, awkward)
    post_join_plan = plan[plan.rindex(") SortMergeJoin") :]
    grouping_keys = re.findall(r"^Keys \[\d+\]: (.*)", post_join_plan, re.MULTILINE)
    assert grouping_keys and not any("num_acc" in keys for keys in grouping_keys)
    assert post_join_plan.count(") Exchange") == 1 and ") Sort\n" not in post_join_plan


def test_reports_prune_columns_of_typed_tables(plan_of, typed, as_if_large):
    scanned_columns = {
        column
        for scan in get_scanned_columns(plan_of("freq_month", typed))
        for column in scan
    }
    assert scanned_columns == {"num_acc", "vehicle_id", "month"}


def test_column_pruning_applies_to_salted_wide_table(plan_of, typed, as_if_large):
    plan = plan_of("recon_person_count", typed)
    assert "salt_num_acc" in plan and "salt_vehicle_id" in plan
    assert max(map(len, get_scanned_columns(plan))) == 2


def test_lookup_filter_is_pushed_down_to_typed_tables(plan_of, typed):
    assert (
        len(
            re.findall(
                r"PushedFilters: .*In\(num_acc", plan_of("accident_lookup", typed)
            )
        )
        >= 3
    )


def test_adhoc_sql_filter_is_pushed_down_through_salted_joins(
    plan_of, typed, as_if_large
):
    sql = "SELECT DISTINCT num_acc, ct FROM details WHERE num_acc IN (201900000000, 201900000004)"
    plan = plan_of("adhoc_sql_reports", typed, sql=sql)
    assert "salt_num_acc" in plan
    filtered_tables = re.findall(
        r"Location: .*/(\w+)\]\nPushedFilters: .*In\(num_acc,", plan
    )
    assert sorted(filtered_tables) == [
        "characteristics",
        "persons",
        "persons",
        "places",
    ]


def test_hot_accident_key_is_salted_with_default_settings(plan_of, large):
    assert "salt_num_acc" in plan_of("recon_person_count", large)


def test_predictions_join_does_not_parse_raw_lines(spark, awkward, monkeypatch):
    join_input_files = []

    def recording_materialize(df, name):
        join_input_files.extend(df.inputFiles())
        return stash(df, name)

    monkeypatch.setattr(model_rows, "stash", recording_materialize)
    assert JOBS["forest_test_predictions"](spark, awkward).count() > 0
    assert join_input_files and not any(awkward in path for path in join_input_files)
    assert not any(exists(spark, path) for path in join_input_files)


def test_store_model_rows_preserves_typed_source_tables(spark, typed):
    first_count, second_count = (
        model_rows.store_model_rows(spark, typed).count() for _ in range(2)
    )
    assert first_count == second_count > 0
