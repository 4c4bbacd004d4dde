"""Check the inputs and outputs of the ingest jobs. The invalid lines here are synthetic."""

import gzip

import pytest

from roadtoll.feeds import FEEDS, PERSONS, PLACES
from roadtoll.jobs import JOBS
from roadtoll.plans.details import adhoc_sql_reports, build_details
from roadtoll.plans.frequencies import freq_light_severity
from roadtoll.plans.ingest import ingest_persons, strict_delivery_load
from roadtoll.sources.provenance import OutputFolderConflictError
from tests.awkward import generate_edge_case_lines
from tests.compare import assert_same_rows, query_reference, collect_sorted_rows
from tests.inputs import add_file, text, write_source


def test_headerless_csv_input_produces_same_wide_table(spark, awkward, tmp_path):
    for feed, lines in generate_edge_case_lines().items():
        content = "".join(f"{line.raw_line or ''}\r\n" for line in lines)
        (tmp_path / f"{feed.line_table}.csv").write_bytes(content.encode())
    assert_same_rows(
        build_details(spark, str(tmp_path)), query_reference("build_details", awkward)
    )


def test_source_accepts_per_feed_path(spark, tmp_path):
    path = tmp_path / "people.txt.gz"
    path.write_bytes(gzip.compress(f"{text(PERSONS, inj_raw=2)}\nheader\n".encode()))
    assert collect_sorted_rows(
        ingest_persons(spark, {"persons": str(path)}), "injury"
    ) == [(4,)]


def test_missing_feed_error_includes_feed_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="persons"):
        ingest_persons(spark, str(tmp_path))


def test_build_details_writes_tables_and_registers_views(spark, awkward, tmp_path):
    details_df = build_details(spark, awkward, str(tmp_path))
    expected_rejects = query_reference("ingest_rejects", awkward)
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_same_rows(
        quarantine_df.select(expected_rejects.column_names), expected_rejects
    )
    for feed in FEEDS:
        feed_df = spark.read.parquet(f"{tmp_path}/{feed.name}")
        assert_same_rows(feed_df, query_reference(f"ingest_{feed.name}", awkward))
    schema_rows = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/details_schema"))
    assert schema_rows == [
        (position, *column) for position, column in enumerate(details_df.dtypes)
    ]
    expected_persons = query_reference("ingest_persons", awkward)
    assert_same_rows(spark.table("details"), query_reference("build_details", awkward))
    assert_same_rows(
        spark.table("safety"), expected_persons.drop_columns(["severity", "inj_raw"])
    )
    assert_same_rows(
        spark.table("injury"), expected_persons.select(["num_acc", "inj_raw"])
    )
    typed_report_df = freq_light_severity(spark, str(tmp_path))
    assert_same_rows(typed_report_df, query_reference("freq_light_severity", awkward))


def test_strict_ingest_is_atomic(spark, tmp_path):
    valid_source = write_source(tmp_path / "sound", {PERSONS: [text(PERSONS)] * 2})
    assert ingest_persons(spark, valid_source, strict=True).count() == 2
    invalid_source = write_source(tmp_path / "faulty", {PERSONS: [text(PERSONS), None]})
    with pytest.raises(Exception, match="Bad line in person_lines"):
        ingest_persons(spark, invalid_source, f"{tmp_path}/out", strict=True)
    assert [entry.name for entry in (tmp_path / "out").iterdir()] == ["_made_from"]


def test_resuming_output_folder_requires_same_input_and_settings(spark, tmp_path):
    source = write_source(tmp_path / "in", {PERSONS: [text(PERSONS), None]})
    output = f"{tmp_path}/out"
    files = ingest_persons(spark, source, output).inputFiles()
    assert ingest_persons(spark, source, output).inputFiles() == files
    with pytest.raises(OutputFolderConflictError, match="strict"):
        ingest_persons(spark, source, output, strict=True)
    with pytest.raises(OutputFolderConflictError, match="whole_deliveries"):
        strict_delivery_load(spark, source, output)
    add_file(source, PERSONS, [text(PERSONS)])
    for job in (
        "ingest_persons",
        "build_details",
        "train_severity_forest",
        "run_severity_study",
    ):
        with pytest.raises(OutputFolderConflictError, match="person_lines"):
            JOBS[job](spark, source, output)


def test_rejected_delivery_is_excluded_from_all_tables(spark, tmp_path):
    for week in (1, 2):
        (tmp_path / f"week{week}").mkdir()
        for feed in FEEDS:
            line = (
                "cut,short"
                if (week, feed) == (2, PLACES)
                else f"{week}{text(feed)[1:]}"
            )
            (tmp_path / f"week{week}" / f"{feed.name}.csv").write_text(line)
    source = {feed.name: f"{tmp_path}/week*/{feed.name}.csv" for feed in FEEDS}
    delivery_status_df = strict_delivery_load(spark, source, f"{tmp_path}/out").drop(
        "delivery_id"
    )
    assert collect_sorted_rows(delivery_status_df) == [
        (4, 0, True, 1, 1, 1, 1),
        (4, 1, False, 0, 0, 0, 0),
    ]
    for feed in FEEDS:
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out/{feed.name}"), feed.columns[0]
        ) == [(1,)]


def test_adhoc_sql_accepts_column_names_without_underscores(spark, awkward):
    sql = """SELECT bigint(Year - YearBorn) AS age, count(*) AS ct FROM details
             WHERE victim = 1 AND Num_Acc IN (SELECT Num_Acc FROM injury WHERE inj IS NOT NULL)
             GROUP BY age"""
    expected = query_reference("freq_driver_age", awkward).select(["age", "ct"])
    assert_same_rows(adhoc_sql_reports(spark, awkward, sql, short_names=True), expected)
