"""Tests for running jobs from the command line."""

import pytest

from roadtoll.cli import main
from roadtoll.feeds import PERSONS
from tests.compare import query_reference_pandas, collect_sorted_rows
from tests.inputs import text, write_source


def test_saves_result_in_requested_format(spark, tmp_path):
    source = write_source(tmp_path / "in", {})
    output_path = f"{tmp_path}/out"
    main(
        [
            "accident_lookup",
            source,
            "--accidents",
            "1",
            "5",
            "--save",
            output_path,
            "--format",
            "csv",
        ]
    )
    assert collect_sorted_rows(
        spark.read.csv(output_path, header=True), "num_acc", "ct"
    ) == [("1", "1")]


def test_prints_result(spark, tmp_path, capsys):
    path = tmp_path / "people.csv"
    path.write_text(text(PERSONS, vehicle_id="K7-15"))
    main(
        [
            "ingest_persons",
            "--persons",
            str(path),
            "--strict",
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert "K705" in capsys.readouterr().out
    assert (tmp_path / "persons").is_dir()


@pytest.mark.parametrize(
    "job, column",
    [
        ("share_any_equipment", "severity"),
        ("accident_lookup", "num_acc"),
        ("freq_driver_age", "rn"),
    ],
)
def test_prints_full_report_in_sorted_order(spark, medium, capsys, job, column):
    main([job, medium])
    output_lines = capsys.readouterr().out.replace(" ", "").splitlines()
    header, *rows = (line.split("|") for line in output_lines if line.startswith("|"))
    expected = sorted(query_reference_pandas(job, medium)[column])
    assert [int(row[header.index(column)]) for row in rows] == expected


@pytest.mark.parametrize("inputs", [[], ["folder", "--persons", "people.csv"]])
def test_requires_exactly_one_input_source(inputs, capsys):
    with pytest.raises(SystemExit):
        main(["freq_month", *inputs])
    assert "either a source folder" in capsys.readouterr().err
