"""Render the study results as a single human-readable report.

Only aggregated reports are collected here. They have one row per combination of codes regardless
of the number of persons, so they are sorted on the driver to avoid a shuffle.
"""

from collections.abc import Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from roadtoll.model.forest import MAX_FIT_ROWS
from roadtoll.plans.details import SPOT_CHECK_ACCIDENTS
from roadtoll.plans.equipment import SHARE_REPORTS
from roadtoll.plans.frequencies import FREQUENCY_REPORTS
from roadtoll.plans.study import run_severity_study
from roadtoll.sources.lines import Source
from roadtoll.storage import new_folder, publish_text, create_small_df

# (reconciliation check name, the two columns it compares, accident IDs to display)
_SPOT_CHECKS = (
    ("recon_person_count", ("details_ct", "source_ct"), SPOT_CHECK_ACCIDENTS[:4]),
    ("recon_max_severity", ("details_max", "raw_max"), SPOT_CHECK_ACCIDENTS[4:]),
)
_SCORE_COLUMNS = ("weighted_recall", "weighted_precision")
_HEADINGS = {
    "details_ct": "Spot check: persons per accident in the wide table",
    "source_ct": "Spot check: persons per accident in the person file",
    "details_max": "Spot check: worst outcome in the wide table",
    "raw_max": "Spot check: greatest outcome code as sent",
    "share_any_equipment": "Outcomes with some safety equipment",
    "share_no_equipment": "Outcomes without safety equipment",
    "share_first_equipment": "Injuries with equipment in the first field",
    "share_no_first_equipment": "Injuries without equipment in the first field",
    "freq_month": "People by month",
    "freq_hour": "People by hour",
    "freq_light_severity": "People by lighting and worst outcome",
    "freq_weather_severity": "People by weather and worst outcome",
    "freq_surface_severity": "People by road surface and worst outcome",
    "freq_driver_gender_injury": "Drivers by gender and injury",
    "freq_driver_age": "Drivers by age",
    "top_maneuvers": "The ten commonest maneuvers",
}


class _Section(NamedTuple):
    name: str
    rows: DataFrame
    keys: Sequence[str]
    value: str
    order: str


def print_study_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Run the study and print its schema, spot checks, twelve sorted tables and model scores.

    The text is also saved as ``report.txt`` alongside the study's tables. Returns the printed
    result rows, numbered by ``line_no``.
    """
    output_dir = output_dir or new_folder(spark, "print_study_report")
    run_severity_study(spark, source, output_dir, strict, max_fit_rows)
    schema_df = spark.read.parquet(f"{output_dir}/details_schema")
    schema_rows = sorted(schema_df.collect(), key=itemgetter("position"))
    sections, results = [
        _format_table("Columns of the wide table", schema_df.columns, schema_rows)
    ], []
    for name, df, key_cols, value_col, sort_col in _iter_sections(spark, output_dir):
        rows = sorted(df.collect(), key=itemgetter(sort_col))
        sections.append(_format_table(f"{_HEADINGS[name]} ({name})", df.columns, rows))
        results += [
            (name, _format_item_key(row, key_cols), float(row[value_col]), None)
            for row in rows
        ]

    forest_metrics = spark.read.parquet(f"{output_dir}/forest_scores").first()
    scores = [(metric, forest_metrics[metric]) for metric in _SCORE_COLUMNS]
    sections.append(
        _format_table("The forest on its test rows", ["measure", "score"], scores)
    )
    results += [
        ("train_severity_forest", metric, None, score) for metric, score in scores
    ]
    sections.append(
        f"Preparing, fitting and evaluating the model took {forest_metrics.seconds:.1f} s.\n"
    )

    print(
        publish_text(spark, f"{output_dir}/report.txt", "\n\n".join(sections)), end=""
    )
    numbered_results = [
        (line_no, *result) for line_no, result in enumerate(results, start=1)
    ]
    return create_small_df(
        spark,
        numbered_results,
        "line_no int, report string, item string, value double, score double",
    )


def _iter_sections(spark: SparkSession, output_dir: str) -> Iterator[_Section]:
    for check_name, columns, accident_ids in _SPOT_CHECKS:
        df = spark.read.parquet(f"{output_dir}/checks/{check_name}")
        for column in columns:
            spot_check_df = df.where(col("num_acc").isin(*accident_ids)).select(
                "num_acc", column
            )
            yield _Section(
                column, spot_check_df.dropna(), ["num_acc"], column, "num_acc"
            )
    for name, share_report in SHARE_REPORTS.items():
        df = spark.read.parquet(f"{output_dir}/reports/{name}")
        yield _Section(name, df, [share_report.outcome], "pct", share_report.outcome)
    for name, freq_report in FREQUENCY_REPORTS.items():
        df = spark.read.parquet(f"{output_dir}/reports/{name}")
        yield _Section(name, df, freq_report.keys, "ct", "rn")


def _format_item_key(row: Row, key_cols: Sequence[str]) -> str:
    return "/".join(str(row[key]) for key in key_cols)


def _format_table(heading: str, columns: Sequence[str], rows: Sequence[tuple]) -> str:
    """Format rows as a text table with a heading and right-aligned columns."""
    cells = [
        [f"{value:.4f}" if isinstance(value, float) else str(value) for value in row]
        for row in [columns, *rows]
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = ("  ".join(map(str.rjust, row, widths)) for row in cells)
    return "\n".join([heading, "=" * len(heading), *lines])
