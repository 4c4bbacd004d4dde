"""The end-to-end severity study as a single restartable job."""

from pyspark.sql import DataFrame, SparkSession

from roadtoll.feeds import PERSONS
from roadtoll.model.forest import MAX_FIT_ROWS
from roadtoll.model.rows import select_model_rows
from roadtoll.operators.counting import union_all
from roadtoll.plans import reconcile
from roadtoll.plans.details import publish_details
from roadtoll.plans.equipment import SHARE_REPORTS
from roadtoll.plans.forests import publish_forest_scores
from roadtoll.plans.frequencies import FREQUENCY_REPORTS
from roadtoll.plans.ingest import ingest_all
from roadtoll.sources.lines import Source
from roadtoll.sources.provenance import resolve_output_dir
from roadtoll.storage import publish


def run_severity_study(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Run the pipeline from the four raw feeds to reports, reconciliation checks and model scores.

    Writes the four typed tables, ``quarantine``, ``details``, ``details_schema``, three tables
    under ``checks``, twelve under ``reports``, ``forest_scores`` and ``summary``. Each is written
    atomically, and a restart with the same output directory builds only the missing ones.
    A restart with different input or settings is rejected.

    Returns the summary: a ``value`` for every report row, plus the random forest's two scores.
    """
    output_dir = resolve_output_dir(spark, "run_severity_study", source, output_dir)
    tables = ingest_all(spark, source, output_dir, strict)
    persons = tables[PERSONS]
    details_df = publish_details(tables, output_dir)
    # Run sequentially: concurrent steps would hold all their plans and generated code in memory.
    _write_checks(persons, details_df, output_dir)
    reports_df = _write_reports(persons, details_df, output_dir)
    scores_df = _train_forest(details_df, output_dir, max_fit_rows)
    return publish(
        reports_df.unionByName(scores_df, allowMissingColumns=True),
        f"{output_dir}/summary",
    )


def _write_checks(persons: DataFrame, details_df: DataFrame, output_dir: str) -> None:
    checks = {
        "recon_person_count": reconcile.compare_person_counts(persons, details_df),
        "recon_max_severity": reconcile.compare_worst_outcomes(persons, details_df),
        "recon_equipment_shares": reconcile.compare_equipment_shares(persons),
    }
    for name, df in checks.items():
        publish(df, f"{output_dir}/checks/{name}")


def _write_reports(
    persons: DataFrame, details_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write the twelve reports and return their rows as ``report``, ``item`` and ``value``."""

    def write_report(name: str) -> DataFrame:
        if share_report := SHARE_REPORTS.get(name):
            df = share_report.from_persons(persons)
            key_cols = [share_report.outcome]
            value_col = "pct"
        else:
            freq_report = FREQUENCY_REPORTS[name]
            df = freq_report.from_details(details_df)
            key_cols = freq_report.keys
            value_col = "ct"
        return publish(df, f"{output_dir}/reports/{name}").selectExpr(
            f"'{name}' AS report",
            f"concat_ws('/', {', '.join(key_cols)}) AS item",
            f"double({value_col}) AS value",
        )

    return union_all(map(write_report, [*SHARE_REPORTS, *FREQUENCY_REPORTS]))


def _train_forest(
    details_df: DataFrame, output_dir: str, max_fit_rows: int
) -> DataFrame:
    """Write the random forest's scores and return them as ``report``, ``item`` and ``score``."""
    model_input_df = select_model_rows(details_df)
    return (
        publish_forest_scores(
            details_df.sparkSession, lambda: model_input_df, output_dir, max_fit_rows
        )
        .unpivot([], ["weighted_recall", "weighted_precision"], "item", "score")
        .selectExpr("'train_severity_forest' AS report", "item", "score")
    )
