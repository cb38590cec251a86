"""All four reports over delimited enrolment files, in one run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolstat.plans.coverage import coverage_report
from enrolstat.plans.gender import gender_report
from enrolstat.plans.statistics import DEFAULT_REJECTION_STATES, statistics_report
from enrolstat.plans.totals import totals_report
from enrolstat.schema import ENROLMENT_COLUMNS
from enrolstat.session import new_work_dir
from enrolstat.sources import catalog
from enrolstat.sources import feed as parsing

COLUMNS = {"report": "string", "rank": "bigint", "state": "string", "district": "string", "name": "string",
           "statistic": "string", "value": "double"}


def reports_from_files(spark: SparkSession, path: str, k: int = 3, buckets: int = 10,
                       states: Sequence[str] = DEFAULT_REJECTION_STATES, strict: bool = False) -> DataFrame:
    """Coverage, totals, statistics and gender reports over the files at ``path``.

    Rankings have ``k`` places and ages ``buckets`` buckets; rejections are summed for
    ``states``.  The files are parsed once.  With ``strict``, a malformed line fails
    the job; otherwise such lines are set aside, with their reasons, in a new shared
    folder.  Some parsed rows are printed.  Repeated rows count each time.  The result
    is one long table: ``job`` names the report, and columns that it lacks are null.
    """
    parsed = new_work_dir(spark, "delimited-files")
    parsing.write_parsed_lines(parsing.read_text_lines(spark, path), parsed, dedupe=False, strict=strict)
    counts = parsing.read_outcome_counts(spark, parsed).first()
    print(f"lines: valid={counts['valid']} invalid={counts['invalid']} blank={counts['blank']}; "
          f"set aside at {parsed}/outcome=invalid")
    rows = parsing.read_valid(spark, parsed).select(*ENROLMENT_COLUMNS)
    catalog.preview(rows).show(catalog.PREVIEW_ROWS, truncate=False)

    found = {"coverage": coverage_report(rows), "totals": totals_report(rows, k),
             "statistics": statistics_report(rows, states), "gender": gender_report(rows, k, buckets)}
    together = None
    for job, report in found.items():
        part = report.select(F.lit(job).alias("job"), *[
            (F.col(c) if c in report.columns else F.lit(None)).cast(kind).alias(c) for c, kind in COLUMNS.items()])
        together = part if together is None else together.unionByName(part)
    return together
