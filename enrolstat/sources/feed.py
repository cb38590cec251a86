"""Parsing of delivered enrolment lines.

A delivered line holds the thirteen enrolment fields separated by commas,
with no quoting.  The rules:

* a line that is empty after trimming spaces, tabs and carriage returns is
  blank and skipped;
* the line is split on every comma; quotes mean nothing; fewer than 13 fields
  is invalid and fields after the 13th are ignored;
* each field is trimmed of spaces, tabs and carriage returns at both ends;
  empty text stays ``''``;
* field 0 must be eight digits forming a real ``yyyyMMdd`` date;
* fields 8-12 must be an optional sign and digits that fit in 64 bits;
* the first failing rule names the reason: ``too_few_fields``, ``bad_date``
  or ``bad_integer``.  A header line fails on its date.

Rows sharing (file_name, line_no) are copies of one delivered line and are
kept once.  Parsing is a single projection of built-in expressions; the
de-duplication is a partial-then-final aggregate on the line key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolstat.functions import count_if, trim_blanks
from enrolstat.schema import ENROLMENT_FIELDS, INTEGER_COLUMNS, LINE_KEY
from pyspark.sql import types as T

FIELD_COUNT = len(ENROLMENT_FIELDS)
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_DATE = "bad_date"
REASON_BAD_INTEGER = "bad_integer"


def _date_ok(text: Column) -> Column:
    return (text.rlike(r"^[0-9]{8}$") & (F.substring(text, 1, 4) != "0000")
            & F.try_to_date(text, "yyyyMMdd").isNotNull())


def _integer_ok(text: Column) -> Column:
    return text.rlike(r"^[+-]?[0-9]+$") & text.try_cast("bigint").isNotNull()


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per delivered line.  Copies are identical in every column, so
    a plain distinct (hash-aggregated, partial before the shuffle) keeps one."""
    return lines.distinct()


def parse_lines(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every line with its parse: the input columns plus ``blank``,
    ``reason`` (NULL when valid) and the 13 typed fields (NULL unless valid).

    The line is split and its fields trimmed once, in a projection.  The
    parsed record is then built as one struct and unpacked with ``inline``:
    a filter on the parsed columns cannot be pushed below that step, so the
    checks and conversions run once per line rather than once per use.
    """
    src = distinct_lines(lines) if dedupe else lines
    split = src.select(
        *lines.columns,
        F.transform(F.split(F.col("line"), ",", -1), trim_blanks).alias("_f"))
    fields = F.col("_f")
    text = {name: F.get(fields, i) for i, (name, _) in enumerate(ENROLMENT_FIELDS)}
    blank = F.coalesce(trim_blanks(F.col("line")) == "", F.lit(True))
    ints_ok = None
    for name in INTEGER_COLUMNS:
        ok = _integer_ok(text[name])
        ints_ok = ok if ints_ok is None else (ints_ok & ok)
    reason = (F.when(blank, F.lit(None).cast("string"))
               .when(F.size(fields) < FIELD_COUNT, F.lit(REASON_TOO_FEW_FIELDS))
               .when(~_date_ok(text["reg_date"]), F.lit(REASON_BAD_DATE))
               .when(~ints_ok, F.lit(REASON_BAD_INTEGER)))
    valid = F.col("reason").isNull() & ~F.col("blank")

    def typed(name: str, dtype: T.DataType) -> Column:
        t = F.get(F.col("_f"), [n for n, _ in ENROLMENT_FIELDS].index(name))
        if isinstance(dtype, T.DateType):
            value = F.try_to_date(t, "yyyyMMdd")
        elif isinstance(dtype, T.LongType):
            value = t.try_cast("bigint")
        else:
            value = t
        return F.when(valid, value).alias(name)

    checked = split.select(*lines.columns, "_f", F.inline(F.array(F.struct(
        blank.alias("blank"), reason.alias("reason")))))
    return checked.select(*lines.columns, "blank", "reason",
                          *[typed(name, dtype) for name, dtype in ENROLMENT_FIELDS])


def line_outcomes(lines: DataFrame) -> DataFrame:
    """One row per delivered line: file_name, line_no, received_at, blank and
    reason.  Lines are parsed before the shuffle and only these columns are
    de-duplicated, so the raw text never crosses the network; copies parse
    alike, so keeping one per key is exact."""
    p = parse_lines(lines, dedupe=False)
    return p.select(*LINE_KEY, "received_at", "blank", "reason").distinct()


def valid_rows(lines: DataFrame) -> DataFrame:
    """file_name, line_no and the 13 typed fields of every valid line."""
    p = parse_lines(lines)
    return (p.filter(~F.col("blank") & F.col("reason").isNull())
             .select(*LINE_KEY, *[name for name, _ in ENROLMENT_FIELDS]))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no, line (unchanged) and reason of every invalid line."""
    p = parse_lines(lines)
    return (p.filter(~F.col("blank") & F.col("reason").isNotNull())
             .select(*LINE_KEY, "line", "reason"))


def line_counts(lines: DataFrame) -> DataFrame:
    """One row: valid, invalid and blank distinct lines."""
    p = parse_lines(lines)
    return p.agg(count_if(~F.col("blank") & F.col("reason").isNull()).alias("valid"),
                 count_if(F.col("reason").isNotNull()).alias("invalid"),
                 count_if(F.col("blank")).alias("blank"))


def without_malformed(parsed: DataFrame) -> DataFrame:
    """The same lines, but any malformed non-blank one fails the whole job.

    The check sits in a filter, which column pruning cannot remove, so it
    runs whatever columns the caller selects.
    """
    place = F.concat_ws(":", "file_name", F.col("line_no").cast("string"))
    return parsed.filter(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(
        F.concat(F.lit("malformed feed line "), place, F.lit(" ("), F.col("reason"), F.lit(")")))))


def strict_rows(lines: DataFrame) -> DataFrame:
    """Like valid_rows, but any malformed non-blank line fails the whole job."""
    return (without_malformed(parse_lines(lines)).filter(~F.col("blank"))
            .select(*LINE_KEY, *[name for name, _ in ENROLMENT_FIELDS]))


# Outcome of a parsed line, as written by write_parsed_lines.
OUTCOME_VALID, OUTCOME_INVALID, OUTCOME_BLANK = "valid", "invalid", "blank"


def outcome(parsed: DataFrame) -> Column:
    return (F.when(F.col("blank"), F.lit(OUTCOME_BLANK))
             .when(F.col("reason").isNull(), F.lit(OUTCOME_VALID))
             .otherwise(F.lit(OUTCOME_INVALID)))


def parsed_for_storage(parsed: DataFrame) -> DataFrame:
    """One layout for all outcomes: the line key, the raw line and reason for
    invalid lines, the typed fields for valid ones, and ``outcome``."""
    keep_line = F.col("reason").isNotNull() & ~F.col("blank")
    return parsed.select(
        *LINE_KEY,
        F.when(keep_line, F.col("line")).alias("line"),
        "reason",
        *[name for name, _ in ENROLMENT_FIELDS],
        outcome(parsed).alias("outcome"))


def write_parsed_lines(lines: DataFrame, path: str, dedupe: bool = True, strict: bool = False) -> None:
    """Parse once and write every distinct line under ``path/outcome=...``.

    Valid rows, quarantined lines and blank-line keys land in one pass over
    the input, without caching it.  ``path`` must not exist yet.  Without
    ``dedupe`` repeated lines stay; with ``strict`` a malformed one fails the job.
    """
    parsed = parse_lines(lines, dedupe)
    (parsed_for_storage(without_malformed(parsed) if strict else parsed)
        .write.mode("errorifexists").partitionBy("outcome").parquet(path))


STORED_SCHEMA = ("file_name string, line_no bigint, line string, reason string, "
                  + ", ".join(f"{name} {dtype.simpleString()}" for name, dtype in ENROLMENT_FIELDS) + ", outcome string")


def _read_parsed(spark, path: str) -> DataFrame:
    """With a given schema, as an empty feed leaves no file to take it from."""
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def read_valid(spark, path: str) -> DataFrame:
    df = _read_parsed(spark, path)
    return (df.filter(F.col("outcome") == OUTCOME_VALID)
              .select(*LINE_KEY, *[name for name, _ in ENROLMENT_FIELDS]))


def read_quarantine(spark, path: str) -> DataFrame:
    df = _read_parsed(spark, path)
    return (df.filter(F.col("outcome") == OUTCOME_INVALID)
              .select(*LINE_KEY, "line", "reason"))


def read_outcome_counts(spark, path: str) -> DataFrame:
    """One row: valid, invalid and blank lines written under ``path``."""
    df = _read_parsed(spark, path)
    o = F.col("outcome")
    return df.agg(count_if(o == OUTCOME_VALID).alias("valid"),
                  count_if(o == OUTCOME_INVALID).alias("invalid"),
                  count_if(o == OUTCOME_BLANK).alias("blank"))


def read_text_lines(spark, path: str) -> DataFrame:
    """Lines of delimited text files as (file_name, line_no, line, received_at).

    The line number is not known to a split text scan, so it is NULL and
    copies of a line stay separate rows; file loads keep repeated rows.  Only a
    line feed ends a line: a carriage return inside one is part of its text.
    """
    raw = spark.read.text(path, lineSep="\n")
    return raw.select(F.col("_metadata.file_path").alias("file_name"),
                      F.lit(None).cast("bigint").alias("line_no"),
                      F.col("value").alias("line"),
                      F.lit(None).cast("timestamp").alias("received_at"))


def ingest_csv(spark, path: str, strict: bool = True) -> DataFrame:
    """Typed enrolment rows from headerless comma-separated files at ``path``.

    The line rules are those of delivered lines; repeated rows are kept.  In
    strict mode any malformed non-blank line fails the job, whichever columns
    the caller later selects; otherwise malformed lines are left out (see
    ``quarantined_csv_lines``).
    """
    p = parse_lines(read_text_lines(spark, path), dedupe=False).filter(~F.col("blank"))
    p = without_malformed(p) if strict else p.filter(F.col("reason").isNull())
    return p.select(*[name for name, _ in ENROLMENT_FIELDS])


def quarantined_csv_lines(spark, path: str) -> DataFrame:
    """file_name, line and reason of every malformed line at ``path``."""
    p = parse_lines(read_text_lines(spark, path), dedupe=False)
    return (p.filter(~F.col("blank") & F.col("reason").isNotNull())
             .select("file_name", "line", "reason"))
