"""Repair suggestions for rejected timesheet rows. Nothing is repaired automatically."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    split,
    trim,
    try_to_date,
    when,
)

from cleanmart.functions.dates import LENIENT_FORMATS, DateFormat, parse_date
from cleanmart.functions.text import plain_id
from cleanmart.operators import checks
from cleanmart.operators.cleanse import drop_unparsed, range_filter, require_keys
from cleanmart.operators.joins import join_group_summary, lookup_join
from cleanmart.operators.rows import union_with_label
from cleanmart.plans.quality.accounting import deduplicate_and_validate
from cleanmart.plans.warehouse.models import Star
from cleanmart.plans.warehouse.rules import (
    ACCEPTED,
    ENTRY_KEY,
    MAX_HOURS,
    DIMENSION_KEYS,
    parse_hours,
    select_accepted_entries,
)
from cleanmart.sources.scratch import materialize


def _make_date_format(name: str, regex: str, spark_format: str) -> DateFormat:
    return DateFormat(name, regex, lambda text: try_to_date(text, spark_format))


# Date formats that the warehouse rejects but that can be parsed unambiguously.
REPAIRABLE_FORMATS = (
    *LENIENT_FORMATS,
    _make_date_format("dotted", r"\d\d?\.\d\d?\.[12]\d{3}", "d.M.yyyy"),
    _make_date_format("full_month", r"\d\d?-[A-Za-z]{3,9}-[12]\d{3}", "d-MMMM-yyyy"),
    _make_date_format(
        "month_name_first", r"[A-Za-z]{3} \d\d?, [12]\d{3}", "MMM d, yyyy"
    ),
)


def repaired_hours(column: str) -> Column:
    """Parse hours leniently, accepting formats such as ``7,5``, ``8h`` and ``7:30``.

    A comma is a decimal separator only before one or two digits. In ``1,000`` it may be a
    thousands separator.
    """
    trimmed = trim(column)
    time_parts = split(trimmed, ":").cast("array<decimal(2,0)>")
    numeric_text = regexp_replace(
        regexp_replace(trimmed, r"h\z", ""), r",(?=\d\d? *\z)", "."
    )
    decimal_hours = (time_parts[0] + time_parts[1] / 60).cast("decimal(5,2)")
    return when(trimmed.rlike(r"\A\d\d?:[0-5]\d\z"), decimal_hours).otherwise(
        parse_hours(numeric_text)
    )


def suggest_parent_keys(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Match orphan keys to parent keys by normalized id, suggesting only unique matches."""
    candidates = (
        require_keys(parent.select(column), column)
        .distinct()
        .groupBy(plain_id(column).alias("plain"))
        .agg(count("*").alias("candidates"), F.min(column).alias("least_id"))
    )
    orphans = checks.find_orphan_keys(df, column, parent).withColumn(
        "plain", plain_id("from_field")
    )
    return lookup_join(orphans, candidates, "plain").select(
        col("from_field").alias("raw_id"),
        col("n_records").alias("n_rows"),
        coalesce("candidates", lit(0)).alias("candidates"),
        when(col("candidates") == 1, col("least_id")).alias("suggested_id"),
    )


def dangling_key_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest parent keys for orphan timesheet keys that differ only in case, padding or zeros."""
    star = Star.read(spark, input_dir)
    suggestions = {
        key: suggest_parent_keys(star.timesheets, key, star[parent])
        for parent, key in DIMENSION_KEYS.items()
    }
    return union_with_label(suggestions, "column_name")


def repair_proposals(spark: SparkSession, input_dir: str) -> DataFrame:
    """List rejected rows in which every error has an unambiguous fix, with the repaired values.

    ``already_logged`` means the repaired key is already in the fact table, so applying the repair
    would double-count the day. ``clashes`` means another proposal has the same key, so only one
    of them can be applied.
    """
    star = Star.read(spark, input_dir)
    validated = materialize(deduplicate_and_validate(star))
    rejected = validated.filter(col("status") != ACCEPTED)
    parse_exprs = {
        "repaired_date": parse_date("date", REPAIRABLE_FORMATS),
        "repaired_hours": repaired_hours("hours"),
    }
    repaired = range_filter(
        drop_unparsed(rejected, parse_exprs), "repaired_hours", 0, MAX_HOURS
    )
    for parent, key in DIMENSION_KEYS.items():
        suggestions = suggest_parent_keys(rejected, key, star[parent])
        suggestions = suggestions.select(
            col("raw_id").alias(key), "candidates", "suggested_id"
        )
        resolved_id = when(isnull("candidates"), col(key)).otherwise(
            col("suggested_id")
        )
        repaired = lookup_join(repaired, suggestions, key).select(
            *repaired.columns, resolved_id.alias(f"repaired_{key}")
        )

    repaired_key = [f"repaired_{name}" for name in ENTRY_KEY]
    existing_keys = (
        select_accepted_entries(validated)
        .groupBy(*ENTRY_KEY)
        .count()
        .toDF(*repaired_key, "entries")
    )
    proposals = materialize(require_keys(repaired, *repaired_key))
    proposal_counts = proposals.groupBy(*repaired_key).agg(
        count("*").alias("proposals")
    )
    return (
        join_group_summary(
            proposals, proposal_counts, repaired_key, "proposals", ENTRY_KEY
        )
        .join(existing_keys, repaired_key, "left")
        .select(
            *star.timesheets.columns,
            col("status").alias("reason"),
            *repaired_key,
            "repaired_hours",
            isnotnull("entries").alias("already_logged"),
            (col("proposals") > 1).alias("clashes"),
        )
    )
