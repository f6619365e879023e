"""The quality gate for landed files: lightweight checks that keep invalid files out of downstream jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.functions.documents import has_content
from catalake.functions.lists import (
    list_length,
    null_to_empty_array,
    string_array_literal,
)
from catalake.functions.text import map_by_name
from catalake.operators.calendar import explode_date_range
from catalake.operators.combine import union_by_name
from catalake.operators.partitioning import ensure_parallelism
from catalake.raw.envelopes import with_envelope
from catalake.sources.schemas import SOURCES


@dataclass(frozen=True)
class GateRule:
    """The minimum record count and required keys for a source's daily batch."""

    min_records: int
    required_keys: tuple[str, ...] = ()


GateRules = Mapping[str, GateRule]

# The smallest plausible daily batch and the keys required by downstream jobs.
GATE_RULES: GateRules = {
    "repos": GateRule(50, ("repo_id", "name", "stars")),
    "models": GateRule(50, ("model_id", "author", "downloads")),
    "papers": GateRule(50, ("paper_id", "title", "published")),
}
OTHER_SOURCES_RULE = GateRule(10)

OK = "ok"
VERDICT_COLUMNS = {
    "file_id": "bigint",
    "collector_id": "bigint",
    "source": "string",
    "batch_date": "date",
    "record_count": "bigint",
    "missing_fields": "array<string>",
    "empty_records": "bigint",
    "verdict": "string",
}


def with_validation_status(
    landed_files: DataFrame, rules: GateRules = GATE_RULES
) -> DataFrame:
    """Validate each file's ``body`` without a shuffle. Invalid files are flagged and never raise an error.

    ``verdict`` is the first match among 'invalid_json', 'too_few_records', 'missing_fields' and 'ok'.
    Required keys are checked on the first record only, which is enough to detect schema drift. Empty
    records are counted but do not fail validation. ``records`` holds each record as a JSON string.
    """

    def get_rule_value(getter: Callable[[GateRule], object]) -> Column:
        values_by_source = {source: getter(rule) for source, rule in rules.items()}
        return map_by_name(
            F.col("source"), values_by_source, getter(OTHER_SOURCES_RULE)
        )

    is_valid_envelope = F.isnotnull("envelope")
    records = F.col("envelope.records")
    required_keys = get_rule_value(
        lambda rule: string_array_literal(rule.required_keys)
    )
    missing_keys = F.array_except(
        required_keys, null_to_empty_array(F.json_object_keys(F.get(records, 0)))
    )
    validation_columns = {
        "record_count": list_length(records).cast("bigint"),
        "missing_fields": null_to_empty_array(
            F.when(list_length(records) > 0, missing_keys)
        ),
        "empty_records": list_length(
            F.filter(records, lambda record: ~has_content(record))
        ).cast("bigint"),
        "records": records,
    }
    status = (
        F.when(~is_valid_envelope, "invalid_json")
        .when(
            F.col("record_count") < get_rule_value(lambda rule: rule.min_records),
            "too_few_records",
        )
        .when(F.array_size("missing_fields") > 0, "missing_fields")
        .otherwise(OK)
    )
    return (
        with_envelope(landed_files)
        .withColumns(
            {
                name: F.when(is_valid_envelope, column)
                for name, column in validation_columns.items()
            }
        )
        .withColumn("verdict", status)
        .drop("envelope")
    )


def validate_files(landed_files: DataFrame, rules: GateRules = GATE_RULES) -> DataFrame:
    """Return one row of validation results per file."""
    return with_validation_status(landed_files, rules).select(*VERDICT_COLUMNS)


def get_daily_collector_status(
    landed_files: DataFrame, rules: GateRules = GATE_RULES, day: date | None = None
) -> DataFrame:
    """Return each source's status per collector and calendar day (or only ``day``); 'missing' if it has no file."""
    collectors = landed_files.select("collector_id").distinct()
    if day is None:
        expected = collectors.select("collector_id", explode_date_range(landed_files))
    else:
        expected = collectors.withColumn("batch_date", F.lit(day))
        landed_files = landed_files.filter(F.col("batch_date") == day)
    file_statuses = with_validation_status(
        ensure_parallelism(landed_files), rules
    ).select("collector_id", "batch_date", "source", "verdict")

    def aggregate_status(source: str) -> Column:
        # Every failure status sorts before 'ok', so a second, valid file cannot mask an invalid one.
        return F.coalesce(
            F.min(F.when(F.col("source") == source, F.col("verdict"))), F.lit("missing")
        )

    status_columns = {
        f"{source}_status": aggregate_status(source) for source in SOURCES
    }
    return (
        union_by_name([file_statuses, expected])
        .groupBy("collector_id", "batch_date")
        .agg(*(column.alias(name) for name, column in status_columns.items()))
        .withColumn(
            "all_passed",
            F.forall(F.array(*status_columns), lambda status: status == OK),
        )
    )
