"""Parse raw JSON viewing log lines into typed records."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tastetrail.errors import require_columns
from tastetrail.functions import json_text
from tastetrail.functions.columns import named_exprs
from tastetrail.functions.strict_json import strict_json_sql

_TEXT_FIELDS = {"contract": "Contract", "mac": "Mac", "app_name": "AppName"}
_FIELDS = {**_TEXT_FIELDS, "total_duration": "TotalDuration"}
_RECORD_FIELDS_DDL = (
    "Contract: string, Mac: string, AppName: string, TotalDuration: bigint"
)
_INTEGER = re.compile("-?[0-9]{1,19}")
_FALLBACK_RESULT_TYPE = pa.struct(
    {
        "status": pa.string(),
        "wrapped": pa.bool_(),
        **dict.fromkeys(_TEXT_FIELDS, pa.string()),
        "total_duration": pa.int64(),
    }
)

ZONE_PARTITIONS = ("zone", "log_date", "file_name")

_FILE_DATE = r"""
    CASE WHEN file_name RLIKE '^(?!0000)[0-9]{8}[.]json\\z' THEN try_cast(
        concat_ws('-', left(file_name, 4), substring(file_name, 5, 2), substring(file_name, 7, 2))
        AS date
    ) END
"""
_REGULAR_LINE = strict_json_sql(
    "raw_line", f"struct<{_RECORD_FIELDS_DDL}, _source: struct<{_RECORD_FIELDS_DDL}>>"
)
_STATUS = """
    CASE
        WHEN log_date IS NULL THEN 'stray_file'
        WHEN regular IS NOT NULL THEN 'ok'
        ELSE coalesce(exact.status, 'malformed')
    END
"""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``log_date``, ``status``, ``wrapped`` and the four typed fields to raw lines.

    Fields come from the ``_source`` envelope if the line has one (``wrapped``), else from its top
    level, and are null unless the status is ``ok``. The other statuses are ``stray_file``,
    ``blank``, ``malformed`` (not exactly one JSON object) and ``bad_duration`` (neither null nor
    a plain 64-bit integer). Lines that need no Python fallback are parsed once, inside the JVM.
    """
    input_columns = require_columns(
        lines, ["file_name", "raw_line"], "the viewing lines"
    ).columns

    native_exprs = {
        column: f"if(regular._source IS NULL, regular.{json_key}, regular._source.{json_key})"
        for column, json_key in _FIELDS.items()
    }
    # Spark rounds fractional numbers in string fields and renders them with a dot or in quotes.
    concatenated_text = (
        f"concat_ws('', {', '.join(native_exprs[column] for column in _TEXT_FIELDS)})"
    )
    needs_fallback = f"""regular IS NULL OR contains({concatenated_text}, '.') OR contains({concatenated_text}, '"')"""
    fallback_udf = F.arrow_udf(
        _parse_fallback_batch, from_arrow_type(_FALLBACK_RESULT_TYPE)
    )
    field_exprs = {
        column: f"if(log_date IS NULL, NULL, if(exact.status IS NULL, {sql}, exact.{column}))"
        for column, sql in native_exprs.items()
    }
    # Filters cannot be pushed down below a generator, so they never cause a line to be reparsed.
    return (
        lines.select("*", *named_exprs(regular=f"explode(array({_REGULAR_LINE}))"))
        .withColumn(
            "exact",
            F.explode(
                F.array(fallback_udf(F.expr(f"if({needs_fallback}, raw_line, NULL)")))
            ),
        )
        .select("*", *named_exprs(log_date=_FILE_DATE))
        .select(
            *input_columns,
            "log_date",
            *named_exprs(
                status=_STATUS,
                wrapped="regular._source IS NOT NULL OR exact.wrapped IS TRUE",
                **field_exprs,
            ),
        )
    )


def _parse_fallback_batch(odd_lines: pa.Array) -> pa.Array:
    """Parse the few lines that do not match the expected schema; all others are passed as null."""
    parsed = [
        None if line is None else _parse_fallback_line(line)
        for line in odd_lines.to_pylist()
    ]
    return pa.array(parsed, _FALLBACK_RESULT_TYPE)


def _parse_fallback_line(line: str) -> dict:
    text = line.strip(" \t\r\n")
    if not json_text.is_json_container(text, "{"):
        return {"status": "malformed" if line.strip(" \t") else "blank"}
    fields = json_text.members(text)
    if is_wrapped := fields.get("_source", "").startswith("{"):
        fields = json_text.members(fields["_source"])
    record = {"status": "ok", "wrapped": is_wrapped}
    for column, json_key in _FIELDS.items():
        if (raw_value := fields.get(json_key, "null")) == "null":
            continue
        if column in _TEXT_FIELDS:
            to_string = (
                json_text.string if raw_value.startswith('"') else json_text.compact
            )
            record[column] = to_string(raw_value)
        elif _INTEGER.fullmatch(raw_value) and -(2**63) <= int(raw_value) < 2**63:
            record[column] = int(raw_value)
        else:
            return {"status": "bad_duration", "wrapped": is_wrapped}
    return record


def with_zone(parsed: DataFrame) -> DataFrame:
    """Assign parsed lines to ``records`` or ``quarantine``; only the latter keeps the raw text."""
    zone = named_exprs(zone="if(status = 'ok', 'records', 'quarantine')")
    raw_line = F.expr("if(status = 'ok', NULL, raw_line)")
    return parsed.select("*", *zone).withColumn("raw_line", raw_line)
