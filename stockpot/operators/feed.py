"""Parse JSON feed lines into raw records and classify them as valid or corrupted."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, nullif, when

from stockpot.functions.expressions import evaluate_once
from stockpot.functions.json_lines import (
    CORRUPT_RECORD_COLUMN,
    raw_value_sql,
    is_blank,
    parse_recipe_json,
    strip_bom,
)
from stockpot.operators.preprocess import process_fields
from stockpot.schema import (
    CORRUPTED_RECORD_SCHEMA,
    JSON_KEYS,
    RECIPE_FIELDS,
    TIME_FIELDS,
)

_INTERNAL_COLUMNS = (
    "raw_line",
    "object",
    "status",
    "has_content",
    "load",
    CORRUPT_RECORD_COLUMN,
)


def validate_added_keys(keys: Sequence[str]) -> None:
    """Raise ``ValueError`` if a JSON key is not a valid column name or collides with a reserved name or another key."""
    reserved_names = {
        name.lower()
        for name in (*CORRUPTED_RECORD_SCHEMA, *JSON_KEYS.values(), *_INTERNAL_COLUMNS)
    }
    for key in keys:
        if (
            not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", key)
            or key.lower() in reserved_names
        ):
            raise ValueError(f"the key {key!r} is no plain name, or its name is taken")
        reserved_names.add(key.lower())


def parse_lines(lines: DataFrame, added_keys: Sequence[str] = ()) -> DataFrame:
    """Parse each ``raw_line``, adding its ``status`` (blank, parsed or malformed) and the nine raw fields.

    Each key in ``added_keys`` adds a column of the same name. Fields are null for blank and malformed lines.
    Byte-order marks are stripped. Invalid lines never fail the job.
    """
    stripped = lines.withColumn("raw_line", strip_bom("raw_line"))
    parsed = stripped.withColumn(
        "object", evaluate_once(parse_recipe_json("raw_line", added_keys))
    )
    status = (
        when(
            expr(f"object IS NOT NULL AND object.{CORRUPT_RECORD_COLUMN} IS NULL"),
            "parsed",
        )
        .when(is_blank("raw_line"), "blank")
        .otherwise("malformed")
    )
    fields = {
        field: expr(
            f"IF(object.{CORRUPT_RECORD_COLUMN} IS NULL, {raw_value_sql(f'object.`{key}`', key, 'raw_line')}, NULL)"
        )
        for field, key in [*JSON_KEYS.items(), *zip(added_keys, added_keys)]
    }
    return parsed.withColumns({"status": status, **fields}).drop("object")


def classify_lines(lines: DataFrame, added_keys: Sequence[str] = ()) -> DataFrame:
    """Process non-blank lines and add a rejection ``reason``, which is null for valid records.

    A line is "malformed" if it is not a JSON object; its text is preserved in ``corrupt_record``. It is
    "empty" if none of the nine fields has content. Added keys are excluded from this check and are not cleaned.
    """
    records = with_content_flag(
        parse_lines(lines.filter(~is_blank("raw_line")), added_keys)
    )
    output_cols = {
        "reason": expr(
            "CASE WHEN status = 'malformed' THEN status WHEN NOT has_content THEN 'empty' END"
        ),
        "corrupt_record": expr("IF(status = 'malformed', raw_line, NULL)"),
        **{key: nullif(col(key), lit("")) for key in added_keys},
    }
    return records.withColumns(output_cols).drop("raw_line", "status", "has_content")


def with_content_flag(raw_df: DataFrame) -> DataFrame:
    """Process raw records and add a ``has_content`` flag that is true if any recipe field is populated.

    Durations are checked before processing, which converts missing values to 0 minutes.
    """
    has_times = " OR ".join(f"coalesce({field}, '') != ''" for field in TIME_FIELDS)
    has_other_fields = " OR ".join(
        f"{field} IS NOT NULL" for field in RECIPE_FIELDS if field not in TIME_FIELDS
    )
    records = process_fields(raw_df.withColumn("has_content", expr(has_times)))
    return records.withColumn("has_content", expr(f"has_content OR {has_other_fields}"))
