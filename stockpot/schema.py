"""Recipe record schemas: the nine raw source fields and their types after processing."""

from collections.abc import Mapping

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

# Maps each recipe column name to its key in the JSON feed.
JSON_KEYS = {
    "cook_time": "cookTime",
    "date_published": "datePublished",
    "description": "description",
    "image": "image",
    "ingredients": "ingredients",
    "name": "name",
    "prep_time": "prepTime",
    "recipe_yield": "recipeYield",
    "url": "url",
}

RECIPE_FIELDS = tuple(JSON_KEYS)
CONTENT_FIELDS = tuple(field for field in RECIPE_FIELDS if field != "url")
TIME_FIELDS = ("cook_time", "prep_time")
TEXT_FIELDS = ("description", "ingredients", "name", "recipe_yield")

RAW_RECIPE_SCHEMA: Schema = dict.fromkeys(RECIPE_FIELDS, "string")
PROCESSED_RECIPE_SCHEMA: Schema = {
    **RAW_RECIPE_SCHEMA,
    "cook_time": "double",
    "date_published": "date",
    "prep_time": "double",
    "total_cook_time": "double",
}
VALIDATED_RECORD_SCHEMA: Schema = {**PROCESSED_RECIPE_SCHEMA, "execution_date": "date"}
CORRUPTED_RECORD_SCHEMA: Schema = {
    "reason": "string",
    "corrupt_record": "string",
    "source_file": "string",
    **VALIDATED_RECORD_SCHEMA,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
