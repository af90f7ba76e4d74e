"""Reference SQL for the jobs, used as documentation and as an independent check of their results.

A job's query is in the ``.sql`` file named after it, next to its module. Queries are written for
DuckDB, over the input tables and the shared CTEs in this package, and favour clarity over
speed. The jobs themselves never run them.
"""

import html
import html.entities
import inspect
import re
from collections.abc import Callable, Iterable
from datetime import date
from functools import cache, partial
from pathlib import Path
from string import Template

# CTE name -> (SQL template file, source table), in dependency order.
_SHARED_CTES = {
    "archive": ("processed_records", "recipe_archive"),
    "latest_archive": ("latest_archive", None),
    "change_events": ("processed_records", "(SELECT DISTINCT * FROM recipe_changes)"),
    "versions": ("versions", None),
    "line_members": ("line_members", None),
    "parsed_lines": ("parsed_lines", None),
    "processed_lines": ("processed_records", "parsed_lines"),
    "feed": ("feed", None),
    "vocabulary": ("vocabulary", None),
    "keyword_hits": ("keyword_hits", None),
}


def build_job_sql(job: Callable) -> str | None:
    """Return the complete reference query for a job, or None if it has no SQL file.

    Date parameters use ``$name`` placeholders. Pass the job as a ``partial`` to override their defaults.
    """
    function = job.func if isinstance(job, partial) else job
    path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    if not path.exists():
        return None
    template = Template(path.read_text(encoding="utf-8"))
    parameters = inspect.signature(job).parameters
    date_literals = {
        name: _date_literal(parameters[name].default)
        for name in template.get_identifiers()
    }
    return prepend_ctes(template.safe_substitute(date_literals))


def prepend_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query depends on."""
    ctes: list[str] = []
    for name, (file, source) in reversed(_SHARED_CTES.items()):
        if re.search(rf"(?:FROM|JOIN) {name}\b", "\n".join([query, *ctes])):
            template = Template(
                Path(__file__).with_name(f"{file}.sql").read_text(encoding="utf-8")
            )
            ctes.insert(
                0,
                f"{name} AS (\n{template.safe_substitute(_render_entity_tables(), source=source)})",
            )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query}\n)" if ctes else query


@cache
def _render_entity_tables() -> dict[str, str]:
    """Render the HTML entities that can occur in lowercase text as SQL literals."""
    entities = {
        name: text for name, text in html.entities.html5.items() if name.islower()
    }
    bare_names = sorted(
        (name for name in entities if not name.endswith(";")), key=len, reverse=True
    )
    return {
        "entity_names": _string_list_sql(entities),
        "entity_texts": _string_list_sql(entities.values()),
        "bare_entity_names": "|".join(bare_names),
        "first_160_characters": _string_list_sql(
            html.unescape(f"&#{code_point};") for code_point in range(160)
        ),
    }


def _date_literal(value: date | Iterable[date] | None) -> str:
    if value is None:
        return "NULL"
    return (
        f"DATE '{value}'"
        if isinstance(value, date)
        else f"[{', '.join(map(_date_literal, value))}]::DATE[]"
    )


def _string_list_sql(values: Iterable[str]) -> str:
    return "string_split('{}', 'ZZ ')".format("ZZ ".join(values).replace("'", "''"))
