from datetime import date

from tests.support import change_event, record

MINUTES_PER_DAY = 1440


def october(day: int) -> date:
    return date(2019, 10, day)


def november(day: int) -> date:
    return date(2019, 11, day)


def timed_record(
    record_id: int, cook_minutes: int, day: int = 1, **fields: str | None
) -> dict:
    return record(record_id, day, cook_time=f"PT{cook_minutes}M", **fields)


def version(
    event_id: int,
    url: str,
    change_minute: float | None,
    cook_minutes: int,
    **fields: str | None,
) -> dict:
    """Build a change event. Higher IDs arrive earlier so that jobs cannot rely on arrival order."""
    return change_event(
        event_id,
        url,
        change_minute,
        100 - event_id,
        cook_time=f"PT{cook_minutes}M",
        **fields,
    )
