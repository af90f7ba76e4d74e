"""Settings file loading and Spark session setup for the CLI."""

import tomllib
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Settings:
    """Parsed settings file: default CLI ``options`` and ``spark`` configuration."""

    options: dict[str, object] = field(default_factory=dict)
    spark: dict[str, object] = field(default_factory=dict)


def read_settings(path: str | None) -> Settings:
    """Read a TOML settings file, or return empty settings if no path is given."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
    if unknown_tables := config.keys() - {"options", "spark"}:
        raise ValueError(f"unknown tables: {', '.join(sorted(unknown_tables))}")
    if any(isinstance(value, dict) for value in config.get("spark", {}).values()):
        raise ValueError("the names of Spark settings must be in quotes")
    return Settings(**config)


def get_or_create_session(command: str, settings: Settings) -> SparkSession:
    """Return the active session or create one. Config not in the settings file is left to ``spark-submit``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName(f"stockpot {command}")
    return builder.config(
        map={"spark.ui.enabled": False, **settings.spark}
    ).getOrCreate()
