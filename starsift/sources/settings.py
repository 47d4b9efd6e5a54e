"""Prevent an incremental job from resuming with different settings."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from starsift.sources import files


def pin_settings(spark: SparkSession, output: str, settings: Mapping[str, Any]) -> None:
    """Persist the settings on the first run, and raise ``ValueError`` if they later differ."""
    path = files.join_path(output, "_settings.json")
    if not files.exists(spark, path):
        files.create_json(spark, path, settings)
    elif (pinned := files.read_json(spark, path)) != settings:
        raise ValueError(
            f"{output} was started with {pinned} and cannot resume with {settings}"
        )
