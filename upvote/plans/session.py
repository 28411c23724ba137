"""Fitted models and cached rows that the jobs of one session share."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from upvote.sources.tables import table_stamp

_HELD: dict = {}


def _drop(key) -> None:
    rows = getattr(_HELD.pop(key)[1], "rows", None)
    if rows is not None:
        rows.unpersist()


def shared(spark: SparkSession, root: str, name: str, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, made once a session and anew when the reviews of ``root`` have changed since."""
    key, stamp = (spark.sparkContext.applicationId, root, name), table_stamp(spark, root, "reviews")
    if key in _HELD and _HELD[key][0] != stamp:
        _drop(key)
    if key not in _HELD:
        _HELD[key] = (stamp, make())
    return _HELD[key][1]


def release(spark: SparkSession) -> None:
    """Forget what this session's jobs share and release the rows cached for it."""
    for key in [k for k in _HELD if k[0] == spark.sparkContext.applicationId]:
        _drop(key)
