"""Picking rows of a wide table by their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.stage import materialize

# 16 MB of ids; more are joined by shuffles instead.
BROADCAST_IDS = 1 << 21


def stored_ids(ids: DataFrame) -> DataFrame:
    """The distinct ids, stored; sent to every executor if they are few.

    Joining whole texts with few ids then moves no text.
    """
    ids = materialize(ids.distinct(), "ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
