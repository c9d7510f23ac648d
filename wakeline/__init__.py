"""Incremental view maintenance on Spark."""

from wakeline.operators.changelog import ChangeLog, Changes
from wakeline.operators.constraints import OnViolation
from wakeline.operators.epochs import Epochs
from wakeline.operators.join import JoinView
from wakeline.session import build_session
from wakeline.sources.records import Field, TopicTable
from wakeline.streaming.join import IncrementalJoin

__all__ = [
    "ChangeLog",
    "Changes",
    "Epochs",
    "Field",
    "IncrementalJoin",
    "JoinView",
    "OnViolation",
    "TopicTable",
    "build_session",
]
