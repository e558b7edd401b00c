"""Structured Streaming jobs: the concentration monitor, the live views, block assembly and the ingest."""

from chainlens.streaming.assembly import start_assembly
from chainlens.streaming.incoming import start_incoming_blocks
from chainlens.streaming.ingest import start_ingest
from chainlens.streaming.monitor import MonitorState, start_monitor
from chainlens.streaming.sessions import read_sessions, start_sessions
from chainlens.streaming.trailing import read_live_view, start_trailing_view

__all__ = [
    "MonitorState",
    "read_live_view",
    "read_sessions",
    "start_assembly",
    "start_incoming_blocks",
    "start_ingest",
    "start_monitor",
    "start_sessions",
    "start_trailing_view",
]
