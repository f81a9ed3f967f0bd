"""Structured Streaming jobs: a live column profile and an append-only findings table."""

from piilens.streaming.live import (
    findings_stream,
    pii_profile_stream,
    profile_stream,
    read_stream,
    running_aggregates,
    ticket_detections_stream,
)

__all__ = [
    "findings_stream",
    "pii_profile_stream",
    "profile_stream",
    "read_stream",
    "running_aggregates",
    "ticket_detections_stream",
]
