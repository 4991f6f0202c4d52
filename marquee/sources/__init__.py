"""Readers for the exports and writers for report tables."""

from marquee.sources import exports, sinks

__all__ = ["exports", "sinks"]
