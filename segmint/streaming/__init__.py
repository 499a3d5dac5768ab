"""Structured Streaming jobs over invoice lines arriving as files."""

from segmint.streaming.lines import (
    clean_lines_stream,
    current_metrics,
    current_segments,
    read_line_stream,
    rfm_state_stream,
)

__all__ = ["clean_lines_stream", "current_metrics", "current_segments", "read_line_stream",
           "rfm_state_stream"]
