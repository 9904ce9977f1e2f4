"""Structured Streaming jobs that keep warehouse tables current while sales arrive as files."""
