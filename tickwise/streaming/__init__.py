"""Structured Streaming jobs: windowed store writers and live previews."""
