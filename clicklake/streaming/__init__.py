"""Structured Streaming: typed event messages and windowed sales."""
