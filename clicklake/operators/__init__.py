"""Lazy DataFrame operators: cleaning, sessions, analytics, run comparison and quality."""
