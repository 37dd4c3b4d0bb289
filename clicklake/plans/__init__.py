"""Composed jobs: bronze ingestion, silver refinement, gold publication, run comparison."""
