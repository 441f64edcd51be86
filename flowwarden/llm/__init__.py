"""LLM data preparation: archive ingestion, filtering, deduplication, decontamination, mixing and formatting.

Nothing else in flowwarden imports this package.
"""
