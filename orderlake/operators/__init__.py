"""Reusable relational steps: keep-first dedupe, skew-aware joins, filters, validation."""
