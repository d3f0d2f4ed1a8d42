"""Readers: the stored shop tables and the raw landing exports."""
