"""Readers and writers for the raw tables and the published outputs."""
