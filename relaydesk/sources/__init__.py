"""Declared-schema readers for the service's raw tables and stored objects."""
