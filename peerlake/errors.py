"""Exceptions raised to abort a job."""


class PreflightError(Exception):
    """A source, target or template is missing or malformed. Nothing has been written."""
