"""Errors that a user can fix by changing the input or the settings."""


class InputError(ValueError):
    """Raised when an input path, table or setting is invalid."""
