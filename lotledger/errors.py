"""Exceptions raised by the library."""


class InputError(ValueError):
    """An input is missing, lacks a required column or cannot be processed as requested."""


class AuditError(RuntimeError):
    """Computed allocations violate an accounting invariant."""
