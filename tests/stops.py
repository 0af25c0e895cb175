"""Fault injection helpers that simulate a job crashing at a given step."""

from unittest import mock


class Stopped(Exception):
    """Raised to simulate a crash."""


def inject_failure(target, method_name: str, after: bool = False):
    """Return a context manager that patches the method to raise ``Stopped``, running it first if ``after`` is set."""
    original = getattr(target, method_name)

    def raise_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise Stopped(method_name)

    return mock.patch.object(target, method_name, raise_failure)
