"""Fault injection helpers for failing a job at a chosen point."""

from itertools import count


class SimulatedCrash(RuntimeError):
    """Raised to simulate a crash of the job's process."""


def crash_after(monkeypatch, target, method_name, call=1):
    """Patch a method to raise ``SimulatedCrash`` after call number ``call`` completes. Other calls are unaffected."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        original(*args, **kwargs)
        if next(call_counter) == call:
            raise SimulatedCrash(method_name)

    monkeypatch.setattr(target, method_name, wrapper)
