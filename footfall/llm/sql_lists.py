"""SQL expressions over arrays whose cost stays near linear in the array's length."""

from __future__ import annotations


def let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is computed once.

    Catalyst may move a column into the lambda that uses it, and then computes it per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def running(values: str, combine: str) -> str:
    """The running results of ``combine``, a template such as ``{} + {}``, by doubling steps."""
    steps = "sequence(0, int(log2(size(scanned) + 1)))"
    reached = combine.format("item", "partial[at - shiftleft(1, step)]")
    one_step = f"transform(partial, (item, at) -> if(at >= shiftleft(1, step), {reached}, item))"
    return let(
        "scanned", values, f"aggregate({steps}, scanned, (partial, step) -> {one_step})"
    )
