"""SQL fragments that prevent repeated evaluation of expensive expressions."""


def with_pushdown_barrier(expr: str) -> str:
    """Wrap ``expr`` as a select item that downstream filters read instead of recomputing.

    Spark pushes a filter below a projection by inlining the projected expression at each
    reference. It can't push the filter below a generator, and this one emits exactly one row.
    """
    return f"explode(array({expr}))"


def let(name: str, expr: str, body: str) -> str:
    """Bind ``name`` to ``expr`` in ``body``. This bypasses codegen, so use it only for rare rows."""
    return f"transform(array({expr}), {name} -> {body})[0]"
