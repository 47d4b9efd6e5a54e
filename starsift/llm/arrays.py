"""Array expressions over a row's words, lines or spans. All run in subquadratic time."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def constant_array(numbers: Iterable[float], element_type: str) -> Column:
    """Build a lookup array of a few thousand numbers that is constant-folded into one literal."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )


def sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each window of ``width`` items in an array bound with ``bind``."""
    first_items = F.slice(items, 1, F.greatest(F.size(items) - (width - 1), F.lit(0)))
    return F.transform(
        first_items,
        lambda first, i: combine(first, *(items[i + k] for k in range(1, width))),
    )


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling. ``combine`` must be associative."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(
            F.transform(steps, lambda k: F.pow(2.0, k).cast("int")), items, scan_step
        )

    return bind(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open interval ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. ``spans`` must be sorted by start."""

    def make_state(max_end: Column, total: Column) -> Column:
        return F.struct(max_end.alias("reach"), total.alias("total"))

    def merge_span(acc: Column, current: Column) -> Column:
        max_end = F.greatest(acc["reach"], current["end"])
        return make_state(
            max_end, acc["total"] + max_end - F.greatest(acc["reach"], current["start"])
        )

    return F.aggregate(spans, make_state(F.lit(0), F.lit(0)), merge_span)["total"].cast(
        "bigint"
    )


def replace_spans(
    segments: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Concatenate text segments, replacing those in each span with ``replacement(span)``.

    ``spans`` must be bound with ``bind`` and sorted by start. Overlapping spans are merged and use
    the first span's replacement.
    """

    def rebuild_text(items: Column, max_ends: Column) -> Column:
        def join_slice(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(items, start + 1, end - start), "")

        def render_through_span(current: Column, i: Column) -> Column:
            is_disjoint = current["start"] >= max_ends[i]
            return F.when(
                is_disjoint,
                F.concat(
                    join_slice(max_ends[i], current["start"]), replacement(current)
                ),
            )

        suffix = join_slice(F.element_at(max_ends, -1), F.size(items))
        return F.concat(
            F.array_join(F.transform(spans, render_through_span), ""), suffix
        )

    max_ends_expr = F.concat(F.array(F.lit(0)), running(spans["end"], F.greatest))
    return bind(
        segments,
        lambda items: bind(
            max_ends_expr, lambda max_ends: rebuild_text(items, max_ends)
        ),
    )
