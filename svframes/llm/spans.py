"""Regular-expression matches with their places, as built-in expressions.

A span is a struct of ``start``, ``order``, ``end``, ``kind`` and ``value``. Places count code points from zero, and the
end is exclusive. Arrays of spans are sorted by start and then by the order of their rules.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from svframes.llm.columns import let, prefix_scan

_UTF32_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Rule:
    """Leftmost, non-overlapping matches of a pattern that cannot match the empty text.

    A match that ``accept`` rejects is dropped, and its text is not searched again.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] | None = None


def locate_matches(text: Column, pattern: str) -> Column:
    """The matches of a pattern as (start, end, value), placed by adding up their lengths and those of the gaps."""

    def placed(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def place(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        steps = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.when(
            F.size(values) > 0,
            F.zip_with(values, prefix_scan(steps, operator.add), placed),
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), place)


def span(start: Column, end: Column, order: int, kind: Column, value: Column) -> Column:
    fields = {
        "start": start,
        "order": F.lit(order),
        "end": end,
        "kind": kind,
        "value": value,
    }
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def find_spans(
    text: Column, rules: Sequence[Rule], may_match: Sequence[Column]
) -> Column:
    """The sorted spans of all rules. Each rule is tried only where its entry of ``may_match`` holds."""

    def spans_of(order: int, rule: Rule) -> Column:
        found = locate_matches(text, rule.pattern)
        if rule.accept:
            found = F.filter(found, lambda match: rule.accept(match["value"]))
        kind = F.lit(rule.kind)
        spans = F.transform(
            found,
            lambda match: span(
                match["start"], match["end"], order, kind, match["value"]
            ),
        )
        return F.when(may_match[order], spans).otherwise(F.array())

    return F.sort_array(
        F.concat(*(spans_of(order, rule) for order, rule in enumerate(rules)))
    )


def with_excerpts(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """``body(excerpt)``, where ``excerpt(start, end)`` cuts from the text in time proportional to the excerpt.

    ``substring`` would walk the UTF-8 text from its beginning for every excerpt; fixed-width text needs no walk.
    """

    def excerpt(wide: Column, start: Column, end: Column) -> Column:
        cut = F.substring(wide, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0)))
        return F.decode(F.concat(F.lit(_UTF32_MARK), cut), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda wide: body(lambda start, end: excerpt(wide, start, end)),
    )


def running_max_end(spans: Column) -> Column:
    """For each span the largest end of the spans before it, and last the largest end of all."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with ``replacement(span)`` in place of each span. A span within earlier ones leaves no trace."""

    def rebuild(excerpt: Callable[[Column, Column], Column], covered: Column) -> Column:
        def piece(item: Column, at: Column) -> Column:
            return F.when(
                item["end"] > covered[at],
                F.concat(excerpt(covered[at], item["start"]), replacement(item)),
            )

        return F.concat(
            F.array_join(F.transform(spans, piece), ""),
            excerpt(F.element_at(covered, -1), F.length(text)),
        )

    return with_excerpts(
        text,
        lambda excerpt: let(
            running_max_end(spans), lambda covered: rebuild(excerpt, covered)
        ),
    )
