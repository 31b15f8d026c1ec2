"""Detect email addresses, IP addresses, card numbers and phone numbers with built-in SQL functions.

Offsets are zero-based, end-exclusive and measured in code points. Every expression runs in roughly
linear time in the text length, even for very long texts with many matches.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    call_function,
    concat,
    forall,
    greatest,
    isnotnull,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, instead of once per reference and array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan, such as a running sum or maximum, doubling the step each pass."""

    def scan_pass(acc: Column, exponent: Column) -> Column:
        step = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: when(i < step, x).otherwise(combine(acc[i - step], x))
        )

    def get_exponents(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 0.5).cast("int"))

    return bind(values, lambda array: aggregate(get_exponents(array), array, scan_pass))


def find_matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost, non-overlapping regex match."""

    def add_offsets(matches: Column, gaps: Column) -> Column:
        lengths = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return zip_with(
            matches,
            prefix_scan(lengths, operator.add),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: bind(
            when(size(matches) > 0, split(text, pattern)),
            lambda gaps: add_offsets(matches, gaps),
        ),
    )


def extract_gaps(text: Column, spans: Column) -> Column:
    """Return the ``start`` and ``text`` of the gap before each span and after the last one.

    Spans must be sorted and may overlap. The gap before a span that starts inside another is empty.
    """

    def slice_gaps(characters: Column, spans: Column) -> Column:
        starts = prefix_scan(array_prepend(spans["end"], 0), greatest)
        ends = array_append(spans["start"], size(characters))

        def build_gap(start: Column, end: Column) -> Column:
            gap_chars = F.slice(characters, start + 1, greatest(end - start, lit(0)))
            return struct(start.alias("start"), array_join(gap_chars, "").alias("text"))

        return zip_with(starts, ends, build_gap)

    return bind(split(text, ""), lambda characters: slice_gaps(characters, spans))


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return forall(split(address, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    values = transform(split(reverse(digits), ""), to_luhn_value)
    checksum = aggregate(values, lit(0), lambda acc, value: acc + value)
    return length(digits).between(14, 19) & (checksum % 10 == 0)


class EntityKind(NamedTuple):
    """Detection rules for one kind of PII entity.

    ``hint`` is a prefilter regex: text that does not match it cannot match ``pattern``. Each match
    is normalised by ``normal_form`` and then validated by ``is_valid``.
    """

    name: str
    hint: str
    pattern: str
    normal_form: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]


# Shared prefilter: every entity kind requires at least one of these characters.
_ANY_HINT = "[0-9@]"

# The lookbehinds and possessive quantifiers do not affect the results. They prevent quadratic
# backtracking and stack overflows in Java's regex engine on very long character runs.
ENTITY_KINDS = (
    EntityKind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lower,
        isnotnull,
    ),
    EntityKind(
        "ip", r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lower, _has_valid_octets
    ),
    EntityKind(
        "card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _extract_digits, _is_card_number
    ),
    EntityKind(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _extract_digits,
        lambda digits: length(digits).between(10, 15),
    ),
)


def extract_entities(text: Column) -> Column:
    """Return all valid matches as a sorted array of ``start``, ``kind``, ``end`` and ``entity``.

    ``kind`` is an index into ``ENTITY_KINDS``. ``entity`` is a hash of the kind and the normalised
    value, so it is the same regardless of formatting.
    """

    def extract_kind(text: Column, kind_index: int, kind: EntityKind) -> Column:
        matches = find_matches(
            when(text.rlike(kind.hint), text).otherwise(""), kind.pattern
        )
        return transform(
            F.filter(
                matches, lambda match: kind.is_valid(kind.normal_form(match["value"]))
            ),
            lambda match: struct(
                match["start"].alias("start"),
                lit(kind_index).alias("kind"),
                match["end"].alias("end"),
                xxhash64(lit(kind_index), kind.normal_form(match["value"])).alias(
                    "entity"
                ),
            ),
        )

    def extract_all_kinds(text: Column) -> Column:
        return sort_array(
            concat(*[extract_kind(text, *kind) for kind in enumerate(ENTITY_KINDS)])
        )

    return bind(when(text.rlike(_ANY_HINT), text).otherwise(""), extract_all_kinds)
