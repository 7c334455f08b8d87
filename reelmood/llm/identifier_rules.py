"""Rule-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

The patterns are possessive and anchored at the start of a character run, so matching is linear in the text length.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    regexp_count,
    reverse,
    transform,
    when,
)

from reelmood.llm.columns import extract_matches
from reelmood.llm.spans import find_spans, empty_spans

OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


class Rule(NamedTuple):
    """Detects matches of ``pattern`` that pass ``valid``. Texts are prefiltered with the cheaper ``sign`` regex."""

    sign: str
    pattern: str
    valid: Callable[[Column], Column]


def _digit_count(value: Column) -> Column:
    return regexp_count(value, lit("[0-9]"))


def _is_card_number(value: Column) -> Column:
    digits = reverse(extract_matches(value, "[0-9]")).cast("array<int>")
    addends = transform(
        digits,
        lambda digit, i: when((i % 2 == 1) & (digit < 9), 2 * digit % 9).otherwise(
            digit
        ),
    )
    luhn_sum = aggregate(addends, lit(0), lambda acc, x: acc + x)
    return _digit_count(value).between(16, 19) & (luhn_sum % 10 == 0)


RULES = {
    "email": Rule(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": Rule(
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
    ),
    "card": Rule("[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": Rule(
        r"\+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: _digit_count(value).between(8, 15),
    ),
}


def rule_spans(text: Column) -> Column:
    """Return matched spans, ordered by kind as in ``RULES`` and then by start. Spans of different kinds may overlap."""

    def apply_rule(kind: str, rule: Rule) -> Column:
        valid_spans = F.filter(
            find_spans(text, rule.pattern, kind), lambda span: rule.valid(span["value"])
        )
        return when(text.rlike(rule.sign), valid_spans).otherwise(empty_spans())

    return concat(*(apply_rule(kind, rule) for kind, rule in RULES.items()))
