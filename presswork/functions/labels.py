"""Training labels derived from catalogue subject tags."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LabelRules:
    """Ordered tag rules: the first rule whose tag is present gives the label.

    Tags are the pieces of ``contents`` split at ``delimiter``; matching is
    exact and case-sensitive.  Rule order wins over tag order.  Rows whose
    whole ``contents`` equals a placeholder carry no information and drop.
    """

    # Party tags and their labels, in rule order: democratic 0, republican 1, independent 2.
    rules: tuple[tuple[str, float], ...] = (
        ("democratic", 0.0),
        ("republican", 1.0),
        ("independent", 2.0),
    )
    # Label of a tag list that matches no rule.
    other: float = 3.0
    # Whole-field placeholders of the directory that mean "no information".
    placeholders: tuple[str, ...] = field(default=("xref", "(no report.)"))
    delimiter: str = "; "


PARTY_RULES = LabelRules()


def label_from_tags(contents: Column | str, rules: LabelRules = PARTY_RULES) -> Column:
    """Label of a tag string under ``rules``; NULL contents fall to ``other``."""
    c = F.col(contents) if isinstance(contents, str) else contents
    tags = F.split(c, _regex_literal(rules.delimiter))
    expr = None
    for tag, label in rules.rules:
        hit = F.array_contains(tags, tag)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    if expr is None:
        return F.lit(rules.other)
    return expr.otherwise(F.lit(rules.other))


def is_placeholder(contents: Column | str, rules: LabelRules = PARTY_RULES) -> Column:
    c = F.col(contents) if isinstance(contents, str) else contents
    return c.isin(*rules.placeholders)


def _regex_literal(text: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)
