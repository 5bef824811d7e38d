"""String rules for keys and labels: case folding, separator removal and rewrite rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Replace ``find`` by ``replace``; literally, or as a Java regular expression."""

    find: str
    replace: str
    regex: bool = False


# Label rules applied after upper-casing, in this order: the literal spelling 'BRAND + PROP'
# becomes 'BRAND+PROP', then 'COREBRAND' becomes 'CORE BRAND'.
LABEL_RULES: tuple[Rule, ...] = (
    Rule("BRAND + PROP", "BRAND+PROP"),
    Rule("COREBRAND", "CORE BRAND"),
)

# The same rules as the original job applied them: its first rule was a regular expression, so
# it matched BRAND, two or more spaces, then PROP (and not the plus sign it was written for).
LEGACY_LABEL_RULES: tuple[Rule, ...] = (
    Rule("BRAND {2,}PROP", "BRAND+PROP", regex=True),
    Rule("COREBRAND", "CORE BRAND"),
)


def fold_case(col: Column | str) -> Column:
    """Upper-case a label."""
    return F.upper(F.col(col) if isinstance(col, str) else col)


def strip_chars(col: Column | str, chars: str = "-") -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(F.col(col) if isinstance(col, str) else col, chars, "")


def rewrite(col: Column | str, rules: tuple[Rule, ...] = LABEL_RULES) -> Column:
    """Apply substring rules in order; each sees the output of the previous one."""
    out = F.col(col) if isinstance(col, str) else col
    for rule in rules:
        if rule.regex:
            out = F.regexp_replace(out, rule.find, rule.replace)
        else:
            out = F.replace(out, F.lit(rule.find), F.lit(rule.replace))
    return out


def canonical_label(col: Column | str, rules: tuple[Rule, ...] = LABEL_RULES) -> Column:
    """Upper-case, then rewrite: the canonical spelling of a channel or sub-channel label."""
    return rewrite(fold_case(col), rules)
