"""Conversion options.

The defaults reproduce the original converter's rows and numbers; each option
is a named, opt-in change of one rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Fiscal-period codes a filing may carry, and the months each period spans.
FISCAL_PERIOD_MONTHS = {
    "FY": 12, "CY": 12,
    "H1": 6, "H2": 6,
    "T1": 4, "T2": 4, "T3": 4,
    "Q1": 3, "Q2": 3, "Q3": 3, "Q4": 3,
}

# Presentation statement codes routed to the three document arrays by default.
DEFAULT_STATEMENT_CODES = {"BS": "bs", "CF": "cf", "IC": "ic"}

# The same, with the income-statement code IS also routed to the income array.
INCOME_PRESET_CODES = {"BS": "bs", "CF": "cf", "IC": "ic", "IS": "ic"}

STATEMENTS = ("bs", "cf", "ic")


@dataclass(frozen=True)
class ConvertOptions:
    """How raw facts become statement line items.

    statement_codes: trimmed, case-sensitive presentation code -> statement.
    presentation: "unique" keeps a fact only when exactly one presentation
        line places it; "per_statement" keeps it once per distinct routed code.
    exact_values: keep values as decimal(28,4) instead of truncating to whole
        numbers (used by exact totals).
    legacy_text: render labels the way the original single-process converter's
        display formatting printed them.
    """

    statement_codes: dict = field(default_factory=lambda: dict(DEFAULT_STATEMENT_CODES))
    presentation: str = "unique"
    exact_values: bool = False
    legacy_text: bool = False

    def __post_init__(self):
        if self.presentation not in ("unique", "per_statement"):
            raise ValueError(f"unknown presentation rule: {self.presentation!r}")
        bad = set(self.statement_codes.values()) - set(STATEMENTS)
        if bad:
            raise ValueError(f"statement codes must map to bs, cf or ic, not {sorted(bad)}")

    def __hash__(self):
        return hash((tuple(sorted(self.statement_codes.items())), self.presentation,
                     self.exact_values, self.legacy_text))


DEFAULT = ConvertOptions()
INCOME_PRESET = ConvertOptions(statement_codes=dict(INCOME_PRESET_CODES))
