"""Column expressions used by every ledger job.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; only the Unicode canonical form needs Python, and it is
applied to distinct values after aggregation, never to every ledger line.
"""

from marginlens.functions.money import money_sum, parse_money, ratio
from marginlens.functions.parse import parse_count, parse_yy_date
from marginlens.functions.text import canonical_text, is_blank, trim_spaces

__all__ = [
    "canonical_text",
    "is_blank",
    "money_sum",
    "parse_count",
    "parse_money",
    "parse_yy_date",
    "ratio",
    "trim_spaces",
]
