"""Rules that determine which listing-product pairs count as matches."""

from __future__ import annotations

import math
from dataclasses import dataclass
from numbers import Real

DOCUMENTED = "documented"
AS_WRITTEN = "as_written"
TOKEN_RULES = (DOCUMENTED, AS_WRITTEN)


@dataclass(frozen=True)
class MatchRules:
    """Cut-offs and token rule for a matching run. A score must be strictly above its cut-off.

    If L is the length of two tokens' longest common subsequence, the tokens match

    * under ``"documented"`` if L exceeds ``token_percent`` percent of the longer token's length;
    * under ``"as_written"`` if L is below a fifth of the length of the token being searched. This
      legacy rule matches dissimilar tokens. It is kept only to reproduce and compare against
      historical results.
    """

    cheap_cutoff: float = 2.5
    similarity_cutoff: float = 5.0
    block_cutoff: float = 0.8
    token_rule: str = DOCUMENTED
    token_percent: int = 80

    def __post_init__(self) -> None:
        for name in ("cheap_cutoff", "similarity_cutoff", "block_cutoff"):
            value = getattr(self, name)
            if (
                isinstance(value, bool)
                or not isinstance(value, Real)
                or math.isnan(value)
            ):
                raise ValueError(f"{name} must be a number, not {value!r}")
        if self.token_rule not in TOKEN_RULES:
            raise ValueError(
                f"token_rule must be one of {TOKEN_RULES}, not {self.token_rule!r}"
            )
        if self.token_percent not in range(1, 100):
            raise ValueError(
                f"token_percent must be 1 to 99, not {self.token_percent!r}"
            )
        if self.block_cutoff < 0 or (
            self.token_rule == AS_WRITTEN and self.cheap_cutoff < 0
        ):
            raise ValueError(
                "this negative cut-off would compare every listing with every product"
            )


DEFAULT_RULES = MatchRules()
AS_WRITTEN_RULES = MatchRules(token_rule=AS_WRITTEN)
