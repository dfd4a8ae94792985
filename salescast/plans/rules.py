"""Configuration specific to a retail chain."""

from dataclasses import dataclass

from salescast.months import FIRST_RECENT_MONTH
from salescast.operators.cleaning import OUTLIER_LIMITS, OutlierLimits
from salescast.operators.dimensions import PATCH_SETS, Patches


@dataclass(frozen=True)
class Rules:
    """A retail chain's outlier limits, inactivity cutoff month and category name patches.

    A sale is kept only if it is below both limits. ``rule_set`` selects the patches applied to
    category names. Each field is exposed as a separate CLI option.
    """

    quantity_limit: float = OUTLIER_LIMITS.quantity
    price_limit: float = OUTLIER_LIMITS.price
    inactive_since: int = FIRST_RECENT_MONTH
    rule_set: str = "effective"

    def __post_init__(self) -> None:
        if self.rule_set not in PATCH_SETS:
            raise ValueError(f"The rule set must be one of: {', '.join(PATCH_SETS)}")

    @property
    def name(self) -> str:
        """The directory name for outputs written with these limits and patches."""
        return f"{self.rule_set}-{self.limits.name}"

    @property
    def limits(self) -> OutlierLimits:
        """The quantity and price outlier limits."""
        return OutlierLimits(self.quantity_limit, self.price_limit)

    @property
    def patches(self) -> Patches:
        """The category name patches for the selected rule set."""
        return PATCH_SETS[self.rule_set]


DEFAULT_RULES = Rules()
