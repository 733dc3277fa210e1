"""Remaining life, life progress and life stage expressions for readings with known ``lifetime``."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from fleetlife.functions.values import name_at, double_literal


def remaining_life(lifetime: str = "lifetime") -> str:
    """Return SQL for the uncapped remaining useful life (RUL), in cycles."""
    return f"try_subtract({lifetime}, cycle)"


def life_progress(lifetime: str = "lifetime") -> str:
    """Return SQL for the elapsed fraction of a unit's lifetime; null if the lifetime is 0."""
    return f"try_divide(cycle, {lifetime})"


@dataclass(frozen=True)
class LifeStages:
    """Labelled bins of life progress.

    Bins are right-inclusive, and the first also includes its lower edge. Values outside
    the bin edges get a null stage.
    """

    edges: tuple[float, ...] = (0.0, 0.2, 0.8, 1.0)
    labels: tuple[str, ...] = ("Early-life", "Mid-life", "Late-life")

    def __post_init__(self) -> None:
        if not self.labels or len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                "life stages need at least one label, and one more edge than labels"
            )
        if any(lower >= upper for lower, upper in pairwise(self.edges)):
            raise ValueError("life stage edges must increase")

    def order(self, lifetime: str = "lifetime") -> str:
        """Return SQL for a reading's zero-based stage index."""
        progress = life_progress(lifetime)
        branches = " ".join(
            f"WHEN {progress} <= {double_literal(edge)} THEN {index}"
            for index, edge in enumerate(self.edges[1:])
        )
        return f"CASE WHEN {progress} < {double_literal(self.edges[0])} THEN NULL {branches} END"

    def label(self, index: str = "stage_order") -> str:
        """Return SQL that maps a stage index to its label."""
        return name_at(index, self.labels)


DEFAULT_STAGES = LifeStages()
