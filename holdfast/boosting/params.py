"""Boosting hyperparameters."""

from dataclasses import dataclass

from holdfast.errors import SettingsError

OBJECTIVE = "binary:logistic"

# Node n has children 2n and 2n + 1, and node tables store node numbers as 32-bit integers.
MAX_DEPTH = 30


@dataclass(frozen=True)
class BoostingParams:
    learning_rate: float = 0.1
    max_depth: int = 5
    n_estimators: int = 100
    l2_penalty: float = 1.0
    # Minimum hessian sum required in each child of a split.
    min_child_weight: float = 1.0
    max_bins: int = 64

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise SettingsError(f"max_depth must lie between 1 and {MAX_DEPTH}")
        if (
            min(self.learning_rate, self.n_estimators, self.l2_penalty, self.max_bins)
            <= 0
        ):
            raise SettingsError(
                "learning_rate, n_estimators, l2_penalty and max_bins must be positive"
            )

    def logged(self) -> dict[str, object]:
        """Return the parameters to log for a training run."""
        return {
            "learning_rate": self.learning_rate,
            "max_depth": self.max_depth,
            "n_estimators": self.n_estimators,
            "objective": OBJECTIVE,
        }
