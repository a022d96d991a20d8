"""Hyperparameters for boosted trees."""

from dataclasses import dataclass

from classmill.operators.early_stopping import PATIENCE
from classmill.operators.sampling import SEED

MAX_DEPTH = 30


@dataclass(frozen=True)
class BoostingSettings:
    """Training hyperparameters for a boosted model.

    Attributes:
        eta: learning rate, the shrinkage applied to every leaf value.
        max_depth: maximum number of splits from a tree's root to a leaf.
        gamma: minimum gain required to split a node.
        subsample: fraction of training rows sampled for each tree.
        colsample_bytree: fraction of features sampled for each tree.
        rounds: maximum number of boosting rounds; each grows one tree per class.
        patience: consecutive rounds without a lower holdout loss before stopping early;
            None disables early stopping.
        l2: L2 regularisation penalty on leaf values.
        min_child_cover: minimum sum of hessians in each child of a split.
        seed: random seed for row and feature sampling.
    """

    eta: float = 0.001
    max_depth: int = 5
    gamma: float = 3.0
    subsample: float = 0.75
    colsample_bytree: float = 1.0
    rounds: int = 10_000
    patience: int | None = PATIENCE
    l2: float = 1.0
    min_child_cover: float = 1.0
    seed: int = SEED

    def __post_init__(self) -> None:
        checks = {
            "eta": self.eta > 0,
            "max_depth": 1 <= self.max_depth <= MAX_DEPTH,
            "gamma": self.gamma >= 0,
            "subsample": 0 < self.subsample <= 1,
            "colsample_bytree": 0 < self.colsample_bytree <= 1,
            "rounds": self.rounds >= 1,
            "patience": self.patience is None or self.patience >= 1,
            "l2": self.l2 > 0,
            "min_child_cover": self.min_child_cover > 0,
            "seed": self.seed >= 0,
        }
        invalid = {
            name: getattr(self, name)
            for name, is_valid in checks.items()
            if not is_valid
        }
        if invalid:
            raise ValueError(f"Boosting settings out of range: {invalid}")
