"""Training configuration for the risk models."""

from dataclasses import dataclass

from riskloom import recipe


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for one cross-validation run.

    Attributes:
        learning_rate: weight of each tree after the first, which MLlib uses as the initial prediction.
        max_depth: maximum tree depth.
        max_leaves: maximum number of leaves per tree.
        min_leaf_users: minimum number of training users per leaf.
        feature_fraction: fraction of features considered at each split.
        max_bins: maximum number of bins per feature, which limits the candidate split thresholds.
        round_budget: maximum number of boosting rounds (trees) per model.
        patience: number of rounds without a validation AUC improvement before training stops.
        folds: number of folds, with one model trained per fold.
        seed: random seed for fold assignment and feature subsampling.
        partitions: number of partitions per fit. MLlib samples split thresholds per partition, so this affects the
            model. If 0, it is derived from the data and cluster size, and the saved settings hold the derived value.
    """

    learning_rate: float = 0.01
    max_depth: int = 8
    max_leaves: int = 68
    min_leaf_users: int = 25
    feature_fraction: float = 0.4
    max_bins: int = 255
    round_budget: int = 5000
    patience: int = 200
    folds: int = recipe.FOLDS
    seed: int = recipe.MODEL_SEED
    partitions: int = 0

    def __post_init__(self) -> None:
        if self.folds < 2 or self.round_budget < 1 or self.patience < 1:
            raise ValueError(
                "training needs at least two folds, and a positive round budget and patience"
            )

    @property
    def tree_depth(self) -> int:
        """The largest depth that satisfies both ``max_depth`` and ``max_leaves``, as MLlib grows trees level-wise."""
        return min(self.max_depth, self.max_leaves.bit_length() - 1)

    @property
    def fold_numbers(self) -> range:
        """The fold numbers, starting at 1."""
        return range(1, self.folds + 1)


DEFAULT_SETTINGS = BoostingSettings()

# A low round limit for smoke testing a new dataset or a code change end to end before an expensive full run.
QUICK_SETTINGS = BoostingSettings(round_budget=10)
