"""Model families and the hyperparameter grids that the training job searches."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

LINEAR = "linear"
FOREST = "forest"
BOOST_DEPTHWISE = "boost_depthwise"
BOOST_LEAFWISE = "boost_leafwise"

# The hyperparameters relevant to each family.
_PARAMETERS = {
    LINEAR: ("intercept",),
    FOREST: ("n_trees", "max_depth", "min_split_rows"),
    BOOST_DEPTHWISE: ("n_trees", "max_depth", "rate", "row_share", "feature_share"),
    BOOST_LEAFWISE: ("n_trees", "max_depth", "rate", "row_share", "max_leaves"),
}


@dataclass(frozen=True)
class ModelConfig:
    """A model family and its hyperparameter values."""

    family: str
    n_trees: int | None = None
    max_depth: int | None = None
    intercept: bool = True
    min_split_rows: int = 2
    rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    max_leaves: int = 31

    def describe(self) -> str:
        """Format the family's hyperparameters as ``name=value`` pairs."""
        return ", ".join(
            f"{name}={getattr(self, name)}" for name in _PARAMETERS[self.family]
        )


class Fit(NamedTuple):
    """A model config to train, either on all examples or with one fold held out."""

    setting: ModelConfig
    held_out: int | None = None

    @property
    def series(self) -> "Fit":
        """The grouping key shared by fits that differ only in ``n_trees``."""
        return self._replace(setting=replace(self.setting, n_trees=None))


@dataclass(frozen=True)
class Grid:
    """Model configs to cross-validate.

    In fast mode every boosted config is also fitted on all rows, in the same passes as its folds.
    For a small grid, this is cheaper than refitting the best configs afterwards.
    """

    settings: tuple[ModelConfig, ...]
    folds: int
    fast_mode: bool

    def by_family(self) -> dict[str, list[ModelConfig]]:
        """Group the configs by model family, preserving grid order."""
        families: dict[str, list[ModelConfig]] = {}
        for config in self.settings:
            families.setdefault(config.family, []).append(config)
        return families


def expand_grid(family: str, **choices: Sequence) -> tuple[ModelConfig, ...]:
    """Return a config for every combination of ``choices``; the last parameter varies fastest."""
    return tuple(
        ModelConfig(family, **dict(zip(choices, values)))
        for values in itertools.product(*choices.values())
    )


SMALL_GRID = Grid(
    expand_grid(LINEAR)
    + expand_grid(FOREST, max_depth=(5, 8), n_trees=(10, 20))
    + expand_grid(BOOST_DEPTHWISE, max_depth=(3, 5), n_trees=(20, 50))
    + expand_grid(BOOST_LEAFWISE, max_depth=(3, 5), n_trees=(20, 50)),
    folds=2,
    fast_mode=True,
)

_FULL_BOOSTING = {
    "n_trees": (100, 300),
    "max_depth": (6, 8, 10),
    "rate": (0.01, 0.05, 0.1),
    "row_share": (0.8, 1.0),
}
FULL_GRID = Grid(
    expand_grid(LINEAR, intercept=(True, False))
    + expand_grid(
        FOREST, n_trees=(100, 200), max_depth=(10, 15, 20), min_split_rows=(2, 5)
    )
    + expand_grid(BOOST_DEPTHWISE, **_FULL_BOOSTING, feature_share=(0.8, 1.0))
    + expand_grid(BOOST_LEAFWISE, **_FULL_BOOSTING, max_leaves=(31, 63, 127)),
    folds=3,
    fast_mode=False,
)

GRIDS = {"small": SMALL_GRID, "full": FULL_GRID}

# The config used for each family when hyperparameter tuning is skipped.
DEFAULT_CONFIGS = {
    LINEAR: ModelConfig(LINEAR),
    FOREST: ModelConfig(FOREST, n_trees=20, max_depth=8),
    BOOST_DEPTHWISE: ModelConfig(BOOST_DEPTHWISE, n_trees=50, max_depth=5),
    BOOST_LEAFWISE: ModelConfig(
        BOOST_LEAFWISE, n_trees=100, max_depth=8, max_leaves=31
    ),
}
