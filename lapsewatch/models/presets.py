"""Hyperparameter presets for the three scoring jobs, with support for custom overrides."""

from dataclasses import fields, replace
from typing import NamedTuple

from lapsewatch.models.boosting import BoostingParams


class Preset(NamedTuple):
    """Hyperparameters for subscribers with payment history and for those with only a profile."""

    history: BoostingParams
    profile_only: BoostingParams

    @classmethod
    def parse(cls, spec: str) -> "Preset":
        """Parse a preset name or ``quick``, plus overrides: ``default,rounds=80,history.depth=6``.

        Each override sets a field of :class:`BoostingParams` and applies to both models unless it
        is prefixed with a model name.
        """
        name, *overrides = spec.split(",")
        presets = PRESETS | {"quick": cls(QUICK_PARAMS, QUICK_PARAMS)}
        if name not in presets:
            raise ValueError(
                f"there is no preset named {name!r}; choose from {sorted(presets)}"
            )
        model_params = presets[name]._asdict()
        param_types = {field.name: field.type for field in fields(BoostingParams)}
        for override in overrides:
            key, _, value = override.partition("=")
            model, _, param = key.rpartition(".")
            if param not in param_types or model not in ("", *model_params):
                raise ValueError(f"there is no tree setting named {key!r}")
            if param_types[param] is bool and value not in ("true", "false"):
                raise ValueError(f"{key} must be true or false")
            parsed_value = (
                value == "true"
                if param_types[param] is bool
                else param_types[param](value)
            )
            for target in [model] if model else model_params:
                model_params[target] = replace(
                    model_params[target], **{param: parsed_value}
                )
        return cls(**model_params)


PRESETS = {
    "default": Preset(
        BoostingParams(
            50, rate=0.05, depth=10, min_leaf_rows=10, row_share=0.5, feature_share=0.7
        ),
        BoostingParams(50, rate=0.05, depth=5, min_leaf_rows=5, row_share=0.8),
    ),
    "bagged": Preset(
        BoostingParams(
            150, rate=0.02, depth=7, min_leaf_rows=28, row_share=0.8, feature_share=0.8
        ),
        BoostingParams(150, rate=0.02, depth=5, min_leaf_rows=10, row_share=0.8),
    ),
    "alternate": Preset(
        BoostingParams(100, rate=0.02, depth=7, min_leaf_rows=10),
        BoostingParams(100, rate=0.05, depth=5, min_leaf_rows=5, row_share=0.8),
    ),
}

# For experiments that fit many models: a few shallow trees with a high learning rate.
QUICK_PARAMS = BoostingParams(
    25, rate=0.25, depth=4, min_leaf_rows=20, feature_share=0.5
)
