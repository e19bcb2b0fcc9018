"""Job settings. Arguments override the settings file, which overrides the defaults defined here."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any

from holdfast.boosting.params import BoostingParams
from holdfast.columns import ColumnRoles
from holdfast.errors import SettingsError
from holdfast.operators.drift import BIN_WIDTHS, DRIFT_THRESHOLD
from holdfast.operators.metrics import AUC_THRESHOLD
from holdfast.operators.splitting import SEED, TEST_FRACTION


@dataclass(frozen=True)
class VersionLabels:
    env: str = "live"
    use_case: str = "churn"
    data_version: str = "v1"


@dataclass(frozen=True)
class Settings:
    """``settings.example.toml`` explains each setting."""

    workspace: str = ""
    training_export: str = ""
    scoring_export: str = ""
    deliveries: str = ""
    traffic_log: str = ""
    request_log: str = ""
    request_layout: str = ""
    event_log: str = ""
    imported_tables: str = ""
    multiline_csv: bool = False

    model_name: str = "churn-core"
    description: str = "Boosted trees for the risk that a customer leaves"
    experiment: str = "churn"
    endpoint_name: str = "retention-main"
    champion_alias: str = "champion"
    labels: VersionLabels = VersionLabels()

    columns: ColumnRoles = ColumnRoles()
    test_fraction: float = TEST_FRACTION
    seed: int = SEED
    strict_categories: bool = False
    boosting: BoostingParams = BoostingParams()
    auc_threshold: float = AUC_THRESHOLD

    drift_threshold: float = DRIFT_THRESHOLD
    feature_thresholds: Mapping[str, float] = field(default_factory=dict)
    alert_email: str = ""
    sample_rate: float = 1.0
    interval_hours: int = 1
    bin_widths: Mapping[str, float] = field(default_factory=lambda: dict(BIN_WIDTHS))

    def __post_init__(self) -> None:
        if not 0 < self.test_fraction < 1:
            raise SettingsError("test_fraction must lie between 0 and 1")
        if not 0 <= self.sample_rate <= 1:
            raise SettingsError("sample_rate must lie within 0..1")
        if not self.columns.numeric or not set(self.columns.zero_filled) <= set(
            self.columns.numeric
        ):
            raise SettingsError(
                "columns.numeric must name at least one column, and all of columns.zero_filled"
            )
        if self.interval_hours < 1 or min(self.bin_widths.values(), default=0) <= 0:
            raise SettingsError("interval_hours and bin_widths must be positive")
        for feature, threshold in self.feature_thresholds.items():
            if feature not in self.bin_widths or not isinstance(threshold, int | float):
                raise SettingsError(
                    f"feature_thresholds.{feature} must be a number, for a feature of bin_widths"
                )

    def require(self, *names: str) -> None:
        """Raise ``SettingsError`` if any of the named settings is empty."""
        missing = [name for name in names if not getattr(self, name)]
        if missing:
            raise SettingsError(f"Required setting(s) are empty: {', '.join(missing)}")


def load_settings(
    path: str | None = None, arguments: Mapping[str, Any] | None = None
) -> Settings:
    """Load the defaults, then apply overrides from a TOML file and ``arguments``. Both are nested like ``Settings``."""
    settings = Settings()
    if path:
        try:
            with open(path, "rb") as file:
                settings = _apply_overrides(settings, tomllib.load(file))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(
                f"Cannot read the settings file {path}: {error}"
            ) from error
    return _apply_overrides(settings, arguments or {})


def _apply_overrides(config: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = overrides.keys() - {
        config_field.name for config_field in fields(config)
    }
    if unknown_keys:
        raise SettingsError(f"Unknown setting(s): {', '.join(sorted(unknown_keys))}")
    return replace(
        config,
        **{
            name: _coerce_value(getattr(config, name), name, value)
            for name, value in overrides.items()
        },
    )


def _coerce_value(current: Any, name: str, value: Any) -> Any:
    """Coerce an override to the type of the current value, raising ``SettingsError`` if it is incompatible."""
    if is_dataclass(current) and isinstance(value, Mapping):
        return _apply_overrides(current, value)
    if (type(current), type(value)) in ((tuple, list), (float, int)):
        return type(current)(value)
    if type(value) is not type(current):
        raise SettingsError(f"The setting {name} cannot be {value!r}")
    return value
