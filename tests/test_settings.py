from pathlib import Path

import pytest

from holdfast.errors import SettingsError
from holdfast.settings import Settings, load_settings


def test_arguments_override_file_and_file_overrides_defaults(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        'seed = 1\nmodel_name = "from-file"\n[boosting]\nmax_depth = 2\nlearning_rate = 1\n'
    )
    settings = load_settings(str(path), {"seed": 0, "boosting": {"max_depth": 3}})
    assert (settings.seed, settings.model_name, settings.auc_threshold) == (
        0,
        "from-file",
        0.7,
    )
    assert (
        settings.boosting.max_depth,
        settings.boosting.learning_rate,
        settings.boosting.n_estimators,
    ) == (3, 1, 100)


def test_example_file_matches_defaults():
    example = load_settings(str(Path(__file__).parent.parent / "settings.example.toml"))
    defaults = Settings()
    assert all(
        getattr(example, name) == value
        for name, value in vars(defaults).items()
        if value != ""
    )


def test_error_lists_empty_required_settings():
    with pytest.raises(SettingsError, match="workspace, model_name"):
        load_settings(arguments={"model_name": ""}).require(
            "workspace", "model_name", "endpoint_name"
        )


@pytest.mark.parametrize(
    "arguments",
    [
        {"sed": 1},
        {"seed": "one"},
        {"test_fraction": 1},
        {"sample_rate": 2},
        {"boosting": {"max_depth": 0}},
    ],
)
def test_unknown_or_invalid_settings_raise(arguments):
    with pytest.raises(SettingsError):
        load_settings(arguments=arguments)


def test_missing_settings_file_raises(tmp_path):
    with pytest.raises(SettingsError, match="Cannot read"):
        load_settings(str(tmp_path / "absent.toml"))
