import random

import pytest

from holdfast.cli import main
from tests.support import data_dir


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI job on CSV exports of synthetic customers with custom column names."""
    rng = random.Random(0)
    lines = ["Account,Plan Type,Months,Fee,Billed,Left"]
    for i in range(200):
        months = rng.randint(0, 40)
        churned = "Yes" if months + rng.randint(-5, 5) < 12 else "No"
        lines.append(
            f"a{i},{rng.choice('ABb')},{months},{rng.uniform(20, 90):.2f},{months * 50 or ' '},{churned}"
        )
    (tmp_path / "labelled.csv").write_text("\n".join(lines))
    (tmp_path / "anonymous.csv").write_text(
        "\n".join(",".join(line.split(",")[1:-1]) for line in lines[:151])
    )
    (tmp_path / "settings.toml").write_text(f"""
        workspace = "{tmp_path}/workspace"
        training_export = "{tmp_path}/labelled.csv"
        scoring_export = "{tmp_path}/anonymous.csv"
        bin_widths = {{ Months = 4, Fee = 10 }}
        columns = {{ id = "Account", target = "Left", numeric = ["Months", "Fee", "Billed"], zero_filled = ["Billed"] }}
        boosting = {{ n_estimators = 3, max_depth = 2 }}
        """)
    output_paths = (f"{tmp_path}/output-{i}" for i in range(100))

    def run_job(*arguments):
        output_path = next(output_paths)
        assert (
            main(
                [
                    *arguments,
                    "--settings",
                    f"{tmp_path}/settings.toml",
                    "--output",
                    output_path,
                ]
            )
            == 0
        )
        return spark.read.parquet(output_path).collect()

    return run_job


def test_end_to_end_from_csv_export_to_monitoring(run, tmp_path):
    (train_result,) = run("train")
    assert (
        train_result.train_rows,
        train_result.test_rows,
        train_result.approved,
        train_result.version_no,
    ) == (160, 40, True, 1)
    assert [row.status for row in run("runs")] == ["succeeded"]

    assert run("score") == []
    assert run("deploy") == [(1, "retention-main", "deployed", 1, 1)]
    assert sorted((row.row_id, row.batch_no) for row in run("score")) == [
        (n + 1, n // 100) for n in range(150)
    ]
    assert run("monitor", "--endpoint", "retention-main") == []

    (metrics,) = run(
        "evaluate",
        "--model-id",
        "1",
        "--set",
        f"scoring_export={tmp_path}/labelled.csv",
    )
    assert metrics.n_rows == 200 and metrics.auc > 0.9

    assert run("train", "--set", "boosting.max_depth=1")[0].version_no == 2
    assert min(run("deploy", "--replace", "retention-main")) == (
        1,
        "retention-main",
        "deployed",
        2,
        2,
    )


def test_runs_query_by_name(spark, capsys):
    assert main(["query", "scaler_fit", "--data-dir", data_dir("sf0.001")]) == 0
    assert "monthly_charges" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["train"], "workspace, training_export"),
        (["train", "--set", "seed"], "NAME=VALUE"),
    ],
)
def test_misconfigured_job_fails_and_logs_error(spark, caplog, arguments, message):
    assert main(arguments) == 1
    assert message in caplog.text
