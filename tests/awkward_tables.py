"""Small input tables dense in edge cases: nulls, duplicates, ties, boundary values and malformed text.

All data is synthetic, and the malformed lines and request bodies are intentional.
"""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.sources.schemas import TABLE_SCHEMAS
from tests.support import at

N_FILES = 3

CUSTOMER_IDS = [
    None,
    "",
    "walk-in",
    "walk-in",
    "walk-in",
    "c1 ",
    "C1",
    *(f"c{number}" for number in range(20)),
]
CATEGORIES = {
    "market": ["North", "North", "north", "Süd", "", None],
    "contract_term": ["monthly", "yearly", "nan", None],
    "access_type": ["a.b", "a`b", "it's", "${x}", "back\\slash"],
    "payment_mode": ["card", "card ", " "],
    "support_plan": [None],
    "e_billing": ["Yes", "No"],
    "senior": [0, 1, None],
    "line_count": [-1, 2, 10, None],
    "handset": ["～", "\U0001f4f1", "é", "é", "x" * 300],
    "currency": ["XTS"],
}
TENURES = [None, -3, 0, 0, 7, 8, 16, 40, 79, 80, 2_000_000]
MONTHLY_CHARGES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    14.999,
    15.0,
    45.5,
    90.0,
    149.99,
    1e7,
]
RAW_TOTAL_CHARGES = [
    None,
    "",
    " ",
    "0.00",
    " 12.5\t",
    "+1.2E3",
    ".5",
    "240.",
    "-7",
    "1,204.50",
    "12.5d",
    "0x10",
    "NaN",
    "1e999",
]
PROBABILITIES = [
    None,
    math.nan,
    -1.0,
    1.5,
    0.0,
    1.0,
    0.5,
    0.5,
    0.3,
    0.7,
    *(step / 16 for step in range(17)),
]
MODEL_NAMES = ["churn-core", "Churn-Core", "churn-care"]

CSV_HEADERS = [
    "customer_id,tenure,monthly_charges,total_charges,churn,market",
    '"customer_id","tenure","monthly_charges","total_charges","churn","a ""b"", c"',
    "market,total_charges,tenure,monthly_charges,tenure,market",
    "customer_id,monthly_charges,tenure,total_charges,,churn,",
    "customer_id, tenure,monthly_charges,total_charges",
    'customer_id,"tenure',
    "",
    None,
]
CSV_FIELDS = [
    "1",
    "1",
    "2.5",
    " 3 ",
    "1e2",
    '"4"',
    "",
    '""',
    "NA",
    '"n/a"',
    "Yes",
    '"x,""y"""',
    "5 kg",
    'a"b',
    '"open',
]
REQUEST_BODIES = [
    '{"instances": [[0.1, -0.2, 3]]}',
    '{"instances": [[-2.5, 2, 0, 1, 0], [null, 0.49, 1e2, 0, null]], "other": {"instances": 1}}',
    ' {\n"instances" : [ [9, null, 0] ,[9, -0.5, 0] ] } ',
    '{"instances": [' + ", ".join(["[1, 2, 3]"] * 100) + "]}",
    '{"instances": [' + ", ".join(["[1, 2, 3]"] * 101) + "]}",
    '{"instances": [[1, 2]]}',
    '{"instances": [[1, 2, 3], [1, 2, 3, 4]]}',
    '{"instances": [[1, "2", 3]]}',
    '{"instances": [1, 2, 3]}',
    '{"instances": []}',
    '{"Instances": [[1, 2, 3]]}',
    '{"instances": [[1, 2',
    "[]",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "subscribers": _generate_export(rng, range(1, 240, 2), CATEGORIES),
        "subscribers_drifted": _generate_export(
            rng, range(-50, 640, 3), _make_drifted_categories()
        ),
        "export_lines": _add_skewed_duplicates(rng, _generate_export_lines(rng)),
        "prediction_log": _add_skewed_duplicates(rng, _generate_predictions(rng)),
        "request_log": _add_skewed_duplicates(rng, _generate_requests(rng)),
        "request_layout": [
            {
                "feature_no": 5,
                "column_name": "market",
                "category": "Süd",
                "dropped_category": "north",
            },
            {
                "feature_no": 4,
                "column_name": "market",
                "category": "North",
                "dropped_category": "north",
            },
        ],
        "training_runs": _generate_runs(rng),
        "run_events": _add_skewed_duplicates(rng, _generate_events(rng)),
        "holdout_scores": _add_skewed_duplicates(rng, _generate_holdout_scores(rng)),
        "model_versions": _generate_model_versions(rng),
        "model_nodes": _generate_tree_nodes(rng),
        "endpoints": _generate_endpoints(rng),
    }


def write_tables(base_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write each table as a directory of Parquet part files. Tables missing from ``tables`` are written empty."""
    for name in TABLE_SCHEMAS:
        for part in range(N_FILES):
            write_file(
                base_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                tables.get(name, [])[part::N_FILES],
            )
    return str(base_dir)


def write_file(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
        ),
        path,
    )


def _random_row(rng: random.Random, **choices: Sequence) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _add_skewed_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate some rows, and add skew by repeating one row until it makes up a third of the table."""
    rows_with_duplicates = (
        rows
        + rng.sample(rows, len(rows) // 5)
        + [rng.choice(rows)] * (len(rows) * 3 // 5)
    )
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _make_drifted_categories() -> dict[str, list]:
    return CATEGORIES | {
        "market": ["North", "East", None],
        "e_billing": ["Yes", None],
        "line_count": [10, 3],
    }


def _generate_export(
    rng: random.Random, row_ids: range, categories: Mapping[str, Sequence]
) -> list[dict]:
    labels = ["Yes", "Yes", "No", "No", "No", "yes", "No ", None]
    numeric_values = {
        "tenure": TENURES,
        "monthly_charges": MONTHLY_CHARGES,
        "total_charges": RAW_TOTAL_CHARGES,
    }
    return [
        _random_row(
            rng,
            row_id=[key],
            customer_id=CUSTOMER_IDS,
            churn=labels,
            **numeric_values,
            **categories,
        )
        for key in row_ids
    ]


def _generate_export_lines(rng: random.Random) -> list[dict]:
    lines = []
    for file_id, header in enumerate([*CSV_HEADERS, *CSV_HEADERS[:2], CSV_HEADERS[0]]):
        data_lines = [
            ",".join(
                rng.choices(CSV_FIELDS[: rng.choice([10, 15])], k=rng.randint(1, 7))
            )
            for _ in range(25)
        ]
        numbered_lines = list(enumerate([header, *data_lines, "", None, header], 1))
        file_metadata = {
            "file_id": file_id,
            "delivered_at": at(rng.choice([0, 23.999, 24, 50])),
        }
        file_lines = {9: numbered_lines[:1], 10: numbered_lines[1:]}.get(
            file_id, numbered_lines
        )
        lines += [
            file_metadata | {"line_no": line_no, "line_text": text}
            for line_no, text in file_lines
        ]
    return lines


def _generate_predictions(rng: random.Random) -> list[dict]:
    delays = (
        [timedelta(0)] * 3
        + [timedelta(hours=hours) for hours in (-1, 1, 40)]
        + [timedelta(0, 3600, 1)]
    )
    rows = [
        _random_row(
            rng,
            prediction_id=[key],
            endpoint_id=[1, 1, 1, 2, 3, 99],
            model_id=[None, 1, 2, 3, 4, 77],
            served_at=[
                at(hours) for hours in (0, 0.9999, 1, 2.5, 3, 7, 23.9999, 24, 25, 150)
            ],
            customer_id=CUSTOMER_IDS,
            tenure=TENURES,
            monthly_charges=MONTHLY_CHARGES,
            total_charges=MONTHLY_CHARGES,
            probability=PROBABILITIES,
            **_make_drifted_categories(),
        )
        for key in range(300)
    ]
    return [row | {"logged_at": row["served_at"] + rng.choice(delays)} for row in rows]


def _generate_requests(rng: random.Random) -> list[dict]:
    times = [at(hours) for hours in (0, 0.5, 1, 5, 24)]
    bodies = REQUEST_BODIES + REQUEST_BODIES[:3] * 4
    return [
        _random_row(
            rng, request_id=[key], endpoint_id=[1, 2], received_at=times, body=bodies
        )
        for key in range(90)
    ]


def _generate_runs(rng: random.Random) -> list[dict]:
    return [
        _random_row(
            rng,
            run_id=[key],
            model_name=MODEL_NAMES,
            experiment=["a", None],
            submitted_at=[at(2), at(2.0001), at(key + 0.51), at(146.5)],
            auc_threshold=[None, math.nan, 0.0, 0.3, 0.5, math.inf],
        )
        for key in range(1, 40)
    ]


def _generate_events(rng: random.Random) -> list[dict]:
    return [
        _random_row(
            rng,
            event_id=[key],
            run_id=range(18),
            logged_at=[at(0), at(0.0004), at(1), at(1)],
            step_name=[
                "prepare",
                "prepare",
                "train",
                "train",
                "evaluate",
                "evaluate",
                "Train",
            ],
            kind=[
                "started",
                "ended",
                "ended",
                "failed",
                "cached",
                "cached",
                "param",
                "param",
                "Ended",
            ],
            entry_name=["learning_rate", "max_depth", "accuracy", None],
            entry_value=[None, "0.1", " 5 ", "deep", "1e999"],
        )
        for key in range(300)
    ]


def _generate_holdout_scores(rng: random.Random) -> list[dict]:
    rows = [
        _random_row(
            rng,
            run_id=[run_id],
            row_id=[row_id],
            churned=[0, 0, 0, 1, 1, 2, None],
            probability=PROBABILITIES,
        )
        for run_id in range(30)
        for row_id in rng.sample(
            range(130), 120 if run_id < 3 else rng.choice([1, 3, 12, 20])
        )
    ]
    # One positive ranked above seven of ten negatives gives an AUC of exactly 0.7.
    scores_at_auc_threshold = [(1, 0.65), *((0, step / 10) for step in range(10))]
    return rows + [
        {"run_id": 30, "row_id": row_id, "churned": label, "probability": probability}
        for row_id, (label, probability) in enumerate(scores_at_auc_threshold)
    ]


def _generate_model_versions(rng: random.Random) -> list[dict]:
    versions = [
        (0, 2, 30),
        (0, 9, None),
        (0, 10, 1),
        (1, 1, 1),
        (1, 3, 2),
        (2, 1, 5),
        (2, 4, None),
    ]
    return [
        {
            "model_id": key,
            "model_name": MODEL_NAMES[name_index],
            "version_no": version_no,
            "run_id": run_id,
        }
        | _random_row(
            rng,
            registered_at=[at(-5), at(1), at(24)],
            version_labels=[None, {}, {"data_version": "v2"}],
        )
        for key, (name_index, version_no, run_id) in enumerate(versions, 1)
    ]


def _generate_tree_nodes(rng: random.Random) -> list[dict]:
    """Generate trees with missing and unreachable nodes, and with splits on a nonexistent column."""
    splits = [
        (name, None)
        for name in ("tenure", "monthly_charges", "total_charges", "shoe_size", None)
    ]
    splits += [("market", "North"), ("line_count", "10"), ("handset", "é")]
    nodes = []
    for model_id, tree_no in ((1, 1), (1, 2), (3, 0), (3, 4), (3, 5), (3, 9)):
        for node_no in [1, *rng.sample(range(2, 16), 12)]:
            feature, category = rng.choice(splits) if node_no < 8 else (None, None)
            node = {
                "model_id": model_id,
                "tree_no": tree_no,
                "node_no": node_no,
                "feature": feature,
            }
            value = 0.5 if category else rng.uniform(-0.5, 0.5)
            nodes.append(
                node
                | {
                    "category": category,
                    "split_value": value,
                    "missing_left": rng.random() < 0.5,
                }
            )
    return nodes


def _generate_endpoints(rng: random.Random) -> list[dict]:
    endpoints = [
        ("Retention-Main", 1),
        ("retention-main", 3),
        ("retention-main", None),
        ("x", 77),
        ("y", None),
    ]
    return [
        {
            "endpoint_id": key,
            "endpoint_name": name,
            "deployed_model_id": model_id,
            "created_at": at(0),
        }
        | _random_row(
            rng,
            model_name=[*MODEL_NAMES, "unregistered"],
            drift_threshold=[None, math.nan, 0.0, 1.0],
            sample_rate=[None, math.nan, -1.0, 0.5, 2.0],
        )
        for key, (name, model_id) in enumerate(endpoints, 1)
    ]
