import csv
import io
import json
import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from holdfast.functions.csv_text import parse_csv_line
from holdfast.functions.histograms import fixed_width_bin, js_divergence
from holdfast.functions.numbers import parse_decimal, exceeds
from holdfast.functions.times import utc_date, utc_hour, format_utc_timestamp
from holdfast.operators.requests import parse_requests
from holdfast.sources.schemas import REQUEST_LOG
from holdfast.sources.tables import create_local_df
from tests.awkward_tables import REQUEST_BODIES
from tests.support import at, create_df, records, session_config


def evaluate(spark, expression, values, data_type):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row["result"] for row in records(df.select(expression.alias("result")))]


def test_parse_decimal_accepts_only_finite_ascii_numbers(spark):
    valid = {
        "12": 12,
        "-1.5": -1.5,
        ".5": 0.5,
        "240.": 240,
        "+1.2E3": 1200,
        " 29.85\t\n": 29.85,
        "1e-999": 0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "1,204.50",
        "12.5d",
        "0x10",
        "1_000",
        "NaN",
        "inf",
        "1e999",
        "１２",
        " 1",
        "1 2",
    ]
    actual = evaluate(spark, parse_decimal("x"), [*valid, *invalid], "string")
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_exceeds_is_false_for_rounding_error_and_null(spark):
    values = [0.7, 0.1 * 7, 0.700000001, None]
    assert evaluate(spark, exceeds("x", 0.7), values, "double") == [
        False,
        False,
        True,
        False,
    ]


def test_fixed_width_bin_clamps_outliers_and_returns_null_for_non_finite_values(spark):
    values = [-1e300, 0.0, 14.99, 15.0, 149.0, 1e300, math.inf, math.nan, None]
    assert evaluate(spark, fixed_width_bin("x", 15), values, "double") == [
        0,
        0,
        0,
        1,
        9,
        9,
        None,
        None,
        None,
    ]


def test_js_divergence_ranges_from_zero_for_identical_to_one_for_disjoint_distributions(
    spark,
):
    pairs = [
        [[1, 3], [2, 6]],
        [[5, 0], [0, 1]],
        [[1, 0], [1, 1]],
        [[1, 1], [1, 0]],
        [[0, 0], [1, 1]],
        [None, [1, 1]],
    ]
    half_overlap = pytest.approx(1.5 - 0.75 * math.log2(3))
    divergence = js_divergence(F.col("x")[0], F.col("x")[1])
    assert evaluate(spark, divergence, pairs, "array<array<bigint>>") == [
        0,
        1,
        half_overlap,
        half_overlap,
        None,
        None,
    ]


def test_timestamps_truncate_in_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    parts = F.struct(
        utc_hour("x").alias("hour"),
        utc_date("x").alias("day"),
        format_utc_timestamp("x").alias("stamp"),
    )
    with session_config(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        actual = evaluate(spark, parts, timestamps, "timestamp")
    assert actual == [
        {
            "hour": datetime(2025, 3, 9, 2, tzinfo=UTC),
            "day": date(2025, 3, 9),
            "stamp": "20250309-023059",
        },
        {
            "hour": datetime(1969, 12, 31, 23, tzinfo=UTC),
            "day": date(1969, 12, 31),
            "stamp": "19691231-235959",
        },
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parse_csv_line_round_trips_csv_writer_output(spark, quoting):
    rng = random.Random(0)
    rows = [
        ["".join(rng.choices('a ,"\\é', k=rng.randint(0, 5))) for _ in range(4)]
        for _ in range(300)
    ]
    rows.append(['"' * 50_000, *["a,"] * 20_000])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    assert (
        evaluate(spark, parse_csv_line("x"), buffer.getvalue().splitlines(), "string")
        == rows
    )


def test_parse_csv_line_returns_null_for_malformed_quoting(spark):
    # Synthetic, deliberately malformed input.
    lines = ['a,"b', 'a,b"', 'a,"b"c', '"a" ,b', ' "a",b', '"a""', None]
    assert evaluate(spark, parse_csv_line("x"), lines, "string") == [None] * len(lines)


def reference_parse_request(body):
    """Parse a request body with Python's json module and return its status, instance count and vectors."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        payload = json.loads(body, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        payload = None
    if not isinstance(payload, dict):
        return "bad_json", 0, None
    vectors = payload.get("instances")
    if not isinstance(vectors, list) or not vectors:
        return "no_instances", 0, None
    if len(vectors) > 100:
        return "too_many", len(vectors), None
    if not all(
        isinstance(v, list) and all(x is None or isinstance(x, float) for x in v)
        for v in vectors
    ):
        return "bad_value", len(vectors), None
    if len({len(v) for v in vectors}) > 1 or len(vectors[0]) < 3:
        return "bad_width", len(vectors), None
    return "ok", len(vectors), vectors


def test_parse_requests_matches_strict_json_parser(spark):
    # Synthetic request body, fuzzed below with random mutations.
    valid_body = (
        '{"a": "[x", "instances": [[1, -2.5e1, null], [0, 10, 3]], "b": [true]}'
    )
    bodies = [
        *REQUEST_BODIES,
        valid_body + " x",
        valid_body + valid_body,
        valid_body + ', {"digest": "0"}]}',
        '{}], "items": [{}, ' + valid_body,
        "{\"instances\": [[1, 2, '3']]}",
        "null",
        "{'instances': [[1, 2, 3]]}",
        '{"instances": "[[1, 2, 3]]"}',
        '{"instances": "\\u005b[1, 2, 3]]"}',
        '{"\\u0069nstances": [[1, 2, 3]], "digest": {}}',
        '{"instances": [[1, 2, 3]], "instances": null}',
        '{"instances": 5, "instances": [[1, 2, 3]]}',
        *(
            f'{{"instances": [[1, 2, {last}]]}}'
            for last in ("NaN", '"NaN"', "true", "[3]", "{}", "03", "3,", "1e999")
        ),
        '{"instances": [null, [1, 2, 3]]}',
        '{"instances": [[], []]}',
        '{"instances": [[0.1234567890123456789, 123456789012345678901234567890, 5e-324]]}',
    ]
    rng = random.Random(0)
    for pos in rng.choices(range(len(valid_body)), k=600):
        bodies.append(
            valid_body[:pos]
            + rng.choice(["", *'{}[],:" \t01.e-\\'])
            + valid_body[pos + rng.randint(0, 1) :]
        )

    log_rows = [
        {"request_id": i, "endpoint_id": 1, "received_at": at(0), "body": body}
        for i, body in enumerate(bodies)
    ]
    parsed = records(parse_requests(create_df(spark, REQUEST_LOG, log_rows)))
    actual = {
        row["body"]: (row["status"], row["n_instances"], row["vectors"])
        for row in parsed
    }
    assert actual == {body: reference_parse_request(body) for body in bodies}
