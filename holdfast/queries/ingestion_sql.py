"""DuckDB SQL implementations of the ingestion queries."""

from holdfast.queries.shared_sql import (
    HAS_SCORE,
    IS_LATE,
    LOG_CTE,
    NUMERIC,
    day,
    decimal,
    utc,
)

_KNOWN_COLUMNS = (
    "['customer_id', 'tenure', 'monthly_charges', 'total_charges', 'churn']"
)
NULL_MARKERS = """['', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', '-NaN',
    'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']"""
_CSV_FIELD_PATTERN = """("([^"]|"")*"|[^",]*)"""

_FILES_CTE = f"""
split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN
        [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
         FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS raw
    FROM (SELECT DISTINCT * FROM export_lines) WHERE line_text <> ''),
headers AS (SELECT file_id, raw AS header FROM split WHERE line_no = 1 AND raw IS NOT NULL),
lines AS (
    SELECT *, [CASE WHEN NOT list_contains({NULL_MARKERS}, f) THEN f END FOR f IN raw] AS fields
    FROM split LEFT JOIN headers USING (file_id) WHERE line_no > 1)"""


def _field(column: str) -> str:
    return f"fields[list_position(header, '{column}')]"


PARSED_LINES_CTE = f"""{_FILES_CTE},
judged AS (
    SELECT *, CASE
        WHEN header IS NULL OR NOT list_has_all(header, ['tenure', 'monthly_charges', 'total_charges'])
            THEN 'bad_header'
        WHEN fields IS NULL OR len(fields) > len(header) THEN 'malformed'
        WHEN ({_field('tenure')} IS NOT NULL AND {decimal(_field('tenure'))} IS NULL)
          OR ({_field('monthly_charges')} IS NOT NULL AND {decimal(_field('monthly_charges'))} IS NULL)
            THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM lines),
records AS (
    SELECT file_id, line_no, delivered_at, {_field('customer_id')} AS customer_id,
           {decimal(_field('tenure'))} AS tenure, {decimal(_field('monthly_charges'))} AS monthly_charges,
           coalesce({decimal(_field('total_charges'))}, 0) AS total_charges, {_field('churn')} AS churn,
           [fields[i] FOR i IN range(1, len(header) + 1) IF NOT list_contains({_KNOWN_COLUMNS}, header[i])] AS categories
    FROM judged WHERE status = 'ok')"""

INGEST_EXPORT_FILES = f"""
WITH {PARSED_LINES_CTE}
SELECT file_id, line_no, status, customer_id, tenure, monthly_charges, total_charges, churn, categories
FROM judged LEFT JOIN records USING (file_id, line_no)"""

_SCALED_FEATURES = ", ".join(
    f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1)"
    for name in NUMERIC
)

ENCODE_EXPORT_FILES = f"""
WITH {PARSED_LINES_CTE},
readable AS (SELECT * FROM judged WHERE status = 'ok'),
names AS (
    SELECT name, min([file_id, place]) AS first_seen
    FROM (SELECT file_id, unnest(header) AS name, unnest(range(len(header))) AS place FROM readable)
    WHERE NOT list_contains({_KNOWN_COLUMNS}, name) GROUP BY name),
cells AS (SELECT file_id, line_no, first_seen, fields[list_position(header, name)] AS cell FROM readable, names),
typed AS (
    SELECT *, bool_and(cell IS NULL OR {decimal('cell')} IS NOT NULL) OVER (PARTITION BY first_seen) AS is_decimal
    FROM cells),
ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY first_seen) AS column_no,
           dense_rank() OVER (ORDER BY first_seen, if(is_decimal, {decimal('cell')}, NULL) NULLS LAST,
                                       if(is_decimal, NULL, cell) NULLS LAST) AS value_no
    FROM typed),
ones AS (
    SELECT file_id, line_no, (3 + value_no - column_no)::INT AS feature_no
    FROM ranked QUALIFY value_no > min(value_no) OVER (PARTITION BY column_no))
SELECT file_id, line_no, [{_SCALED_FEATURES}] AS scaled, coalesce(active, []) AS active,
       (SELECT coalesce(max(feature_no), 3) FROM ones) AS n_features
FROM records LEFT JOIN (SELECT file_id, line_no, list(feature_no ORDER BY feature_no) AS active FROM ones GROUP BY ALL)
    USING (file_id, line_no)"""

EXPORT_SNAPSHOT_STREAM = f"""
WITH {PARSED_LINES_CTE}
SELECT customer_id, file_id, line_no, tenure, monthly_charges, total_charges, churn,
       count(*) OVER (PARTITION BY customer_id) AS n_records
FROM records WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1"""

EXPORT_FILE_CHECK = f"""
WITH {_FILES_CTE},
files AS (
    SELECT file_id, coalesce(header, []) AS names
    FROM (SELECT DISTINCT file_id FROM export_lines) LEFT JOIN headers USING (file_id))
SELECT file_id, (SELECT count(*) FROM lines WHERE lines.file_id = files.file_id) AS n_lines,
       [n FOR n IN {_KNOWN_COLUMNS} IF NOT list_contains(names, n)] AS absent_columns,
       [n FOR n IN names IF NOT list_contains({_KNOWN_COLUMNS}, n)] AS category_columns,
       CASE WHEN list_has_all(names, {_KNOWN_COLUMNS}) THEN 'training'
            WHEN list_has_all(names, ['tenure', 'monthly_charges', 'total_charges']) THEN 'scoring'
            ELSE 'none' END AS fit_for
FROM files"""

EXPORT_SCHEMA_INFERENCE = f"""
WITH {_FILES_CTE},
columns AS (SELECT file_id, unnest(header) AS column_name, unnest(range(1, len(header) + 1)) AS column_no FROM headers),
cells AS (
    SELECT c.*, line_no, fields[column_no] AS cell
    FROM columns c LEFT JOIN (SELECT * FROM lines WHERE len(fields) <= len(header)) USING (file_id))
SELECT file_id, column_no::INT AS column_no, column_name,
       CASE WHEN column_name = 'customer_id' THEN 'id' WHEN column_name = 'churn' THEN 'target'
            WHEN list_contains({_KNOWN_COLUMNS}, column_name) THEN 'numeric' ELSE 'category' END AS column_role,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN count({decimal('cell')}) < count(cell) THEN 'text'
            WHEN bool_or(regexp_matches(cell, '[.eE]')) THEN 'decimal' ELSE 'integer' END AS inferred_type,
       count(cell) AS n_values, count(line_no) - count(cell) AS n_missing
FROM cells GROUP BY file_id, column_no, column_name"""

# DuckDB's JSON parser is more lenient than this library's (NaN, trailing commas, duplicate keys), so the unit tests
# check those cases against Python's parser instead.
REQUESTS_CTE = """
opened AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document,
           CASE WHEN json_type(document, '$.instances') = 'ARRAY' THEN json_extract(document, '$.instances[*]') END
               AS elements
    FROM (SELECT DISTINCT * FROM request_log)),
requests AS (
    SELECT *, CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN coalesce(len(elements), 0) = 0 THEN 'no_instances'
        WHEN len(elements) > 100 THEN 'too_many'
        WHEN len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'ARRAY'
                  OR NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(e, '$[*]'))]) > 0
            THEN 'bad_value'
        WHEN list_unique([json_array_length(e) FOR e IN elements]) > 1 OR json_array_length(elements[1]) < 3
            THEN 'bad_width'
        ELSE 'ok' END AS status
    FROM opened),
instances AS (
    SELECT request_id, endpoint_id, received_at, instance_no::INT AS instance_no, element::DOUBLE[] AS v
    FROM (SELECT *, unnest(elements) AS element, unnest(range(1, len(elements) + 1)) AS instance_no
          FROM requests WHERE status = 'ok'))"""

INGEST_REQUEST_LOG = f"""
WITH {REQUESTS_CTE}
SELECT request_id, instance_no, endpoint_id, {utc('received_at')} AS received_at,
       v[1] AS tenure_scaled, v[2] AS monthly_scaled, v[3] AS total_scaled, v[4:] AS indicators
FROM instances"""

REQUEST_CHECK = f"""
WITH {REQUESTS_CTE}
SELECT endpoint_id, {day('received_at')} AS request_date, status, count(*) AS n_requests,
       coalesce(sum(len(elements)), 0)::BIGINT AS n_instances
FROM requests GROUP BY ALL"""

PAYLOAD_LOG_STREAM = f"""
WITH {LOG_CTE}
SELECT {day('served_at')} AS served_date, endpoint_id, count(*) AS n_rows, count(*) FILTER ({IS_LATE}) AS n_late,
       count(*) - count(*) FILTER ({HAS_SCORE}) AS n_failed,
       min({utc('served_at')}) AS first_served, max({utc('served_at')}) AS last_served
FROM log GROUP BY ALL"""
