"""DuckDB reference SQL for the queries in :mod:`panelspark.queries.ingestion`."""

from panelspark.queries.common_sql import RAW_CTE, UPLOADED_CTE
from panelspark.queries.features_sql import LABELLED_CTE

_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 5)

_FIELD_COLUMNS = ", ".join(
    rf"""replace(regexp_replace(regexp_extract(line, '^{_RECORD_PATTERN}$', {group_index}),
        '^"(.*)"$', '\1', 's'), '""', '"') AS field_{group_index}"""
    for group_index in range(1, 6)
)

_VALIDATED_CTE = rf"""
fields AS (
    SELECT *, regexp_full_match(line, '{_RECORD_PATTERN}') AS five_fields, {_FIELD_COLUMNS}
    FROM export_lines WHERE line <> ''
),
checked AS (
    SELECT *, CASE
        WHEN NOT five_fields THEN 'fields'
        WHEN NOT regexp_full_match(field_1, '[0-9]{{1,18}}') THEN 'seq'
        WHEN field_3 NOT IN ('', 'NA', 'NaN') AND NOT (
            regexp_full_match(
                field_3, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
            AND coalesce(year(try_cast(field_3 AS TIMESTAMP)) > 0, false)) THEN 'time'
        WHEN field_5 NOT IN ('', 'NA', 'NaN') AND NOT (
            regexp_full_match(field_5, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(try_cast(field_5 AS DOUBLE)), false)) THEN 'value'
        END AS reason
    FROM fields
    WHERE [field_1, field_2, field_3, field_4, field_5] <> ['', 'id', 'time', 'variable', 'value']
),
accepted AS (
    SELECT line_id, try_cast(field_1 AS BIGINT) AS seq,
           CASE WHEN field_2 NOT IN ('', 'NA', 'NaN') THEN field_2 END AS id,
           try_cast(field_3 AS TIMESTAMP) AS time,
           CASE WHEN field_4 NOT IN ('', 'NA', 'NaN') THEN field_4 END AS variable,
           CASE WHEN field_5 NOT IN ('', 'NA', 'NaN') THEN try_cast(field_5 AS DOUBLE) END AS value
    FROM checked WHERE reason IS NULL
)"""

_MERGED_CTE = f"""{UPLOADED_CTE},
merged AS (
    SELECT seq, id, time, variable, CASE WHEN isfinite(value) THEN value END AS value,
           NULL::BIGINT AS upload_id, 'kept' AS origin
    FROM observations ANTI JOIN winners USING (seq)
    UNION ALL
    SELECT seq, id, time, variable, value, upload_id,
           CASE WHEN seq IN (SELECT seq FROM observations) THEN 'updated' ELSE 'inserted' END
    FROM winners
)"""

INGEST_OBSERVATION_CSV = (
    f"WITH {_VALIDATED_CTE} SELECT seq, id, time, variable, value FROM accepted"
)

CSV_REJECT_REPORT = f"""
WITH {_VALIDATED_CTE} SELECT line_id, file_name, reason, line FROM checked WHERE reason IS NOT NULL
"""

CSV_ROUND_TRIP = f"""
WITH {RAW_CTE}
SELECT seq, CASE WHEN id NOT IN ('', 'NA', 'NaN') THEN id END AS id, time,
       CASE WHEN variable NOT IN ('', 'NA', 'NaN') THEN variable END AS variable, value
FROM raw
"""

CSV_TO_LABELLED_FEATURES = f"""
WITH {_VALIDATED_CTE}, raw AS (SELECT line_id AS seq, id, time, variable, value FROM accepted), {LABELLED_CTE}
SELECT * FROM labelled
"""

MERGE_UPLOADS = f"WITH {_MERGED_CTE} SELECT * FROM merged"

REFRESH_FEATURES_AFTER_UPLOADS = f"""
WITH {_MERGED_CTE}, raw AS (SELECT seq, id, time, variable, value FROM merged), {LABELLED_CTE}
SELECT * FROM labelled
"""
