"""DuckDB SQL equivalents of the snapshot validation jobs."""

from reelmill.plans.common_sql import valid_json_sql, json_integer_sql

SNAPSHOT_LINES_CTE = f"""WITH texts AS (
    SELECT *, if(line LIKE '%,', line[:-2], line) AS record FROM snapshot_lines WHERE line <> ''),
numbered AS MATERIALIZED (
    SELECT *, {valid_json_sql("record")} AS doc, {json_integer_sql("doc", "$.data.filmId")} AS film_id,
           {json_integer_sql("doc", "$.count")} AS header_count,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place
    FROM texts),
files AS (
    SELECT file_name, count(place) AS size, coalesce(bool_or(place = 1 AND line = '['), false) AS has_opening,
           min(header_count) FILTER (place = 2) AS declared, arg_max(line, place) AS last_line,
           coalesce(min(place) FILTER (place > 2 AND film_id IS NULL), count(place) + 1) AS stop,
           count(film_id) AS records, count(DISTINCT film_id) AS distinct_ids,
           has_opening AND declared IS NOT NULL AS opens
    FROM (SELECT DISTINCT file_name FROM snapshot_lines) LEFT JOIN numbered USING (file_name) GROUP BY file_name),
yielded AS (SELECT n.* FROM numbered n JOIN files USING (file_name) WHERE opens AND place > 2 AND place < stop),
winners AS (SELECT * FROM yielded QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY file_name, line_no) = 1),
stored AS (SELECT DISTINCT data.filmId AS film_id FROM films WHERE data.filmId IS NOT NULL),
added AS (SELECT * FROM winners ANTI JOIN stored USING (film_id))"""

SNAPSHOT_VERDICTS = f"""{SNAPSHOT_LINES_CTE}
SELECT file_name,
       CASE WHEN NOT has_opening THEN 'no_opening' WHEN declared IS NULL THEN 'bad_header'
            WHEN last_line <> ']' THEN 'no_closing' WHEN stop < size THEN 'bad_record'
            WHEN declared <> records THEN 'count_mismatch' ELSE 'ok' END AS verdict,
       declared, records, distinct_ids
FROM files"""

REFUSED_LINES = f"""{SNAPSHOT_LINES_CTE}
SELECT file_name, line_no, line,
       CASE WHEN NOT opens THEN 'bad_opening' WHEN place > stop THEN 'after_stop'
            WHEN json_type(doc) = 'OBJECT' THEN 'no_id' ELSE 'malformed' END AS reason
FROM numbered JOIN files USING (file_name) WHERE NOT opens OR place > stop OR (place = stop AND line <> ']')"""
