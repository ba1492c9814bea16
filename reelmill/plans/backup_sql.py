"""DuckDB reference queries for the restore jobs."""

from reelmill.plans.common_sql import json_elements_sql, json_number_sql
from reelmill.plans.snapshots_sql import SNAPSHOT_LINES_CTE

RESTORED_FILMS = f"""{SNAPSHOT_LINES_CTE}
SELECT film_id, file_name, line_no, doc ->> '$.data.nameRu' AS name, {json_number_sql("doc", "$.rating.rating")} AS rating,
       len({json_elements_sql("doc", "$.persons")})::INT AS persons
FROM added"""

REBUILD_LOAD_LOG = f"""{SNAPSHOT_LINES_CTE}
SELECT file_name, count(y.line_no) AS records, count(w.line_no) AS loaded,
       count(y.line_no) - count(w.line_no) AS repeated, count(s.film_id) AS replaced
FROM files LEFT JOIN yielded y USING (file_name) LEFT JOIN winners w USING (file_name, line_no)
LEFT JOIN stored s ON s.film_id = w.film_id GROUP BY file_name"""

MERGED_RECORDS = f"{SNAPSHOT_LINES_CTE} SELECT film_id, record FROM winners"
