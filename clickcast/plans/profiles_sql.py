"""DuckDB SQL equivalents of the queries in ``profiles``."""

from clickcast.plans import shared_sql as sql
from clickcast.schema import CATEGORICALS, FIELDS, NUMERICS

EXPLORE_IMPRESSIONS = """
SELECT *, n_rows / total_rows AS share
FROM (
    SELECT click, count(*) AS n_rows, (SELECT count(*) FROM impressions) AS total_rows
    FROM impressions GROUP BY click)"""

PARSE_HOUR_CODES = f"""
SELECT *, hour(hour_start)::INT AS hour_of_day, (dayofweek(hour_start) + 1)::INT AS day_of_week,
    isodow(hour_start)::INT AS day_of_week_iso,
    CASE WHEN regexp_full_match(hour, ' *[0-9]{{1,18}} *')
        THEN right(trim(hour), 2)::INT END AS hour_mod
FROM (
    SELECT hour, count(*) AS n_rows, {sql.HOUR_START} AS hour_start
    FROM impressions GROUP BY hour)"""

COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT column_name, value, column_name IN {NUMERICS} AS is_numeric,
        CASE WHEN is_numeric THEN {sql.number("value")} END AS x,
        count(*) OVER (PARTITION BY column_name, value) AS copies
    FROM {sql.unpivot("impressions", FIELDS)})
SELECT column_name, count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (value = '') AS n_empty,
    count(DISTINCT value) FILTER (value <> '') AS n_distinct,
    first(value ORDER BY copies DESC, value) FILTER (value <> '') AS top_value,
    coalesce(max(copies) FILTER (value <> ''), 0) AS top_rows,
    CASE WHEN is_numeric THEN count(*) FILTER (value <> '' AND x IS NULL) END AS n_unreadable,
    min(x) AS min_number, max(x) AS max_number, avg(x) AS mean_number
FROM cells GROUP BY column_name, is_numeric"""

CTR_BY_LEVEL = f"""
SELECT column_name, level, count(*) AS n_rows, sum(label)::BIGINT AS clicks, avg(label) AS ctr,
    avg(label) / nullif((SELECT avg(label) FROM {sql.LABELLED_IMPRESSIONS}), 0) AS lift
FROM {sql.unpivot_categoricals(sql.LABELLED_IMPRESSIONS)} GROUP BY column_name, level"""

CTR_BY_TIME = f"""
SELECT day_of_week, hour_of_day, count(*) AS n_rows, sum(label)::BIGINT AS clicks, avg(label) AS ctr
FROM (
    SELECT label, (dayofweek({sql.HOUR_START}) + 1)::INT AS day_of_week,
        hour({sql.HOUR_START})::INT AS hour_of_day
    FROM {sql.LABELLED_IMPRESSIONS})
WHERE hour_of_day IS NOT NULL GROUP BY CUBE (day_of_week, hour_of_day) HAVING n_rows > 0"""

SCORING_DRIFT = f"""
WITH traffic AS (
    SELECT *, 1 AS trains FROM impressions
    UNION ALL BY NAME SELECT *, 0 AS trains FROM scoring_impressions),
cells AS (
    SELECT column_name, level, trains FROM {sql.unpivot_categoricals("traffic")}
    UNION ALL BY NAME
    SELECT column_name, {sql.number("value")} AS x, trains
    FROM {sql.unpivot("traffic", NUMERICS)} WHERE x IS NOT NULL),
shares AS (
    SELECT column_name, level, x, sum(trains) AS a, sum(1 - trains) AS b,
        a / nullif(sum(a) OVER (PARTITION BY column_name), 0)
            - b / nullif(sum(b) OVER (PARTITION BY column_name), 0) AS gap
    FROM cells GROUP BY column_name, level, x)
SELECT column_name, coalesce(sum(a), 0)::BIGINT AS train_rows,
    coalesce(sum(b), 0)::BIGINT AS scoring_rows,
    coalesce(sum(b) FILTER (a = 0), 0)::BIGINT AS unseen_rows,
    if(column_name IN {NUMERICS}, max(abs(gap_so_far)), sum(abs(gap)) / 2) AS distance
FROM (SELECT unnest({[*CATEGORICALS, *NUMERICS]}) AS column_name)
LEFT JOIN (SELECT *, sum(gap) OVER (PARTITION BY column_name ORDER BY x) AS gap_so_far FROM shares)
    USING (column_name)
GROUP BY column_name"""
