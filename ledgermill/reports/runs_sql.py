"""DuckDB reference query for the ETL run summary."""

RUN_SUMMARY = """
WITH steps AS (
    SELECT *, regexp_extract(message, '^run=([0-9]{1,18}) table=([a-z0-9_]+) step=([a-z]+)',
           ['run', 'name', 'step']) AS m
    FROM etl_log)
SELECT m.run::BIGINT AS run_id, m.name AS table_name, count(*) AS n_messages,
       count(*) FILTER (m.step = 'start') AS n_attempts,
       count(*) FILTER (upper(trim(severity, ' ')) = 'ERROR') AS n_errors,
       min(log_time) AS started_at, max(log_time) AS ended_at,
       if(arg_max(m.step, id) IN ('done', 'failed'), arg_max(m.step, id), 'unfinished') AS status
FROM steps WHERE m.run <> '' GROUP BY ALL
"""
