"""DuckDB SQL for the run log queries, run against views of the input tables."""

VALID_LOG_ENTRIES = """
SELECT * FROM run_logs WHERE job_name IS NOT NULL AND status IN ('STARTED', 'SUCCESS', 'FAILED')
"""

LATEST_LOG_ENTRIES = """
SELECT row_number() OVER (ORDER BY created_at DESC, log_id DESC)::INT AS row_no, *
FROM run_logs QUALIFY row_no <= 20
"""

PAIRED_RUNS = f"""
SELECT log_id, job_name, created_at AS started_at,
       if(later.status = 'STARTED', 'INTERRUPTED', coalesce(later.status, 'RUNNING')) AS outcome,
       if(later.status <> 'STARTED', later.created_at, NULL) AS ended_at,
       if(later.status <> 'STARTED', later.message, NULL) AS end_message,
       (epoch_us(ended_at) - epoch_us(created_at)) / 1e6 AS duration_seconds,
       row_number() OVER (PARTITION BY job_name ORDER BY created_at DESC, log_id DESC) = 1
       AS is_latest
FROM (
    SELECT *, lead(struct_pack(status, message, created_at))
              OVER (PARTITION BY job_name ORDER BY created_at, log_id) AS later
    FROM ({VALID_LOG_ENTRIES})
)
WHERE status = 'STARTED'
"""
