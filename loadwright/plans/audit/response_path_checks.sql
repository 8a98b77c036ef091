WITH responses AS (
  SELECT *, CASE WHEN json_valid(details) THEN details END AS doc
  FROM audit_events WHERE task_id = 'poll_service' AND details IS NOT NULL
)
SELECT dag_id, run_id, event_ts,
       CASE json_type(doc, '$.response.status') WHEN 'VARCHAR' THEN doc ->> '$.response.status' END AS status,
       CASE json_type(doc, '$.response.jobs[0].state') WHEN 'VARCHAR' THEN doc ->> '$.response.jobs[0].state' END
         AS first_state,
       CASE WHEN json_type(doc, '$.response.jobs[1].rows') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.response.jobs[1].rows' AS BIGINT) END AS second_rows,
       coalesce(status = 'ready' AND first_state = 'done', false) AS matched
FROM responses
