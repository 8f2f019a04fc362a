-- uses: order_lifecycle
WITH configured AS (
  SELECT *,
    CASE WHEN json_type(doc, '$.order_time_before_hour') LIKE '%INT' AND order_created_ts NOTNULL
    THEN
      if(
        hour(order_created_ts) < try_cast(doc ->> 'order_time_before_hour' AS BIGINT),
        json_extract(doc, '$.then'),
        json_extract(doc, '$.else')
      )
    END AS applying
  FROM order_lifecycle
  JOIN (SELECT *, try_cast(rules AS JSON) AS doc FROM sla_config) USING (order_type)
)
SELECT branch_id, order_id, order_type, has_backorder, order_created_ts,
  pick_start_ts, pick_complete_ts, stage_start_ts, stage_complete_ts, ship_ts,
  if(json_type(applying, '$.pick') LIKE '%INT', (applying ->> 'pick')::INT, pick_sla_minutes)
    AS pick_sla_minutes,
  if(json_type(applying, '$.stage') LIKE '%INT', (applying ->> 'stage')::INT, stage_sla_minutes)
    AS stage_sla_minutes,
  stage_complete_sla_minutes, pack_sla_minutes, ship_sla_minutes
FROM configured
