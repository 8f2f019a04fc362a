-- uses: order_verdicts, verdicts_after_reload
SELECT branch_id, order_id,
  b.route_type AS route_type_before, a.route_type AS route_type_after,
  b.order_type AS order_type_before, a.order_type AS order_type_after,
  a.order_type != b.order_type AS type_changed,
  b.delayed AS delayed_before, a.delayed AS delayed_after
FROM order_verdicts b
JOIN verdicts_after_reload a USING (branch_id, order_id)
