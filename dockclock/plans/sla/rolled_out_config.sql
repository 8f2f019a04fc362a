WITH standard (order_type) AS (
  VALUES
    ('KeyAccount', 60, 60, 60, 20, 120, '{"order_time_before_hour": 13,
      "then": {"pick": 45, "stage": 45}, "else": {"pick": 60, "stage": 60}}'),
    ('StoreFulfillment', 15, 15, 15, 10, 0, NULL),
    ('HotShot', 20, 20, 20, 10, 10, NULL),
    ('Transfer', 30, 30, 30, 10, 10, NULL),
    ('Route', 30, 30, 30, 10, 10, NULL),
    ('Ecommerce', 120, 120, 120, 40, 240, NULL),
    ('Regular', 120, 120, 120, 40, 240, NULL),
    ('BO', 9999, 9999, 9999, 9999, 9999, NULL)
)
SELECT * FROM sla_config ANTI JOIN standard USING (order_type)
UNION ALL
SELECT * FROM standard
