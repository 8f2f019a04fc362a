-- uses: field_spec_schemas
SELECT kafka_topic, side, field_name, arg_min(field_type, field_no) AS field_type
FROM field_spec_schemas
GROUP BY ALL
