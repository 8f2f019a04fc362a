-- uses: parsed_messages
SELECT *,
  map_from_entries([
    (name, body ->> name) FOR name IN json_keys(body) IF json_type(body, name) = 'VARCHAR'
  ]) AS texts,
  map_from_entries([
    (name, body ->> name) FOR name IN json_keys(body)
    IF json_type(body, name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  ]) AS numbers,
  map_from_entries([
    (entry.key, try_cast(entry.value AS BIGINT)) FOR entry IN map_entries(numbers)
    IF entry.value::DOUBLE % 1 = 0
  ]) AS wholes
FROM parsed_messages
