WITH RECURSIVE
picked AS (SELECT DISTINCT obr, ono FROM raw_wmopckh),
parents AS (
  SELECT p.obr, p.ono, min(known.ono) AS parent
  FROM raw_wmopckh p
  LEFT JOIN picked known ON known.obr = p.obr AND known.ono = p.parentord AND known.ono != p.ono
  GROUP BY ALL
),
descent AS (
  SELECT obr, ono, ono AS root_order, 0::BIGINT AS depth FROM parents WHERE parent IS NULL
  UNION ALL
  SELECT child.obr, child.ono, root_order, depth + 1
  FROM descent
  JOIN parents child ON child.obr = descent.obr AND child.parent = descent.ono
)
SELECT *
FROM picked
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY obr, root_order) AS family_size FROM descent)
  USING (obr, ono)
