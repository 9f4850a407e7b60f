"""DuckDB statements stating what the data-value jobs return, for the tests."""

from __future__ import annotations

TRIMMED = "regexp_replace(value, '^\\s+|\\s+$', '', 'g')"

VALUE_PROBLEM = f"""CASE WHEN value IS NULL THEN 'null_value'
  WHEN {TRIMMED} = '' THEN 'blank_value'
  WHEN NOT regexp_full_match({TRIMMED}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number'
  WHEN TRY_CAST({TRIMMED} AS DOUBLE) IS NULL OR isinf(TRY_CAST({TRIMMED} AS DOUBLE)) THEN 'out_of_range' END"""

CHECKED = f"""
SELECT variableId, entityId, year, value,
  coalesce({VALUE_PROBLEM}, CASE WHEN variableId NOT IN (SELECT id FROM variables) THEN 'unknown_variable' END) AS reason,
  TRY_CAST({TRIMMED} AS DOUBLE) AS v
FROM data_values
"""

DATA_VALUES_QUARANTINE = f"SELECT variableId, entityId, year, value, reason FROM ({CHECKED}) WHERE reason IS NOT NULL"

DATA_VALUES_CLEAN = f"""
SELECT variableId, entityId, year, count(*) AS nRows, count(DISTINCT v) AS nDistinct,
  CASE WHEN count(DISTINCT v) = 1 THEN min(v) END AS value
FROM ({CHECKED}) WHERE reason IS NULL GROUP BY variableId, entityId, year
"""

COUNTED = f"""
SELECT DISTINCT variableId, entityId, year, TRY_CAST({TRIMMED} AS DOUBLE) AS v FROM data_values
WHERE ({VALUE_PROBLEM}) IS NULL
"""

VARIABLE_STATISTICS = f"""
SELECT variableId, count(*) AS nValues, count(DISTINCT entityId) AS nEntities, min(year) AS minYear, max(year) AS maxYear,
  min(v) AS minValue, max(v) AS maxValue, avg(v) AS meanValue, stddev_samp(v) AS stddevValue
FROM ({COUNTED}) GROUP BY variableId
"""

VALUED = f"SELECT * FROM ({DATA_VALUES_CLEAN}) WHERE value IS NOT NULL"

LATEST_VALUES = f"""
SELECT variableId, entityId, year, value FROM (
  SELECT *, row_number() OVER (PARTITION BY variableId, entityId ORDER BY year DESC) AS rn FROM ({VALUED})
) WHERE rn = 1
"""

VALUE_CHANGES = f"""
SELECT variableId, entityId, year, value, prevYear, prevValue, value - prevValue AS change,
  CASE WHEN prevValue <> 0 THEN 100.0 * (value - prevValue) / abs(prevValue) END AS pctChange
FROM (
  SELECT *, lag(year) OVER w AS prevYear, lag(value) OVER w AS prevValue FROM ({VALUED})
  WINDOW w AS (PARTITION BY variableId, entityId ORDER BY year)
) WHERE prevYear IS NOT NULL
"""

VARIABLE_YEAR_COVERAGE = f"""
SELECT variableId, year, count(DISTINCT entityId) AS nEntities, sum(value) AS sumValue FROM ({VALUED}) GROUP BY variableId, year
"""

ENTITY_COVERAGE = f"""
SELECT entityId, count(DISTINCT variableId) AS nVariables, count(*) AS nValues, min(year) AS minYear, max(year) AS maxYear
FROM ({VALUED}) GROUP BY entityId
"""

VALUE_OUTLIERS = f"""
WITH r AS (SELECT variableId, entityId, year, value FROM ({VALUED})),
m AS (SELECT variableId, median(value) AS median FROM r GROUP BY variableId HAVING count(*) >= 10),
d AS (SELECT r.*, m.median, abs(r.value - m.median) AS dev FROM r JOIN m USING (variableId)),
mad AS (SELECT variableId, median(dev) AS mad FROM d GROUP BY variableId)
SELECT variableId, entityId, year, value, median, mad, dev / mad AS score
FROM d JOIN mad USING (variableId) WHERE mad > 0 AND dev > 5 * mad
"""

VARIABLES_MISSING_STATISTICS = f"""
SELECT id, name, datasetId, createdAt,
  CASE WHEN createdAt < TIMESTAMP '2026-06-01 00:00:00' THEN 'no_values' ELSE 'created_after_cutoff' END AS reason
FROM variables v
WHERE NOT (createdAt < TIMESTAMP '2026-06-01 00:00:00') OR createdAt IS NULL
   OR NOT EXISTS (SELECT 1 FROM ({COUNTED}) c WHERE c.variableId = v.id)
"""

DATASET_SUMMARY = f"""
WITH s AS ({VARIABLE_STATISTICS}),
dims AS (SELECT chartId, variableId FROM (
  SELECT id AS chartId, CASE WHEN json_type(d, '$.variableId') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(d, '$.variableId') AS BIGINT) END AS variableId
  FROM (SELECT id, unnest(CAST(json_extract(cj, '$.dimensions') AS JSON[])) AS d FROM (
    SELECT id, CASE WHEN json_valid(config) AND json_type(CAST(config AS JSON)) = 'OBJECT' THEN CAST(config AS JSON) END AS cj FROM charts)
    WHERE json_type(cj, '$.dimensions') = 'ARRAY')))
SELECT d.id AS datasetId, d.name,
  (SELECT count(*) FROM variables v WHERE v.datasetId = d.id) AS nVariables,
  (SELECT count(*) FROM variables v JOIN s ON s.variableId = v.id WHERE v.datasetId = d.id) AS nVariablesWithValues,
  (SELECT CAST(coalesce(sum(s.nValues), 0) AS BIGINT) FROM variables v JOIN s ON s.variableId = v.id WHERE v.datasetId = d.id) AS nValues,
  (SELECT count(DISTINCT dims.chartId) FROM dims JOIN variables v ON v.id = dims.variableId WHERE v.datasetId = d.id) AS nCharts
FROM datasets d
"""
