"""Reference SQL (DuckDB dialect) for the landing-page jobs.

These statements restate the paging rules in plain SQL, with windows over
each fetch instead of the aggregate formulation the Spark jobs use, so the
test-suite can check one against the other.  They run over views named
``object_pages`` and ``catalog_pages``.
"""

from __future__ import annotations

# Distinct responses, their verdicts, the first response per page, the usable
# pages, and every record of the usable pages with typed fields.
LANDING_CTES = r"""
resp AS (
  SELECT DISTINCT ON (run_id, class_idx, page, fetched_at)
         run_id, class_idx, classification_name, page, status, fetched_at, body
  FROM object_pages),
docs AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                 THEN body::JSON END AS doc
  FROM resp),
envelopes AS (
  SELECT run_id, class_idx, classification_name, page, status, fetched_at,
         CASE WHEN status IS NULL OR status <> 200 THEN 'status'
              WHEN body IS NULL THEN 'no_body'
              WHEN doc IS NULL THEN 'malformed'
              WHEN json_type(doc, '$.records') IS DISTINCT FROM 'ARRAY'
                   OR json_array_length(doc, '$.records') = 0 THEN 'no_records'
         END AS reason,
         CASE WHEN json_type(doc, '$.records') = 'ARRAY'
              THEN json_array_length(doc, '$.records')::INTEGER END AS record_count,
         CASE WHEN json_type(doc, '$.info.pages') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(doc, '$.info.pages') AS INTEGER) END AS total_pages
  FROM docs),
chosen AS (
  SELECT DISTINCT ON (run_id, class_idx, page) *
  FROM envelopes ORDER BY run_id, class_idx, page, fetched_at),
walk AS (
  SELECT *,
         ROW_NUMBER() OVER (PARTITION BY run_id, class_idx ORDER BY page) AS rn,
         BOOL_AND(reason IS NULL) OVER (PARTITION BY run_id, class_idx ORDER BY page
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS all_good,
         BOOL_OR(page >= COALESCE(total_pages, 1)) OVER (PARTITION BY run_id, class_idx
              ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended_before
  FROM chosen WHERE page >= 1),
usable AS (
  SELECT run_id, class_idx, classification_name, page, fetched_at, record_count,
         COALESCE(total_pages, 1) AS total_pages
  FROM walk WHERE rn = page AND all_good AND NOT COALESCE(ended_before, FALSE)),
raw_records AS (
  SELECT u.run_id, u.class_idx, u.classification_name, u.page, u.fetched_at,
         pos::INTEGER AS pos,
         json_extract(d.doc, '$.records[' || pos || ']') AS rec
  FROM usable u
  JOIN docs d USING (run_id, class_idx, page, fetched_at),
       UNNEST(range(u.record_count::BIGINT)) AS t(pos)),
records AS (
  SELECT run_id, class_idx, classification_name, page, pos, fetched_at,
         CASE WHEN json_type(rec, '$.id') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(rec, '$.id') AS BIGINT) END AS id,
         CASE WHEN json_type(rec, '$.title') = 'VARCHAR' THEN json_extract_string(rec, '$.title') END AS title,
         CASE WHEN json_type(rec, '$.culture') = 'VARCHAR' THEN json_extract_string(rec, '$.culture') END AS culture,
         CASE WHEN json_type(rec, '$.period') = 'VARCHAR' THEN json_extract_string(rec, '$.period') END AS period,
         CASE WHEN json_type(rec, '$.century') = 'VARCHAR' THEN json_extract_string(rec, '$.century') END AS century,
         CASE WHEN json_type(rec, '$.medium') = 'VARCHAR' THEN json_extract_string(rec, '$.medium') END AS medium,
         CASE WHEN json_type(rec, '$.dimensions') = 'VARCHAR' THEN json_extract_string(rec, '$.dimensions') END AS dimensions,
         CASE WHEN json_type(rec, '$.description') = 'VARCHAR' THEN json_extract_string(rec, '$.description') END AS description,
         CASE WHEN json_type(rec, '$.department') = 'VARCHAR' THEN json_extract_string(rec, '$.department') END AS department,
         CASE WHEN json_type(rec, '$.classification') = 'VARCHAR' THEN json_extract_string(rec, '$.classification') END AS classification,
         CASE WHEN json_type(rec, '$.accessionyear') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(rec, '$.accessionyear') AS BIGINT) END AS accessionyear,
         CASE WHEN json_type(rec, '$.accessionmethod') = 'VARCHAR' THEN json_extract_string(rec, '$.accessionmethod') END AS accessionmethod,
         CASE WHEN json_type(rec, '$.imagecount') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(rec, '$.imagecount') AS BIGINT) END AS imagecount,
         CASE WHEN json_type(rec, '$.mediacount') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(rec, '$.mediacount') AS BIGINT) END AS mediacount,
         CASE WHEN json_type(rec, '$.colorcount') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(rec, '$.colorcount') AS BIGINT) END AS colorcount,
         CASE WHEN json_type(rec, '$.rank') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(rec, '$.rank') AS BIGINT) END AS rank,
         CASE WHEN json_type(rec, '$.datebegin') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(rec, '$.datebegin') AS BIGINT) END AS datebegin,
         CASE WHEN json_type(rec, '$.dateend') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(rec, '$.dateend') AS BIGINT) END AS dateend,
         CASE WHEN json_type(rec, '$.lastupdate') = 'VARCHAR'
              THEN try_strptime(json_extract_string(rec, '$.lastupdate'), '%Y-%m-%dT%H:%M:%S%z') END AS lastupdate,
         CASE WHEN json_type(rec, '$.colors') = 'ARRAY' THEN json_extract(rec, '$.colors') END AS colors
  FROM raw_records WHERE json_type(rec) = 'OBJECT'),
color_rows AS (
  SELECT r.run_id, r.class_idx, r.page, r.pos, r.id, i::INTEGER AS entry_index,
         json_extract(r.colors, '$[' || i || ']') AS e
  FROM records r, UNNEST(range(json_array_length(r.colors)::BIGINT)) AS t(i)
  WHERE r.colors IS NOT NULL),
color_entries AS (
  SELECT run_id, class_idx, page, pos, id, entry_index,
         CASE WHEN json_type(e, '$.color') = 'VARCHAR' THEN json_extract_string(e, '$.color') END AS color,
         CASE WHEN json_type(e, '$.spectrum') = 'VARCHAR' THEN json_extract_string(e, '$.spectrum') END AS spectrum,
         CASE WHEN json_type(e, '$.hue') = 'VARCHAR' THEN json_extract_string(e, '$.hue') END AS hue,
         CASE WHEN json_type(e, '$.percent') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
              THEN TRY_CAST(json_extract(e, '$.percent') AS DOUBLE) END AS percent,
         CASE WHEN json_type(e, '$.css3') = 'VARCHAR' THEN json_extract_string(e, '$.css3') END AS css3
  FROM color_rows WHERE json_type(e) = 'OBJECT'),
ncolors AS (
  SELECT run_id, class_idx, page, pos, COUNT(*)::INTEGER AS ncolors
  FROM color_entries GROUP BY ALL),
kept AS (
  SELECT * FROM (
    SELECT r.*, ROW_NUMBER() OVER (PARTITION BY run_id, class_idx, id ORDER BY page, pos) AS k
    FROM records r WHERE id IS NOT NULL AND id <> 0) WHERE k = 1)
"""


def _with(body: str) -> str:
    return "WITH " + LANDING_CTES.strip() + "\n" + body.strip() + "\n"


PAGE_ENVELOPES_SQL = _with("""
SELECT run_id, class_idx, classification_name, page, status, fetched_at, reason,
       record_count, total_pages FROM envelopes
""")

USABLE_PAGES_SQL = _with("SELECT * FROM usable")

FETCH_STOP_REPORT_SQL = _with("""
, fetches AS (SELECT run_id, class_idx, MIN(classification_name) AS classification_name
              FROM envelopes GROUP BY ALL),
u AS (SELECT run_id, class_idx, COUNT(*) AS n, MAX(page) AS last_page,
             arg_max(page >= total_pages, page) AS reached
      FROM usable GROUP BY ALL),
s AS (SELECT f.*, COALESCE(u.n, 0)::INTEGER AS usable_pages, COALESCE(u.last_page, 0) AS last_page,
             COALESCE(u.reached, FALSE) AS reached
      FROM fetches f LEFT JOIN u USING (run_id, class_idx)),
r AS (SELECT s.*, CASE WHEN reached THEN NULL ELSE last_page + 1 END AS stop_page FROM s)
SELECT r.run_id, r.class_idx, r.classification_name, r.usable_pages, r.stop_page::INTEGER,
       CASE WHEN r.reached THEN 'last_page' WHEN c.page IS NULL THEN 'missing'
            ELSE c.reason END AS stop_reason,
       (SELECT COUNT(DISTINCT x.page) FROM chosen x
        WHERE x.run_id = r.run_id AND x.class_idx = r.class_idx AND x.page > r.last_page
          AND (r.stop_page IS NULL OR x.page <> r.stop_page))::INTEGER AS ignored_pages
FROM r LEFT JOIN chosen c
  ON c.run_id = r.run_id AND c.class_idx = r.class_idx AND c.page = r.stop_page
""")

DUPLICATE_LANDED_PAGES_SQL = """
SELECT run_id, class_idx, page, fetched_at, COUNT(*) AS copies FROM object_pages
GROUP BY ALL HAVING COUNT(*) >= 2
"""

EXTRACT_PAGE_RECORDS_SQL = _with("""
SELECT r.run_id, r.class_idx, r.classification_name, r.page, r.pos, r.id, r.title, r.culture,
       r.period, r.century, r.medium, r.dimensions, r.description, r.department,
       r.classification, r.accessionyear, r.accessionmethod, r.imagecount, r.mediacount,
       r.colorcount, r.rank, r.datebegin, r.dateend, r.lastupdate,
       COALESCE(n.ncolors, 0)::INTEGER AS ncolors
FROM records r LEFT JOIN ncolors n USING (run_id, class_idx, page, pos)
""")

VALID_ID_RECORDS_SQL = _with("""
SELECT run_id, class_idx, page, pos, id FROM records WHERE id IS NOT NULL AND id <> 0
""")

FIRST_RECORD_PER_FETCH_SQL = _with("""
SELECT run_id, class_idx, classification_name, id, page, pos FROM kept
""")

STAGE_METADATA_SQL = _with("""
SELECT id, title, culture, period, century, medium, dimensions, description, department,
       classification, accessionyear, accessionmethod FROM kept
""")

STAGE_MEDIA_SQL = _with("""
SELECT id AS objectid, imagecount, mediacount, colorcount, rank AS mediarank, datebegin,
       dateend FROM kept
""")

STAGE_COLORS_SQL = _with("""
SELECT c.id AS objectid, c.color, c.spectrum, c.hue, c.percent, c.css3
FROM color_entries c JOIN kept k USING (run_id, class_idx, page, pos)
""")

FETCHED_RECORD_COUNTS_SQL = _with("""
SELECT classification_name, COUNT(*) AS records FROM records GROUP BY classification_name
UNION ALL
SELECT NULL, COUNT(*) FROM records
""")

DROPPED_RECORD_COUNTS_SQL = _with("""
SELECT f.run_id, f.class_idx, f.classification_name,
       COALESCE(x.records, 0) AS records, COALESCE(x.invalid_ids, 0) AS invalid_ids,
       COALESCE(x.records - x.invalid_ids - x.kept, 0) AS duplicates,
       COALESCE(x.kept, 0) AS kept
FROM (SELECT run_id, class_idx, MIN(classification_name) AS classification_name
      FROM envelopes GROUP BY ALL) f
LEFT JOIN (SELECT run_id, class_idx, COUNT(*) AS records,
                  COUNT(*) FILTER (WHERE id IS NULL OR id = 0) AS invalid_ids,
                  COUNT(DISTINCT id) FILTER (WHERE id IS NOT NULL AND id <> 0) AS kept
           FROM records GROUP BY ALL) x USING (run_id, class_idx)
""")

FETCHED_MEDIA_BY_CLASSIFICATION_SQL = _with("""
SELECT classification, COUNT(*) AS total, AVG(mediacount)::DOUBLE AS avg_media
FROM kept GROUP BY classification
""")

LATEST_OBJECT_VERSIONS_SQL = _with("""
SELECT id, arg_max(run_id, o) AS run_id, arg_max(class_idx, o) AS class_idx,
       arg_max(page, o) AS page, arg_max(pos, o) AS pos, arg_max(lastupdate, o) AS lastupdate,
       COUNT(*) AS versions
FROM (SELECT *, (COALESCE(epoch_us(lastupdate), -9223372036854775807),
                 epoch_us(fetched_at), run_id, class_idx, page, pos) AS o
      FROM records WHERE id IS NOT NULL AND id <> 0)
GROUP BY id
""")

PROFILE_RECORDS_SQL = _with("""
, ex AS (SELECT r.*, COALESCE(n.ncolors, 0) AS ncolors
         FROM records r LEFT JOIN ncolors n USING (run_id, class_idx, page, pos))
SELECT column_name AS "column", data_type, non_null, rows FROM (
  SELECT UNNEST([
    {'column_name': 'run_id', 'data_type': 'bigint', 'non_null': COUNT(run_id)},
    {'column_name': 'class_idx', 'data_type': 'int', 'non_null': COUNT(class_idx)},
    {'column_name': 'classification_name', 'data_type': 'string', 'non_null': COUNT(classification_name)},
    {'column_name': 'page', 'data_type': 'int', 'non_null': COUNT(page)},
    {'column_name': 'pos', 'data_type': 'int', 'non_null': COUNT(pos)},
    {'column_name': 'id', 'data_type': 'bigint', 'non_null': COUNT(id)},
    {'column_name': 'title', 'data_type': 'string', 'non_null': COUNT(title)},
    {'column_name': 'culture', 'data_type': 'string', 'non_null': COUNT(culture)},
    {'column_name': 'period', 'data_type': 'string', 'non_null': COUNT(period)},
    {'column_name': 'century', 'data_type': 'string', 'non_null': COUNT(century)},
    {'column_name': 'medium', 'data_type': 'string', 'non_null': COUNT(medium)},
    {'column_name': 'dimensions', 'data_type': 'string', 'non_null': COUNT(dimensions)},
    {'column_name': 'description', 'data_type': 'string', 'non_null': COUNT(description)},
    {'column_name': 'department', 'data_type': 'string', 'non_null': COUNT(department)},
    {'column_name': 'classification', 'data_type': 'string', 'non_null': COUNT(classification)},
    {'column_name': 'accessionyear', 'data_type': 'bigint', 'non_null': COUNT(accessionyear)},
    {'column_name': 'accessionmethod', 'data_type': 'string', 'non_null': COUNT(accessionmethod)},
    {'column_name': 'imagecount', 'data_type': 'bigint', 'non_null': COUNT(imagecount)},
    {'column_name': 'mediacount', 'data_type': 'bigint', 'non_null': COUNT(mediacount)},
    {'column_name': 'colorcount', 'data_type': 'bigint', 'non_null': COUNT(colorcount)},
    {'column_name': 'rank', 'data_type': 'bigint', 'non_null': COUNT(rank)},
    {'column_name': 'datebegin', 'data_type': 'bigint', 'non_null': COUNT(datebegin)},
    {'column_name': 'dateend', 'data_type': 'bigint', 'non_null': COUNT(dateend)},
    {'column_name': 'lastupdate', 'data_type': 'timestamp', 'non_null': COUNT(lastupdate)},
    {'column_name': 'ncolors', 'data_type': 'int', 'non_null': COUNT(ncolors)}
  ], recursive := true), COUNT(*) AS rows FROM ex)
""")

# Catalog: the current run's pages read from 1 until the first missing or bad page.
CATALOG_CTES = r"""
cur AS (SELECT arg_max(run_id, last) AS run_id FROM
        (SELECT run_id, MAX(fetched_at) AS last FROM catalog_pages GROUP BY run_id)),
cpages AS (
  SELECT DISTINCT ON (p.page) p.page, p.body,
         CASE WHEN json_valid(p.body) AND json_type(p.body::JSON) = 'OBJECT'
              THEN p.body::JSON END AS doc
  FROM catalog_pages p JOIN cur USING (run_id)
  ORDER BY p.page, p.fetched_at),
cgood AS (
  SELECT page, doc, doc IS NOT NULL AND json_type(doc, '$.records') = 'ARRAY'
                    AND json_array_length(doc, '$.records') > 0 AS good
  FROM cpages WHERE page >= 1),
cwalk AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY page) AS rn,
         BOOL_AND(good) OVER (ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ok
  FROM cgood),
cread AS (SELECT page, doc FROM cwalk WHERE rn = page AND ok),
crecs AS (
  SELECT page::INTEGER AS page, pos::INTEGER AS pos,
         json_extract(doc, '$.records[' || pos || ']') AS rec
  FROM cread, UNNEST(range(json_array_length(doc, '$.records')::BIGINT)) AS t(pos)),
catalog AS (
  SELECT page, pos,
         CASE WHEN json_type(rec, '$.name') = 'VARCHAR' THEN json_extract_string(rec, '$.name') END AS name,
         CASE WHEN json_type(rec, '$.objectcount') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(rec, '$.objectcount') AS BIGINT) END AS objectcount,
         CASE WHEN json_type(rec, '$.id') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(rec, '$.id') AS BIGINT) END AS id,
         CASE WHEN json_type(rec, '$.classificationid') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(rec, '$.classificationid') AS BIGINT) END AS classificationid,
         CASE WHEN json_type(rec, '$.lastupdate') = 'VARCHAR'
              THEN try_strptime(json_extract_string(rec, '$.lastupdate'), '%Y-%m-%dT%H:%M:%S%z') END AS lastupdate
  FROM crecs WHERE json_type(rec) = 'OBJECT')
"""


def _with_catalog(body: str) -> str:
    return "WITH " + CATALOG_CTES.strip() + "\n" + body.strip() + "\n"


PARSE_CATALOG_PAGES_SQL = _with_catalog("SELECT * FROM catalog")

LARGE_CLASSIFICATIONS_SQL = _with_catalog(
    "SELECT name, objectcount, id FROM catalog WHERE objectcount >= 2500")

CLASSIFICATION_CHOICES_SQL = _with_catalog(
    "SELECT DISTINCT name FROM catalog WHERE objectcount >= 2500 AND name IS NOT NULL")

CATALOG_VS_FETCHED_COUNTS_SQL = "WITH " + CATALOG_CTES.strip() + ",\n" + LANDING_CTES.strip() + """
, c AS (SELECT name, MAX(objectcount) AS objectcount FROM catalog WHERE name IS NOT NULL
        GROUP BY name),
f AS (SELECT p.classification_name AS name,
             (SELECT COUNT(DISTINCT k.id) FROM kept k
              WHERE k.classification_name = p.classification_name) AS fetched_objects
      FROM (SELECT DISTINCT classification_name FROM object_pages) p)
SELECT COALESCE(c.name, f.name) AS name, c.objectcount,
       COALESCE(f.fetched_objects, 0) AS fetched_objects,
       CASE WHEN c.objectcount IS NOT NULL AND c.objectcount <> 0
            THEN COALESCE(f.fetched_objects, 0) / c.objectcount END AS coverage
FROM c FULL OUTER JOIN f ON c.name = f.name
"""

LANDING_RUN_SUMMARY_SQL = _with("""
SELECT l.run_id, e.fetches, l.landed_rows, e.responses, l.landed_rows - e.responses AS copies,
       e.bad_responses, COALESCE(u.n, 0) AS usable_pages, l.first_landed, l.last_landed
FROM (SELECT run_id, COUNT(*) AS landed_rows, MIN(fetched_at) AS first_landed,
             MAX(fetched_at) AS last_landed FROM object_pages GROUP BY run_id) l
JOIN (SELECT run_id, COUNT(DISTINCT class_idx) AS fetches, COUNT(*) AS responses,
             COUNT(*) FILTER (WHERE reason IS NOT NULL) AS bad_responses
      FROM envelopes GROUP BY run_id) e USING (run_id)
LEFT JOIN (SELECT run_id, COUNT(*) AS n FROM usable GROUP BY run_id) u USING (run_id)
""")

STORED_CLASSIFICATION_COVERAGE_SQL = _with_catalog("""
, c AS (SELECT name, MAX(objectcount) AS objectcount FROM catalog WHERE name IS NOT NULL
        GROUP BY name),
s AS (SELECT classification AS name, COUNT(DISTINCT id) AS stored_objects
      FROM artifact_metadata WHERE classification IS NOT NULL GROUP BY classification)
SELECT COALESCE(c.name, s.name) AS name, c.objectcount,
       COALESCE(s.stored_objects, 0) AS stored_objects,
       CASE WHEN c.objectcount IS NOT NULL AND c.objectcount <> 0
            THEN COALESCE(s.stored_objects, 0) / c.objectcount END AS coverage
FROM c FULL OUTER JOIN s ON c.name = s.name
""")
