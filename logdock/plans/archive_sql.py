"""Reference SQL (DuckDB dialect) shared by the archive reports' own tests.

These common table expressions state, over the raw ``archive_blobs`` and
``archive_entries`` tables, which objects are fleet archives and what each
archive's main log is. DuckDB's regular expressions have no back-references,
so the three serials are captured separately and compared.
"""

# Distinct fleet archives with their serial, day, size and upload time.
FLEET_ARCHIVES_CTE = r"""
parsed AS (
  SELECT blob_name, max(length) AS length, max(last_modified) AS last_modified,
         regexp_extract(blob_name, '^h19([0-9]+)/AllLogs-H19([0-9]+)-NDS-WKS-SN([0-9]+)-([0-9]{6})-.*\.zip', 1) AS g1,
         regexp_extract(blob_name, '^h19([0-9]+)/AllLogs-H19([0-9]+)-NDS-WKS-SN([0-9]+)-([0-9]{6})-.*\.zip', 2) AS g2,
         regexp_extract(blob_name, '^h19([0-9]+)/AllLogs-H19([0-9]+)-NDS-WKS-SN([0-9]+)-([0-9]{6})-.*\.zip', 3) AS g3,
         regexp_extract(blob_name, '^h19([0-9]+)/AllLogs-H19([0-9]+)-NDS-WKS-SN([0-9]+)-([0-9]{6})-.*\.zip', 4) AS g4
  FROM archive_blobs GROUP BY blob_name
),
matching AS (
  SELECT blob_name, g1 AS sn, g4 AS archive_day, length, last_modified,
         length(g1) = 4 AND g1 BETWEEN '2001' AND '7000' AS fleet
  FROM parsed WHERE g1 <> '' AND g1 = g2 AND g2 = g3
),
fleet AS (SELECT blob_name, sn, archive_day, length, last_modified FROM matching WHERE fleet)
"""

# Per archive of ``fleet``: status, winner member, its date, log name and body md5.
FLEET_OUTCOMES_CTE = FLEET_ARCHIVES_CTE + r""",
has_entries AS (SELECT DISTINCT blob_name FROM archive_entries),
cand AS (
  SELECT blob_name, member_index, member_name, file_size, md5(body) AS log_md5
  FROM archive_entries
  WHERE contains(member_name, 'Combined') AND ends_with(member_name, '.txt') AND file_size > 0
  QUALIFY row_number() OVER (PARTITION BY blob_name ORDER BY file_size DESC, member_index) = 1
),
outcomes AS (
  SELECT f.blob_name, f.sn, f.archive_day, f.length, f.last_modified,
         c.member_index, c.member_name, c.file_size, c.log_md5,
         CASE WHEN h.blob_name IS NULL THEN 'bad_archive'
              WHEN c.blob_name IS NULL THEN 'no_candidate'
              WHEN regexp_extract(c.member_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}') = '' THEN 'no_date'
              ELSE 'ok' END AS status,
         nullif(regexp_extract(c.member_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), '') AS log_date
  FROM fleet f LEFT JOIN has_entries h USING (blob_name) LEFT JOIN cand c USING (blob_name)
),
ok AS (
  SELECT *, log_date || '_combined_' || split_part(blob_name, '/', 1) || '.txt' AS log_name
  FROM outcomes WHERE status = 'ok'
)
"""
