-- Versions older than the last seven commits of their table, but for the current one.
SELECT snapshot_id, lake, layer, table_name, version, committed_at, size_bytes, newer_commits
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY lake, layer, table_name
      ORDER BY committed_at DESC, version DESC, snapshot_id DESC) - 1 AS newer_commits
  FROM table_snapshots
  WHERE committed_at IS NOT NULL)
WHERE layer IN ('silver', 'gold') AND NOT is_current AND newer_commits >= 7
