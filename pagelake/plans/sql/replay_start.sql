-- The last commit before the replay's cut-off, or else the stored checkpoint.
SELECT coalesce(
    (
        SELECT snapshot_id FROM table_commits
        WHERE table_name = 'silver_games' AND committed_at < TIMESTAMPTZ '2026-03-02 00:00:00+00'
        ORDER BY committed_at DESC, snapshot_id DESC LIMIT 1
    ),
    {{silver_checkpoint}}
) AS snapshot_id
