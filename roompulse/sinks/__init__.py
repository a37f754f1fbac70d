"""Writers for tables, leaderboard snapshots and text reports."""
