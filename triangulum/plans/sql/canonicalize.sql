SELECT least(src, dst) AS src, greatest(src, dst) AS dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL
