"""Table maintenance jobs: loads, merges, compaction and master table updates."""
