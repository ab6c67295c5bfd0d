"""Run operators on streaming feeds with exactly-once semantics across restarts."""
