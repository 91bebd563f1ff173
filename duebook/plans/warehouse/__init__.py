"""The three-layer warehouse (staging, core and mart) and the jobs that load and publish it."""
