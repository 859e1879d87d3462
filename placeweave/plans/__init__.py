"""Jobs that combine operators and write their results to stored tables. All are safe to interrupt and rerun."""
