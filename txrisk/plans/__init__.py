"""Composite jobs: the scoring run that stores the derived tables, the
report datasets, feed merging with incremental rescoring, exports and the
end-to-end run."""
