"""DataFrame operators: enrichment, velocity, scoring, evaluation, account and
merchant aggregates, data quality, approximate statistics, burst injection
and a learned classifier."""
