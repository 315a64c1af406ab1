"""Query plan helpers: materialized intermediate results and size-aware joins."""
