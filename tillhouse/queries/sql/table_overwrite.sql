SELECT * FROM union_sources
