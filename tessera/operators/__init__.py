"""DataFrame operators: parsers, the ranking, record processors, key-value cells, versions and sinks."""
