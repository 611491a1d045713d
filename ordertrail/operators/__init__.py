"""DataFrame operators: parsing and quarantine, messages, the age lookup,
metrics, the export and its global index, cells, order-dependent windows,
sessions and page ranking.  Each takes and returns DataFrames."""
