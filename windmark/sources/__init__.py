"""Sources and sinks: landed lines, archives, listings, saved results, fetching, packing."""
