"""Sources and sinks: input tables, the landing gate, CSV feeds and table writes."""
