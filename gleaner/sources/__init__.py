"""Sources and sinks: page tables, page folders, the monthly archive, TSV export, HTTP fetch."""
