"""Jobs that write data: ingestion, loads, the market summary, retention and repairs."""
