"""Sources and sinks: raw scraper responses, CSV pages, snapshot and table stores."""
