"""Web archive (WARC 1.1, ISO 28500) support: a Spark data source and page archiving with revisit records."""
