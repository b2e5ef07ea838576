"""Table maintenance: compaction, clustering, statistics and file expiration."""
