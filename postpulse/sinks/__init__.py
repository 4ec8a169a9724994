"""Writers: lake zones, catalog tables, CSV snapshots and JDBC tables."""
