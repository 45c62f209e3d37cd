"""Reference SQL (DuckDB) for the storage jobs: what each read-back must equal."""

# Landing, scanning and the CSV round trip give back the landed rows unchanged.
LANDED_EVENTS_SQL = "SELECT * FROM landed_events"

# Reading one landed day returns exactly the rows labelled with that day.
LANDED_DAY_SQL = "SELECT * FROM landed_events WHERE event_date = DATE '2025-03-11'"

# A newly created raw table is empty, with the landed columns and types.
EMPTY_RAW_TABLE_SQL = "SELECT * FROM landed_events WHERE false"
