"""Reading raw feeds, finding sharded tables and generating series and calendars."""
