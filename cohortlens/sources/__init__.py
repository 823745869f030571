"""Tables in and out: reading inputs, the stored persons table, page planning and fetching."""
