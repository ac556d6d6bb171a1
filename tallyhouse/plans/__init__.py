"""Jobs that build the Bronze, Silver and Gold layers, individually or as a full refresh."""
