"""DataFrame-to-DataFrame jobs over incidents, cells, pings, requests and feedback."""
