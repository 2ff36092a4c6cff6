"""Reading tables and topics, decoding messages, and writing results."""
