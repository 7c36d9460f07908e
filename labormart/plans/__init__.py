"""The labour-market pipeline: Bronze landing, Silver refining, Gold marts and read paths."""
