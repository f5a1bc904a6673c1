"""Data quality audits of the topic, the lake and the warehouse."""
