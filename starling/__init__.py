"""starling: a PySpark warehouse for pet-shop sales.

Loads flat 50-column sale records (typed staging rows, CSV exports, a JSON message topic),
models them as a star and a snowflake schema with checked keys and constraints, keeps a star
current from the stream, and builds the sales marts and reports. See README.md.
"""
