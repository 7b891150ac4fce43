"""Streaming jobs. Each ``*_sql`` module reproduces its sibling module's results in DuckDB SQL."""
