"""Batch jobs. Each ``*_sql`` module holds the DuckDB SQL equivalent of its PySpark counterpart."""
