"""Text corpus preparation for LLM training: filtering, deduplication, mixing and tokenisation.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. A *word*
is a run of bytes other than ASCII whitespace. Reporting operators read only the columns they name
and ignore all others; operators that return documents pass all columns through, regardless of
name. Empty input produces an empty result with the usual schema.
"""
