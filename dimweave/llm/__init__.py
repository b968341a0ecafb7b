"""Text corpus preprocessing for LLMs: filtering, deduplication, redaction and tokenization.

Nothing else in the library depends on this subpackage. Its ``README.md`` lists the operators.
"""
