"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in the library imports this package. ``python -m stackquarry.llm --help`` lists its queries.
"""
