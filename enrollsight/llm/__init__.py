"""Operations on training text: filtering, deduplication, scoring, mixing, sharding, encoding and search.

``enrollsight.llm.queries`` applies each operator to its table with production
parameters.  Nothing outside this package imports it.
"""
