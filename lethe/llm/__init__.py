"""Training-data operators: near-duplicate joins, language, personal data, page text, mixing,
fingerprints, web archives, tokenizing, language-model scores and vector search.

Nothing outside this package imports it. ``lethe.llm.jobs`` has one ``(spark, root)`` function
for each operator over the standard tables.
"""
