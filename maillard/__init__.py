"""Spark jobs for tables of glycation-product content in foods.

Extract tables from Word files or upstream row extractions, validate them,
score every food against its table and the corpus, summarise by cooking
method, rank food names by embedding similarity, and publish JSON records
that readers search, sort and page.
"""
