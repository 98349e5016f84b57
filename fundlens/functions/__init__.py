"""Column expressions: CSV cells, number parsing, name keys, HTML quotes.

Everything here builds Spark Column expressions that run inside the JVM,
except :mod:`fundlens.functions.lcs`, a small Arrow-batched helper that
scores string pairs which the similarity join has already pruned.
"""
