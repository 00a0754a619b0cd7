"""feedloom: turn fixed-width and delimited landing feeds into clean, audited warehouse tables.

Every operator is a DataFrame-to-DataFrame function or a native column expression, so a
whole load is one lazy Spark plan that Catalyst optimises and the cluster runs in parallel.
"""

from feedloom.errors import LoadError

__all__ = ["LoadError"]
