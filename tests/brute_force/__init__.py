"""Brute-force reference implementations of all results in plain Python, used to verify the Spark output.

No code is shared with the library: XML is read with a different parser, and joins use nested loops over all pairs.
"""

from tests.brute_force.reports import Reports as BruteForce

__all__ = ["BruteForce"]
