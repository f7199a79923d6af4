"""Algorithms on the collaboration graph of people and movies.

Every algorithm takes ``crew``, an edge list with one row per movie and person, and propagates
values through the movie nodes. Pairs of people are never generated, so cost is linear in cast size.
"""
