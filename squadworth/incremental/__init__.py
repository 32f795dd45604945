"""Incremental updates of stored tables, at a cost proportional to the changes in their sources.

Changes arrive in numbered loads. Each table commits its last load id together with its rows, so an interrupted or
repeated update never double-counts.
"""
